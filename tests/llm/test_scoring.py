"""Tests for PPM and unigram scoring against textbook reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, median

from tallybrook.llm import queries
from tallybrook.llm.scoring.events import score_documents
from tallybrook.llm.scoring.ppm import train_ppm
from tallybrook.llm.scoring.unigram import train_unigram
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    ascii_lower,
    make_documents,
    random_text,
    words_of,
)
from tests.support import assert_rows_equal


class ReferenceModels:
    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(token for text in texts for token in self.tokens_of(text))
        self.trie = defaultdict(Counter)
        for ngram, count in Counter(
            g for text in texts for g in self.grams_of(text)
        ).items():
            for start in range(order + 1):
                self.trie[ngram[start:-1]][ngram[-1]] += count

    @staticmethod
    def tokens_of(text):
        return [*words_of(ascii_lower(text)), None]

    def grams_of(self, text):
        padded = b"\xff" * self.order + ascii_lower(text).encode() + b"\xff"
        return (padded[i : i + self.order + 1] for i in range(len(padded) - self.order))

    def probability(self, ngram):
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.trie.get(ngram[start:-1]):
                total = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                if ngram[-1] in counts:
                    return probability * counts[ngram[-1]] / total
                probability *= len(counts) / total
                excluded.update(counts)
        return probability / (256 - len(excluded))

    def scores(self, text):
        """Return the token count, in-vocabulary count, and unigram and PPM log probabilities."""
        counts = [self.tokens[token] for token in self.tokens_of(text)]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        unigram_log_p = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        ngram_counts = Counter(self.grams_of(text))
        ppm_log_p = sum(
            freq * math.log10(self.probability(ngram))
            for ngram, freq in ngram_counts.items()
        )
        return len(counts), sum(map(bool, counts)), unigram_log_p, ppm_log_p


def held_out(row):
    return row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2


def test_scores_all_rows_with_models_fit_on_training_split(spark, corpus):
    corpus_dir, rows = corpus
    reference = ReferenceModels(
        [row["text"] for row in rows if not held_out(row)], order=4
    )
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert_rows_equal(
        queries.lm_scoring(spark, corpus_dir).select(*columns),
        [
            (
                r["doc_id"],
                held_out(r),
                reference.tokens.total(),
                *reference.scores(r["text"]),
            )
            for r in rows
        ],
    )


@pytest.mark.parametrize(
    ("order", "broadcast_events", "training"),
    [(0, 5, 9), (2, 0, 9), (6, 100, 9), (3, 100, 0)],
)
def test_scores_are_independent_of_broadcast_limit(
    spark, order, broadcast_events, training
):
    texts = [
        random_text(60, 1),
        "Abracadabra abra " * 5,
        *EDGE_CASE_TEXTS,
        "abra cadabra é!",
        random_text(60, 2),
    ]
    train_df = create_documents_df(spark, make_documents(texts[:training]))
    models = {"words": train_unigram(train_df), "bytes": train_ppm(train_df, order)}
    scored_df = score_documents(
        create_documents_df(spark, make_documents(texts)),
        models,
        broadcast_events=broadcast_events,
    )
    reference = ReferenceModels(texts[:training], order)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(scored_df.select("doc_id", "words.*", "bytes.log_p"), expected)


def test_ppm_probabilities_with_exclusion_sum_to_one_per_context(spark):
    model = train_ppm(
        create_documents_df(spark, make_documents(["abracadabra", "a cab, a crab"])),
        order=2,
    )
    contexts = [
        int.from_bytes(b"\1" + context) for context in (b"ab", b"ra", b"zr", b"zz")
    ]
    events_df = spark.range(256).select("id", explode(lit(contexts)).alias("before"))
    scored_df = model.price(events_df.withColumn("event", expr("before * 256 + id")))
    totals_df = scored_df.groupBy("before").agg(F.sum(F.pow(10, "log_p")))
    assert_rows_equal(totals_df, [(context, 1.0) for context in contexts])


def test_held_out_text_has_low_bits_per_byte(spark, stored_tables):
    held_out_df = queries.lm_scoring(spark, stored_tables).filter("held_out")
    assert held_out_df.agg(median("bits_per_byte")).first()[0] < 2.5
