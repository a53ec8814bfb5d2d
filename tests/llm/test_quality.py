"""Tests for quality rules and per-host boilerplate line removal."""

from collections import Counter

from tallybrook.llm import queries
from tallybrook.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    apply_rules,
    assess_documents,
)
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    make_documents,
    random_text,
    words_of,
)
from tests.support import assert_rows_equal


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_computes_metrics_over_full_text_of_every_row(spark, corpus):
    corpus_dir, rows = corpus
    result_df = queries.quality_rules(spark, corpus_dir)
    expected = [(row["doc_id"], *reference_metrics(row["text"])) for row in rows]
    assert_rows_equal(
        result_df.select("doc_id", *QUALITY_METRICS, "base_failed"), expected
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_removes_boilerplate_only_on_hosts_above_threshold(spark):
    rows = []
    for host, count in (("busy", 6), (None, 6), ("quiet", 5)):
        for page_number in range(count):
            boilerplate = (
                f"  Page {page_number} of\tTHE site"
                if page_number % 2
                else "page 9 of the site"
            )
            rows.append(
                make_document(
                    len(rows),
                    f"{boilerplate}\n\n{random_text(30, len(rows))}\n",
                    source=host,
                )
            )
    cleaned_df = apply_rules(create_documents_df(spark, [*rows, rows[0]]))

    for row in rows[:12]:
        row.update(
            make_document(
                row["doc_id"], row["text"].partition("\n")[2], source=row["source"]
            )
        )
    assert_rows_equal(cleaned_df, [row.values() for row in [*rows, rows[0]]])


def test_boilerplate_threshold_scales_with_host_document_count(spark):
    texts = [
        random_text(30, n) + "\nrare" * (n < 10) + "\ncommon" * (n < 11)
        for n in range(100)
    ]
    rules = QualityRules(max_percent_of_host=10)
    result_df = assess_documents(
        create_documents_df(spark, make_documents(texts)), rules
    )
    expected = [*((n, [2]) for n in range(10)), (10, [1])]
    assert_rows_equal(
        result_df.filter("n_removed_words > 0").select("doc_id", "removed_lines"),
        expected,
    )


def test_duplicate_documents_and_lines_repeated_within_a_document_count_once(spark):
    duplicate_text = f"{random_text(20, 'first')}\n{random_text(20, 'second')}"
    texts = [duplicate_text + " " * n for n in range(30)] + [
        random_text(200, "own") + "\nrefrain" * 7
    ]
    result_df = assess_documents(create_documents_df(spark, make_documents(texts)))
    assert_rows_equal(
        result_df.select("kept", "n_removed_words"), [(True, 0)] * len(texts)
    )


def test_rejects_documents_with_too_few_words_after_boilerplate_removal(spark):
    long_notice = random_text(30, "long notice")
    short_notice = random_text(5, "short notice")
    texts = [
        f"{random_text(n_words, n_words)}\n{long_notice}"
        for n_words in (29, 30, 31, 32, 33, 34)
    ]
    texts += [
        f"{short_notice}\n{random_text(n_words, n_words)}"
        for n_words in (19, 20, 21, 22, 23, 24)
    ]
    result_df = assess_documents(create_documents_df(spark, make_documents(texts)))
    assert_rows_equal(
        result_df.filter("NOT kept").select("doc_id", "base_failed"),
        [(0, False), (6, False)],
    )
