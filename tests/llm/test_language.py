"""Tests for hyperdimensional language identification."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallybrook.llm import queries
from tallybrook.llm.core.documents import read_corpus
from tallybrook.llm.language import ProfileSpace, train_language_profiles
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    make_documents,
    random_text,
)
from tests.support import assert_rows_equal


def reference_profile(space, text):
    """Compute the expected profile from its definition, one n-gram at a time."""
    letter_runs = re.findall(r"[^\W\d_]+", text.lower())
    normalized = f" {' '.join(letter_runs)} " if letter_runs else ""
    padded = normalized + " " * space.gram_length
    profile = np.zeros(space.dimensions)
    ngram_counts = Counter(
        padded[i : i + space.gram_length] for i in range(len(normalized))
    )
    for ngram, count in ngram_counts.items():
        signs = 1 - 2.0 * np.unpackbits(
            space.letter_bits(list(map(ord, ngram))), axis=1
        )
        rotated = [
            np.roll(vector, 8 * position) for position, vector in enumerate(signs)
        ]
        profile += math.ceil(math.sqrt(count)) * np.prod(rotated, axis=0)
    return profile


@pytest.mark.parametrize("gram_length", [1, 3, 5])
def test_profile_sums_products_of_rotated_letter_vectors(gram_length):
    space = ProfileSpace(256, gram_length)
    texts = ["Ab, ab ab ab ba!", "", "12 ?", "É漢 ж", random_text(300, 1), "x"]
    expected = np.array([reference_profile(space, text) for text in texts])
    assert (space.bundle(pa.array(texts), np.arange(len(texts))) == expected).all()
    assert (
        space.bundle(pa.array(texts), np.zeros(len(texts), int)) == expected.sum(axis=0)
    ).all()


def test_accuracy_on_held_out_documents(spark, stored_tables):
    predictions_df = queries.language_id(spark, stored_tables).filter("held_out")
    rows = predictions_df.join(read_corpus(spark, stored_tables), "doc_id").collect()
    assert len(rows) > 200
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows)


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus):
    corpus_dir, rows = corpus
    result = queries.language_id(spark, corpus_dir).collect()

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2

    assert_rows_equal(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in result],
        [
            (
                row["doc_id"],
                is_held_out(row["doc_id"]),
                any(map(str.isalpha, row["text"] or "")),
            )
            for row in rows
        ],
    )
    train_langs = {
        row["lang"] for row in rows if row["lang"] and not is_held_out(row["doc_id"])
    }
    assert all(
        row.lang_pred in {"und", *train_langs} and 0 <= row.score <= 1 for row in result
    )


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    examples = [
        ("abab abba", "second"),
        ("abab abba", "first"),
        ("xyz zyx", "other"),
        ("7", "no"),
    ]
    profiles = train_language_profiles(
        create_documents_df(spark, [make_document(0, *example) for example in examples])
    )
    documents = make_documents(["abab abba", "abab " * 200 + "xyz zyx " * 20_000])

    assert profiles.languages == ("first", "other", "second")
    predictions = sorted(
        profiles.predict(create_documents_df(spark, documents)).collect()
    )
    assert [row.lang_pred for row in predictions] == ["first", "other"]
    assert predictions[0].score == 1


def test_language_is_undetermined_without_training_labels(spark):
    documents_df = create_documents_df(
        spark, [make_document(1, "some words", lang=None)]
    )
    assert_rows_equal(
        train_language_profiles(documents_df).predict(documents_df), [(1, "und", 0.0)]
    )


def test_rejects_language_count_above_broadcast_limit(spark):
    documents_df = create_documents_df(
        spark, [make_document(1, "words", lang) for lang in "abc"]
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_profiles(documents_df, max_languages=2)
