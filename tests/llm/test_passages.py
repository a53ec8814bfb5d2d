"""Tests for line and passage deduplication against a brute-force sliding-window reference."""

import random

import pytest

from tallybrook.llm import queries
from tallybrook.llm.dedup.passages import (
    LINE_WORDS,
    PASSAGE_WORDS,
    find_duplicate_passages,
    remove_duplicate_passages,
)
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    ascii_lower,
    make_documents,
    random_text,
    words_of,
)
from tests.support import assert_rows_equal


def iter_dedup_units(text, line_words, passage_words):
    words, start = words_of(ascii_lower(text)), 0
    for line in map(words_of, ascii_lower(text).split("\n")):
        if len(line) >= line_words:
            yield " ".join(["line", *line]), range(start, start + len(line))
        start += len(line)
    for start in range(len(words) - passage_words + 1):
        end = start + passage_words
        yield " ".join(["window", *words[start:end]]), range(start, end)


def reference_remaining_words(rows, line_words=LINE_WORDS, passage_words=PASSAGE_WORDS):
    first_doc_ids = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"])):
        removed_positions, first_spans = set(), {}
        for unit, span in iter_dedup_units(row["text"], line_words, passage_words):
            if first_doc_ids.setdefault(unit, row["doc_id"]) != row["doc_id"]:
                removed_positions.update(span)
            elif first_spans.setdefault(unit, span) != span:
                removed_positions.update(
                    pos for pos in span if pos not in first_spans[unit]
                )
        remaining = [
            word
            for pos, word in enumerate(words_of(row["text"]))
            if pos not in removed_positions
        ]
        yield row["doc_id"], " ".join(remaining)


def get_remaining_words(rows):
    return [(row.doc_id, " ".join(words_of(row.text))) for row in rows]


def test_substring_dedup_matches_reference(spark, corpus):
    corpus_dir, rows = corpus
    result = queries.substring_dedup(spark, corpus_dir).collect()
    assert_rows_equal(get_remaining_words(result), reference_remaining_words(rows))


@pytest.mark.parametrize(("line_words", "passage_words"), [(3, 9), (1, 1), (20, 50)])
def test_removes_overlapping_duplicates_at_original_offsets(
    spark, line_words, passage_words
):
    rng, texts = random.Random(passage_words), []
    source_words = rng.choices(["a", "B", "b", "é", "🙂c"], k=1500)
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(source_words))
            words += source_words[start : start + rng.randint(1, 2 * passage_words)]
            words += random_text(rng.randint(0, 3), rng.random()).split()
        separators = rng.choices(
            [" ", "\n", " \t", "\n\n"], [20, 2, 1, 1], k=len(words)
        )
        texts.append("".join(map(str.__add__, separators, words)))
    result = find_duplicate_passages(
        create_documents_df(spark, make_documents(texts)), line_words, passage_words
    ).collect()

    assert_rows_equal(
        get_remaining_words(result),
        reference_remaining_words(make_documents(texts), line_words, passage_words),
    )
    for row in result:
        text = texts[row.doc_id]
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert row.text == text and row.n_removed_chars == len(texts[row.doc_id]) - len(
            text
        )


def test_keeps_first_occurrence_and_preserves_surrounding_layout(spark):
    passage = random_text(50, "passage").replace("é", "e")
    line = random_text(20, "line")
    short_passage = random_text(49, "nearly")
    heading = random_text(19, "heading")
    rewrapped = passage.upper().replace(" ", "\n", 30)
    cases = [
        (
            original := f"{heading}\nopening {passage} closing\n{line}\nto {short_passage} fro",
            original,
        ),
        (f"before {rewrapped} after", "before after"),
        (f"start {passage}\n\nnext", "start\n\nnext"),
        (f"above\n{line}\nbelow\n{line}\n", "above\nbelow"),
        (unchanged := f"{heading}\nthen {short_passage} and {line}", unchanged),
        (None, None),
    ]
    texts, expected = zip(*cases, strict=True)
    deduplicated_df = remove_duplicate_passages(
        create_documents_df(
            spark, [*make_documents(texts), make_document(None, f" {passage}\n")]
        )
    )
    assert_rows_equal(
        deduplicated_df, [row.values() for row in make_documents(expected)]
    )
