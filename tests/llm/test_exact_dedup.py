"""Tests for streaming exact deduplication and row lookup by locator."""

import hashlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, substring
from pyspark.sql.pandas.types import from_arrow_schema

from tallybrook.llm import queries
from tallybrook.llm.core.documents import read_corpus
from tallybrook.llm.dedup.exact import Deduplicator, drop_exact_duplicates, sha256
from tallybrook.llm.dedup.locators import row_locator, fetch_rows
from tests.llm.corpus import (
    SCHEMA,
    make_document,
    create_documents_df,
    make_documents,
    write_documents,
)
from tests.support import assert_rows_equal, uncommit_last_batch

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_decisions(rows):
    ids_by_text = defaultdict(list)
    for row in rows:
        ids_by_text[row["text"] or ""].append(row["doc_id"])
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), not rank, digest)
            for rank, doc_id in enumerate(ids)
        )


def first_byte(content):
    return substring(content, 1, 1)


def test_keeps_only_row_with_largest_id_per_text(spark, corpus):
    folder, rows = corpus
    assert_rows_equal(queries.exact_dedup(spark, folder), reference_decisions(rows))


@pytest.mark.parametrize("digest", [sha256, first_byte])
def test_recovers_state_after_restarts_and_crashes_and_resolves_hash_collisions(
    spark, tmp_path, output, digest
):
    batches = [
        [
            make_document(5, "apple"),
            make_document(1, "berry"),
            make_document(2, None),
            make_document(3, "cherry"),
        ],
        [
            make_document(9, "berry"),
            make_document(4, "apple"),
            make_document(7, ""),
            make_document(6, "cherry "),
        ],
        [
            make_document(0, "berry"),
            make_document(8, "avocado"),
            make_document(11, "avocado"),
        ],
    ]
    source_path, ingested_rows = str(tmp_path / "documents.parquet"), []
    for rows in batches:
        write_documents(tmp_path, rows)
        ingested_rows += rows
        job = Deduplicator(
            spark, source_path, from_arrow_schema(SCHEMA), output, digest=digest
        )
        assert_rows_equal(
            job.catch_up().select(*DECISION_COLUMNS),
            [r[:4] for r in reference_decisions(ingested_rows)],
        )
        uncommit_last_batch(output)
    assert list(Path(output).glob("groups/_checkpoint/state/**/*.changelog"))


def test_empty_source_folder_produces_no_decisions(spark, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    job = Deduplicator(
        spark, str(tmp_path / "inbox"), from_arrow_schema(SCHEMA), output
    )
    assert_rows_equal(job.catch_up().select(*DECISION_COLUMNS), [])


def test_removes_duplicate_rows_without_normalizing_text(spark):
    rows = make_documents(["é", "e\u0301", "É", "é ", "é"])
    assert_rows_equal(
        drop_exact_duplicates(create_documents_df(spark, rows * 2)),
        [row.values() for row in rows[1:]],
    )


@pytest.mark.parametrize("masks_per_scan", [1, 1000])
def test_fetches_only_rows_matching_locators(spark, tmp_path, masks_per_scan):
    for start_id in (0, 200, 400):
        folder = write_documents(
            tmp_path, [make_document(start_id + n, "text") for n in range(200)]
        )
    (tmp_path / "documents.parquet/0.parquet").rename(
        tmp_path / "documents.parquet/50% [a]+.pq"
    )
    corpus_df = read_corpus(spark, folder)
    target_ids = [0, 63, 64, 127, 199, 400, 463]
    locators_df = corpus_df.where(col("doc_id").isin(target_ids)).select(
        row_locator(corpus_df).alias("locator")
    )
    fetched_df = fetch_rows(
        locators_df.union(locators_df), corpus_df.schema, masks_per_scan
    )
    assert_rows_equal(
        fetched_df, [make_document(doc_id, "text").values() for doc_id in target_ids]
    )
