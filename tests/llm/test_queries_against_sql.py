"""Tests for corpus queries against their DuckDB SQL, on stored and edge-case documents."""

import pytest

from tallybrook.llm import duckdb_sql, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    random_text,
    write_documents,
)
from tests.support import assert_matches_sql

SQL = {
    queries.quality_rules: duckdb_sql.QUALITY_VERDICTS,
    queries.exact_dedup: duckdb_sql.EXACT_DUPLICATE_GROUPS,
    queries.jaccard_join: duckdb_sql.JACCARD_CLASSES,
}


@pytest.mark.parametrize("query", SQL)
def test_query_matches_duckdb_sql(spark, stored_tables, tmp_path, query):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{random_text(9 * n, n)}\nNotice {n}" for n in range(8)),
    ]
    edge_case_dir = write_documents(
        tmp_path,
        [make_document(*id_and_text, source=None) for id_and_text in enumerate(texts)],
    )
    for corpus_dir in (stored_tables, edge_case_dir):
        assert_matches_sql(query(spark, corpus_dir), corpus_dir, SQL[query])
