"""Tests that operators return the same results when tasks fail partway and are retried."""

import pytest
from pyspark import TaskContext

from tallybrook.llm import queries
from tallybrook.llm.core.documents import read_corpus
from tests.support import assert_rows_equal, data_dir


@pytest.mark.parametrize(
    "query", [queries.jaccard_join, queries.lm_scoring, queries.token_files]
)
def test_task_retries_do_not_change_results(spark, monkeypatch, query):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is made up")

    def read_corpus_with_failures(*args):
        documents_df = read_corpus(*args).repartition(3, "doc_id")
        return documents_df.mapInArrow(fail_on_first_attempt, documents_df.schema)

    expected = query(spark, data_dir("sf0.001")).collect()
    monkeypatch.setattr(queries, "read_corpus", read_corpus_with_failures)
    assert_rows_equal(query(spark, data_dir("sf0.001")), expected)
