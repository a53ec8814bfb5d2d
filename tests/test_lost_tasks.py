"""Tests that results are unchanged when every task reading the input fails and is retried."""

import pytest
from pyspark import TaskContext

from tallybrook.operators.json_messages import encode_messages
from tallybrook.plans.line_and_clusters import (
    fit_and_predict_with_holdout,
    rank_test_rows,
)
from tallybrook.plans.live import reports as live
from tallybrook.plans.mortality.models import samples
from tallybrook.plans.mortality.reports import cohort_ascending
from tallybrook.plans.movies.models import feature_importance
from tallybrook.sources.tables import read_table, stream_table
from tallybrook.sources.topics import FolderTopic
from tallybrook.streaming.runner import run_report_once
from tests.support import assert_rows_equal


def fail_first_task_attempt(df):
    """Pass ``df`` through unchanged, failing each task's first attempt after it emits all rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def regression(records):
    return rank_test_rows(fit_and_predict_with_holdout(samples(records)))


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("mortality", cohort_ascending),
        ("mortality", regression),
        ("movies", feature_importance),
    ],
)
def test_ranks_splits_and_forests_are_deterministic_on_task_retry(
    spark, odd_tables, table, job
):
    df = read_table(spark, odd_tables, table)
    assert_rows_equal(job(fail_first_task_attempt(df)), job(df))


@pytest.mark.parametrize(
    "report",
    [
        live.LIVE_REPORTS["by_sex"],
        live.LIVE_REPORTS["total"],
        live.DEDUPLICATED_PERCENTAGE,
    ],
    ids=["appended", "upserted", "accumulated"],
)
def test_live_report_counts_each_message_exactly_once(spark, odd_tables, report):
    stream_df = live.records(
        fail_first_task_attempt(stream_table(spark, odd_tables, "mortality_messages"))
    )
    batch_df = live.records(read_table(spark, odd_tables, "mortality_messages"))
    assert_rows_equal(run_report_once(stream_df, report), report.at_rest(batch_df))


def test_folder_topic_publishes_each_message_exactly_once(spark, odd_tables, output):
    messages_df = encode_messages(read_table(spark, odd_tables, "mortality"))
    topic = FolderTopic(spark, output)
    topic.publish(fail_first_task_attempt(messages_df), "delivery")
    assert_rows_equal(topic.read().select("value"), messages_df)
