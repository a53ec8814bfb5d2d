"""Queries that run live reports to completion over the captured feed ``mortality_messages``."""

from pyspark.sql import DataFrame, SparkSession

from tallybrook.operators.views import run_sql
from tallybrook.plans.live import jobs
from tallybrook.plans.live.reports import (
    LIVE_REPORTS,
    DEDUPLICATED_PERCENTAGE,
    RUNNING_REGRESSION,
)
from tallybrook.sources.tables import read_table, stream_table, table_path
from tallybrook.sources.topics import FolderTopic, StartPosition, Topic, open_topic
from tallybrook.storage.workspace import create_scratch_folder
from tallybrook.streaming.console import with_console_output
from tallybrook.streaming.reports import (
    AppendReport,
    LiveReport,
    UpsertReport,
    unchanged,
)
from tallybrook.streaming.runner import run_report_once

COHORT_RATES = """
    SELECT sex, age, COUNT(*) AS messages,
           SUM(decimal_number(suicides_no)) * 100000 / SUM(decimal_number(population))
               AS cases_per_100k
    FROM messages
    GROUP BY sex, age
"""

TOPIC_SETTING = "spark.tallybrook.topic"
START_SETTING = "spark.tallybrook.start"

_CAPTURED_FEED = "mortality_messages"


def _get_topic(spark: SparkSession, data_dir: str) -> Topic:
    return FolderTopic(spark, table_path(data_dir, _CAPTURED_FEED))


def _run(spark: SparkSession, data_dir: str, report: LiveReport) -> DataFrame:
    return jobs.stream_report(
        _get_topic(spark, data_dir), create_scratch_folder(spark), report
    )


def _run_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return jobs.stream_named_report(
        _get_topic(spark, data_dir), create_scratch_folder(spark), name
    )


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into six string fields."""
    return _run(spark, data_dir, AppendReport(unchanged))


def count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages without decoding them."""
    return run_report_once(
        stream_table(spark, data_dir, _CAPTURED_FEED), LIVE_REPORTS["total"]
    )


def rows_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per country."""
    return _run_named(spark, data_dir, "rows_per_country")


def by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages for females."""
    return _run_named(spark, data_dir, "by_sex")


def by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages for males aged 75 and over."""
    return _run_named(spark, data_dir, "by_cohort")


def country_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum case count in a single message for each country."""
    return _run_named(spark, data_dir, "country_max")


def cohort_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum case count in a single message for females aged 15 to 24."""
    return _run_named(spark, data_dir, "cohort_min")


def country_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cases of the Russian Federation."""
    return _run_named(spark, data_dir, "country_total")


def year_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases as a percentage of population for 2009."""
    return _run_named(spark, data_dir, "year_percentage")


def country_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases as a percentage of population for each country."""
    return _run_named(spark, data_dir, "country_percentage")


def replay_safe_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-country percentage over deduplicated records."""
    return _run(spark, data_dir, DEDUPLICATED_PERCENTAGE)


def running_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of cases on population over all complete messages."""
    return _run(spark, data_dir, RUNNING_REGRESSION)


def side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine live reports concurrently and return the row count and key metric of each."""
    return jobs.summarize(
        jobs.stream_reports(_get_topic(spark, data_dir), create_scratch_folder(spark))
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, shard, offset and failure reason of each quarantined message."""
    validation_result = jobs.validate_messages(
        _get_topic(spark, data_dir), create_scratch_folder(spark)
    )
    return validation_result.quarantined.drop("value")


def hourly_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per hour of ``sent_at``: total, unreadable, missing cases and late."""
    return jobs.monitor_feed(_get_topic(spark, data_dir), create_scratch_folder(spark))


def rate_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-country percentage updates emitted after each day's messages."""
    return jobs.log_daily_percentages(
        _get_topic(spark, data_dir), create_scratch_folder(spark)
    )


def backfill_then_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-country percentage over the ``mortality`` table and the feed combined."""
    history = read_table(spark, data_dir, "mortality")
    return jobs.backfill_then_stream(
        history, _get_topic(spark, data_dir), create_scratch_folder(spark)
    )


def expected_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cases for each message with a linear model fitted on the ``mortality`` table."""
    history = read_table(spark, data_dir, "mortality")
    return jobs.predict_cases(
        history, _get_topic(spark, data_dir), create_scratch_folder(spark)
    )


def topic_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-country percentage over the configured topic, by default the captured feed.

    ``spark.tallybrook.topic`` takes an address such as ``kafka://host:9092/name`` and
    ``spark.tallybrook.start`` takes ``earliest`` or ``latest``.
    """
    address = spark.conf.get(TOPIC_SETTING, None)
    topic = open_topic(spark, address) if address else _get_topic(spark, data_dir)
    start = StartPosition(spark.conf.get(START_SETTING, StartPosition.EARLIEST.value))
    return jobs.stream_report(topic, create_scratch_folder(spark), start=start)


def console_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch of the per-country percentage and return the final result table."""
    return _run(
        spark, data_dir, with_console_output(LIVE_REPORTS["country_percentage"])
    )


def cohort_rates_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases per 100,000 people by sex and age band, using SQL over the string fields."""

    def run_query(rows: DataFrame, sql_text: str = COHORT_RATES) -> DataFrame:
        return run_sql(spark, sql_text, {"Messages": rows})

    return _run(spark, data_dir, UpsertReport(run_query, ["sex", "age"]))
