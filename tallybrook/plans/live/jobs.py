"""Jobs that publish mortality records to a topic or consume them from one.

A consumer job resumes when it is rerun with the same output folder. Without ``every`` it processes
the available messages and returns; with an interval such as ``"30 seconds"`` it keeps running.
"""

import posixpath
import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybrook.functions.numbers import decimal_number
from tallybrook.ml.linear import LinearModel
from tallybrook.operators.aggregates import summarize_reports
from tallybrook.operators.cleaning import drop_missing
from tallybrook.operators.json_messages import encode_messages, prefilter_messages
from tallybrook.operators.screening import ValidationResult
from tallybrook.plans.live.monitoring import (
    FEED_HEALTH,
    MESSAGE_SPLITTER,
    VALIDATED_MESSAGES,
)
from tallybrook.plans.live.reports import (
    BLENDED_PERCENTAGE,
    LIVE_REPORTS,
    PERCENTAGE_HISTORY,
    records,
)
from tallybrook.plans.mortality.measures import CASES, FIELDS, POPULATION, cast_measures
from tallybrook.plans.mortality.models import fit_cases_regression
from tallybrook.sources import schemas
from tallybrook.sources.csv_folders import CsvFolder
from tallybrook.sources.topics import StartPosition, Topic
from tallybrook.storage.tables import ResultTable
from tallybrook.streaming.publishing import start_publisher
from tallybrook.streaming.reports import AppendReport, LiveReport
from tallybrook.streaming.runner import (
    await_all,
    run_report,
    run_side_by_side,
    start_report,
)


def publish_records(files: CsvFolder, topic: Topic) -> None:
    """Publish each CSV record as a JSON message of six string fields; block until all are stored.

    Each call republishes all records, whereas :func:`csv_to_live_rate` publishes each file once.
    """
    topic.publish(encode_messages(files.read_text(FIELDS)), delivery=uuid.uuid4().hex)


def stream_report(
    topic: Topic,
    target: str,
    report: LiveReport = LIVE_REPORTS["country_percentage"],
    start: StartPosition = StartPosition.EARLIEST,
    every: str | None = None,
) -> DataFrame:
    """Stream a report, by default the per-country percentage, to the table ``target``."""
    return run_report(records(topic.subscribe(target, start)), report, target, every)


def stream_named_report(
    topic: Topic,
    target: str,
    name: str,
    start: StartPosition = StartPosition.EARLIEST,
    every: str | None = None,
    **parameters: str,
) -> DataFrame:
    """Stream one of the nine live reports by name, prefiltering messages before decoding."""
    report = LIVE_REPORTS[name].with_parameters(**parameters)
    messages = prefilter_messages(
        topic.subscribe(target, start), report.parameters.values()
    )
    return run_report(records(messages), report, target, every)


def stream_reports(
    topic: Topic,
    output: str,
    reports: Mapping[str, LiveReport] = LIVE_REPORTS,
    start: StartPosition = StartPosition.EARLIEST,
    every: str | None = None,
) -> dict[str, DataFrame]:
    """Stream ``reports`` concurrently from a single subscription, each to ``output/<name>``."""
    source = records(topic.subscribe(output, start))
    tables = run_side_by_side(source, reports, output, shared="records", every=every)
    return {name: tables[name] for name in reports}


def summarize(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and one key metric per live report, as a sanity check of a run."""
    total_cases = F.sum(decimal_number(col(CASES)))
    metrics = {
        "rows_per_country": F.max("count"),
        "total": F.max("total"),
        "by_sex": total_cases,
        "by_cohort": total_cases,
        "country_max": F.max("max_no_cases"),
        "cohort_min": F.min("min_no_cases"),
        "country_total": F.max("sum_cases"),
        "year_percentage": F.max("percentage"),
        "country_percentage": F.max("percentage"),
    }
    return summarize_reports(reports, metrics)


def csv_to_live_rate(
    files: CsvFolder, topic: Topic, output: str, every: str | None = None
) -> DataFrame:
    """Publish each new CSV file and stream the per-country percentage to ``output/rates``.

    The percentage covers the whole topic, including messages published before the first run.
    Duplicate records in the files are all counted; redelivered messages are deduplicated.
    """
    rates_folder = posixpath.join(output, "rates")
    raw_df = files.stream(schemas.to_string_schema(schemas.MORTALITY)).select(*FIELDS)
    with ExitStack() as stack:
        publisher = start_publisher(
            encode_messages(raw_df), topic, posixpath.join(output, "publisher"), every
        )
        stack.callback(publisher.stop)
        if every is None:
            await_all([publisher])
        source = records(topic.subscribe(rates_folder, drop_resent=True))
        report = replace(
            LIVE_REPORTS["country_percentage"], large_state=topic.may_resend
        )
        rates = start_report(source, report, rates_folder, every)
        await_all([publisher, rates.query])
    return rates.rows()


def validate_messages(
    topic: Topic,
    output: str,
    start: StartPosition = StartPosition.EARLIEST,
    every: str | None = None,
) -> ValidationResult:
    """Store valid messages decoded; quarantine the rest with their payload and failure reason."""
    validated_df = run_report(
        topic.subscribe(output, start), VALIDATED_MESSAGES, output, every
    )
    return MESSAGE_SPLITTER.separate(validated_df)


def monitor_feed(
    topic: Topic,
    target: str,
    start: StartPosition = StartPosition.EARLIEST,
    every: str | None = None,
) -> DataFrame:
    """Upsert feed health metrics per hour of ``sent_at``; late messages update earlier hours."""
    return run_report(topic.subscribe(target, start), FEED_HEALTH, target, every)


def backfill_then_stream(
    history: DataFrame,
    topic: Topic,
    target: str,
    start: StartPosition = StartPosition.EARLIEST,
    every: str | None = None,
) -> DataFrame:
    """Backfill the per-country percentage from ``history`` once, then update it from the topic."""
    table = ResultTable(history.sparkSession, target)
    if not table.exists():
        table.write(BLENDED_PERCENTAGE.at_rest(history), version=0)
    return stream_report(topic, target, BLENDED_PERCENTAGE, start, every)


def predict_cases(
    history: DataFrame,
    topic: Topic,
    output: str,
    start: StartPosition = StartPosition.EARLIEST,
    every: str | None = None,
) -> DataFrame:
    """Predict cases from each message's population and append them to ``output/predictions``.

    The first run fits a linear model on ``history`` and saves it to ``output/model``. Later runs
    load the saved model, so all predictions come from the same fit.
    """
    spark = history.sparkSession
    model_path = posixpath.join(output, "model")
    if not ResultTable(spark, model_path).exists():
        fit_cases_regression(history).save(spark, model_path)
    model = LinearModel.load(spark, model_path)

    def score(rows: DataFrame) -> DataFrame:
        valid_df = drop_missing(cast_measures(rows), [POPULATION])
        return model.predict(valid_df.select("message_id", POPULATION, CASES))

    return stream_report(
        topic, posixpath.join(output, "predictions"), AppendReport(score), start, every
    )


def log_daily_percentages(
    topic: Topic, output: str, every: str | None = None
) -> DataFrame:
    """Log the per-country percentage updates emitted after each day's messages."""
    return run_report(topic.subscribe(output), PERCENTAGE_HISTORY, output, every)
