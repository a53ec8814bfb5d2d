"""CLI command handlers. Each runs a job and prints a summary of the result."""

from argparse import Namespace
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallybrook.cli import arguments
from tallybrook.cli.arguments import (
    CSV_FOLDER,
    DATASET,
    DATASETS,
    TRIGGER_INTERVAL,
    OUTPUT,
    REPORT_PARAMETERS,
    START_POSITION,
    SUBSCRIPTION,
    TOPIC,
    TOPIC_OPTIONS,
    WATCHED_FOLDER,
    Argument,
    UsageError,
    argument,
    resolve_reports,
    csv_folder,
    resolve_topic,
)
from tallybrook.operators.cleaning import normalize_names
from tallybrook.operators.profiling import preview
from tallybrook.operators.views import run_sql
from tallybrook.plans import intake, line_and_clusters
from tallybrook.plans.live import jobs as live
from tallybrook.plans.live import reports as live_reports
from tallybrook.plans.mortality import jobs as mortality
from tallybrook.plans.mortality.reports import BATCH_REPORTS
from tallybrook.plans.movies import jobs as movies
from tallybrook.plans.movies import models as movie_models
from tallybrook.plans.movies import reports as movie_reports
from tallybrook.plans.vehicles import jobs as vehicles
from tallybrook.plans.vehicles import reports as vehicle_reports
from tallybrook.sources import schemas
from tallybrook.sources.csv_folders import CsvFolder
from tallybrook.sources.tables import stream_parquet
from tallybrook.sources.topics import open_topic
from tallybrook.storage.tables import read_output
from tallybrook.storage.workspace import create_scratch_folder
from tallybrook.streaming.console import (
    MAX_ROWS,
    MAX_ROWS_MULTI_REPORT,
    print_report,
    print_reports,
    print_stream,
)
from tallybrook.streaming.runner import await_all

type Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Command, tuple[Argument, ...]]] = {}

_CATALOGS = {
    "mortality": live_reports.LIVE_REPORTS,
    "movies": movie_reports.LIVE_REPORTS,
    "vehicles": vehicle_reports.LIVE_REPORTS,
}
_HISTORY = argument("history", help="a stored table of past records")
_LISTINGS = argument(
    "listings", help="a growing Parquet table of movies, such as ingest writes"
)
_MAX_ROWS = argument("--max-rows", type=int, help="most rows to print at a time")


def command(*command_args: Argument) -> Callable[[Command], Command]:
    """Register the decorated function as a hyphenated subcommand accepting ``command_args``."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, command_args
        return handler

    return register


@command(CSV_FOLDER)
def inspect(spark: SparkSession, options: Namespace) -> None:
    """Show the first records, inferred column types and null counts of a CSV folder."""
    source = csv_folder(spark, options)
    preview(source.read_text()).rows.show(truncate=False)
    source.profile().show(MAX_ROWS, truncate=False)


@command(DATASET, WATCHED_FOLDER, OUTPUT)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append each new CSV file to a typed table, exactly once."""
    schema = DATASETS[options.dataset]
    table = intake.ingest(
        csv_folder(spark, options), schema, options.output, options.every
    )
    print(f"{table.count()} records")


@command(DATASET, CSV_FOLDER, OUTPUT)
def screen(spark: SparkSession, options: Namespace) -> None:
    """Write valid CSV records to a typed table and quarantine those that do not fully parse."""
    source = csv_folder(spark, options)
    result = intake.validate_records(source, DATASETS[options.dataset], options.output)
    result.quarantined.groupBy("reason", "bad_column").count().show()


@command(CSV_FOLDER, OUTPUT)
def mortality_load(spark: SparkSession, options: Namespace) -> None:
    """Load the mortality CSV files into a table with numeric measure columns."""
    print(
        f"{mortality.load_table(csv_folder(spark, options), options.output).count()} records"
    )


@command(CSV_FOLDER, OUTPUT, arguments.report_arguments(BATCH_REPORTS))
def mortality_reports(spark: SparkSession, options: Namespace) -> None:
    """Write the batch reports for the mortality CSV files."""
    reports = resolve_reports(BATCH_REPORTS, options.reports, options.set)
    tables = mortality.write_reports(
        csv_folder(spark, options), options.output, reports
    )
    mortality.summarize(tables).show()


@command(CSV_FOLDER, OUTPUT, arguments.seed(line_and_clusters.SEED))
def mortality_study(spark: SparkSession, options: Namespace) -> None:
    """Regress cases on population and find two population clusters."""
    source = csv_folder(spark, options)
    _show_study(mortality.study_population(source, options.output, options.seed))


@command(CSV_FOLDER, TOPIC)
def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish every mortality CSV record as a JSON message."""
    live.publish_records(csv_folder(spark, options), resolve_topic(spark, options))


@command(WATCHED_FOLDER, TOPIC, OUTPUT)
def csv_to_live_rate(spark: SparkSession, options: Namespace) -> None:
    """Publish each new mortality CSV file and update the per-country case percentage."""
    source = csv_folder(spark, options)
    topic = resolve_topic(spark, options)
    live.csv_to_live_rate(source, topic, options.output, options.every).show()


@command(
    SUBSCRIPTION,
    OUTPUT,
    argument(
        "--replay-safe", action="store_true", help="count a resent record only once"
    ),
)
def live_rate(spark: SparkSession, options: Namespace) -> None:
    """Stream a topic and compute cases as a percentage of population per country."""
    default_report = live_reports.LIVE_REPORTS["country_percentage"]
    report = (
        live_reports.DEDUPLICATED_PERCENTAGE if options.replay_safe else default_report
    )
    topic = resolve_topic(spark, options)
    live.stream_report(
        topic, options.output, report, options.start, options.every
    ).show()


@command(_HISTORY, SUBSCRIPTION, OUTPUT)
def backfilled_rate(spark: SparkSession, options: Namespace) -> None:
    """Backfill the per-country case percentage from history, then update it from a topic."""
    history_df = read_output(spark, options.history)
    topic = resolve_topic(spark, options)
    live.backfill_then_stream(
        history_df, topic, options.output, options.start, options.every
    ).show()


@command(TOPIC, OUTPUT, TRIGGER_INTERVAL)
def rate_history(spark: SparkSession, options: Namespace) -> None:
    """Write daily snapshots of the per-country case percentage from a topic."""
    live.log_daily_percentages(
        resolve_topic(spark, options), options.output, options.every
    ).show()


@command(SUBSCRIPTION, OUTPUT, arguments.report_arguments(live_reports.LIVE_REPORTS))
def mortality_watch(spark: SparkSession, options: Namespace) -> None:
    """Run the streaming mortality reports on a topic."""
    reports = resolve_reports(live_reports.LIVE_REPORTS, options.reports, options.set)
    topic = resolve_topic(spark, options)
    tables = live.stream_reports(
        topic, options.output, reports, options.start, options.every
    )
    live.summarize(tables).show()


@command(SUBSCRIPTION, OUTPUT)
def dead_letters(spark: SparkSession, options: Namespace) -> None:
    """Decode and store valid messages from a topic, and quarantine invalid ones."""
    topic = resolve_topic(spark, options)
    result = live.validate_messages(topic, options.output, options.start, options.every)
    result.quarantined.groupBy("reason").count().show()


@command(SUBSCRIPTION, OUTPUT)
def feed_health(spark: SparkSession, options: Namespace) -> None:
    """Track a topic's volume, invalid messages and late arrivals by the hour they were sent."""
    topic = resolve_topic(spark, options)
    health_df = live.monitor_feed(topic, options.output, options.start, options.every)
    health_df.orderBy("day", "hour", ascending=False).show()


@command(SUBSCRIPTION, OUTPUT)
def running_line(spark: SparkSession, options: Namespace) -> None:
    """Fit a streaming linear regression of cases on population from a topic."""
    topic = resolve_topic(spark, options)
    report = live_reports.RUNNING_REGRESSION
    live.stream_report(
        topic, options.output, report, options.start, options.every
    ).show()


@command(_HISTORY, SUBSCRIPTION, OUTPUT)
def expected_cases(spark: SparkSession, options: Namespace) -> None:
    """Regress cases on population using historical records, then score a topic's messages."""
    history_df = read_output(spark, options.history)
    topic = resolve_topic(spark, options)
    live.predict_cases(
        history_df, topic, options.output, options.start, options.every
    ).show()


@command(WATCHED_FOLDER, OUTPUT, arguments.report_arguments(movie_reports.LIVE_REPORTS))
def movies_watch(spark: SparkSession, options: Namespace) -> None:
    """Run the streaming movie reports on a folder of CSV files."""
    reports = resolve_reports(movie_reports.LIVE_REPORTS, options.reports, options.set)
    tables = movies.watch_folder(
        csv_folder(spark, options), options.output, reports, options.every
    )
    movies.summarize(tables).show()


@command(_LISTINGS, OUTPUT, TRIGGER_INTERVAL)
def movies_leaderboards(spark: SparkSession, options: Namespace) -> None:
    """Write a snapshot of the top ten movies after each day's files."""
    listings_stream = stream_parquet(spark, options.listings)
    snapshots_df = movies.log_daily_leaderboards(
        listings_stream, options.output, options.every
    )
    snapshots_df.orderBy(snapshots_df["day"].desc(), "position").show(10)


@command(_LISTINGS, OUTPUT, TRIGGER_INTERVAL)
def movies_catalogue(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest listing for each movie id into the catalogue."""
    listings_stream = stream_parquet(spark, options.listings)
    print(
        f"{movies.upsert_catalogue(listings_stream, options.output, options.every).count()} movies"
    )


@command(
    WATCHED_FOLDER,
    OUTPUT,
    argument(
        "--min-rating", type=float, default=8.0, help="what counts as highly rated"
    ),
)
def movies_scorecard(spark: SparkSession, options: Namespace) -> None:
    """Track the listing count, rating sum and highly rated share by genre tag and year."""
    listings_stream = csv_folder(spark, options).stream(schemas.MOVIES)
    movies.stream_tag_scorecard(
        listings_stream, options.output, options.min_rating, options.every
    ).show()


@command(CSV_FOLDER, OUTPUT, arguments.seed(movie_models.SEED))
def movies_forest(spark: SparkSession, options: Namespace) -> None:
    """Train a random forest rating model on movie CSV files and measure its held-out error."""
    evaluation = movies.evaluate_rating_forest(
        csv_folder(spark, options), options.output, options.seed
    )
    _show_tables(evaluation.tables)


@command(_HISTORY, WATCHED_FOLDER, OUTPUT, arguments.seed(movie_models.SEED))
def movies_score(spark: SparkSession, options: Namespace) -> None:
    """Train a random forest on historical listings and predict ratings for incoming movies."""
    history_df = read_output(spark, options.history)
    listings_stream = csv_folder(spark, options).stream(schemas.MOVIES)
    movies.predict_ratings(
        history_df, listings_stream, options.output, options.seed, options.every
    ).show()


@command(
    WATCHED_FOLDER, OUTPUT, arguments.report_arguments(vehicle_reports.LIVE_REPORTS)
)
def vehicles_watch(spark: SparkSession, options: Namespace) -> None:
    """Run the streaming vehicle reports on a folder of CSV files."""
    reports = resolve_reports(
        vehicle_reports.LIVE_REPORTS, options.reports, options.set
    )
    source = csv_folder(spark, options)
    vehicles.summarize(
        vehicles.watch_folder(source, options.output, reports, options.every)
    ).show()


@command(CSV_FOLDER, OUTPUT, arguments.seed(line_and_clusters.SEED))
def vehicles_study(spark: SparkSession, options: Namespace) -> None:
    """Regress cylinders on engine size and find two engine-size clusters."""
    _show_study(
        vehicles.study_engines(csv_folder(spark, options), options.output, options.seed)
    )


@command(
    DATASET,
    argument(
        "source",
        help="a topic of mortality messages, or a folder of the others' CSV files",
    ),
    argument(
        "reports", nargs="+", help="the names of any of the dataset's live reports"
    ),
    REPORT_PARAMETERS,
    TOPIC_OPTIONS,
    START_POSITION,
    TRIGGER_INTERVAL,
    _MAX_ROWS,
)
def console(spark: SparkSession, options: Namespace) -> None:
    """Print one or more streaming reports after each micro-batch."""
    reports = resolve_reports(_CATALOGS[options.dataset], options.reports, options.set)
    source = _read_stream(spark, options.dataset, options.source, options)
    if len(reports) > 1:
        print_reports(
            source, reports, options.max_rows or MAX_ROWS_MULTI_REPORT, options.every
        )
    else:
        (report,) = reports.values()
        await_all(
            [print_report(source, report, options.max_rows or MAX_ROWS, options.every)]
        )


@command(
    argument("text", help="a Spark SQL query"),
    argument(
        "--view",
        action="append",
        nargs=3,
        required=True,
        metavar=("NAME", "KIND", "SOURCE"),
        help="an input; may be repeated",
    ),
    argument("--mode", choices=("append", "update", "complete"), default="update"),
    TOPIC_OPTIONS,
    START_POSITION,
    TRIGGER_INTERVAL,
    _MAX_ROWS,
)
def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against named views and print the result.

    KIND 'table' and 'csv' are batch sources; 'csv' infers its schema. KIND 'mortality' streams a
    topic, while 'movies' and 'vehicles' stream a folder of CSV files. Streaming results are
    printed after each micro-batch in the given output mode. Spaces in column names become
    underscores. decimal_number(text) parses a string as a number, returning null if it is invalid.
    """
    views = {
        name: _load_view(spark, kind, path, options)
        for name, kind, path in options.view
    }
    result = run_sql(spark, options.text, views)
    max_rows = options.max_rows or MAX_ROWS
    if result.isStreaming:
        await_all([print_stream(result, options.mode, max_rows, options.every)])
    else:
        result.show(max_rows)


@command(argument("table", help="the folder of a table that a job has written"))
def show(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows and the column types of a stored table."""
    table_preview = preview(read_output(spark, options.table))
    table_preview.rows.show(truncate=False)
    print(table_preview.describe_columns())


def _read_stream(
    spark: SparkSession, dataset: str, source: str, options: Namespace
) -> DataFrame:
    if dataset == "mortality":
        topic = open_topic(spark, source, dict(options.topic_option))
        return live_reports.records(
            topic.subscribe(create_scratch_folder(spark), options.start)
        )
    return CsvFolder(spark, source).stream(DATASETS[dataset])


def _load_view(
    spark: SparkSession, kind: str, source: str, options: Namespace
) -> DataFrame:
    if kind == "table":
        return normalize_names(read_output(spark, source))
    if kind == "csv":
        return CsvFolder(spark, source).read_inferred()
    if kind in DATASETS:
        return _read_stream(spark, kind, source, options)
    raise UsageError(
        f"unknown kind of view {kind}; choose from table, csv, {', '.join(DATASETS)}"
    )


def _show_study(result: line_and_clusters.Study) -> None:
    predictions_df = result.tables["test_predictions"].orderBy("label", ascending=False)
    _show_tables({**result.tables, "test_predictions": predictions_df})


def _show_tables(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        df.show()
