"""Shared CLI arguments and helpers that resolve them to sources and reports."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from tallybrook.report import Report
from tallybrook.sources import schemas
from tallybrook.sources.csv_folders import CsvFolder
from tallybrook.sources.topics import StartPosition, Topic, open_topic

type Argument = Callable[[ArgumentParser], object]

DATASETS = {
    "mortality": schemas.MORTALITY,
    "movies": schemas.MOVIES,
    "vehicles": schemas.VEHICLES,
}


class UsageError(ValueError):
    """Raised when arguments parse successfully but specify an unknown name or invalid value."""


def argument(*names: str, **kwargs: object) -> Argument:
    """Return a deferred ``add_argument`` call that can be applied to any command's parser."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def combine_arguments(*arguments: Argument) -> Argument:
    """Combine arguments that commands always accept together."""
    return lambda parser: [add_argument(parser) for add_argument in arguments]


def key_and_value(text: str) -> tuple[str, str]:
    """Split ``KEY=VALUE`` at its first equals sign."""
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def seed(default: int) -> Argument:
    return argument(
        "--seed", type=int, default=default, help="seed of the random choices"
    )


def report_arguments(catalog: Mapping[str, Report]) -> Argument:
    reports_arg = argument(
        "--reports",
        nargs="+",
        choices=catalog,
        default=list(catalog),
        help="by default all",
    )
    return combine_arguments(reports_arg, REPORT_PARAMETERS)


DATASET = argument("dataset", choices=DATASETS)
CSV_FOLDER = combine_arguments(
    argument("csv_folder", help="a folder of CSV files, each with a header"),
    argument("--separator", default=",", help="what separates the cells"),
)
FILES_PER_BATCH = argument(
    "--files-per-batch", type=int, help="most new files to take at a time"
)
OUTPUT = argument(
    "output", help="the folder for the results; a rerun replaces or resumes them"
)
TOPIC_OPTIONS = argument(
    "--topic-option",
    action="append",
    default=[],
    type=key_and_value,
    metavar="KEY=VALUE",
    help="an option of Spark's Kafka connector or file source; may be repeated",
)
TOPIC = combine_arguments(
    argument("topic", help="kafka://host:port/name, or a folder in its place"),
    TOPIC_OPTIONS,
)
TRIGGER_INTERVAL = argument(
    "--every",
    metavar="INTERVAL",
    help="keep running, as in '30 seconds'; else catch up and stop",
)
START_POSITION = argument(
    "--start",
    type=StartPosition,
    choices=list(StartPosition),
    default=StartPosition.EARLIEST,
    help="where to subscribe",
)
REPORT_PARAMETERS = argument(
    "--set",
    action="append",
    default=[],
    type=key_and_value,
    metavar="REPORT.PARAMETER=VALUE",
    help="change a report's parameter, as in of_year.year=2019; may be repeated",
)
WATCHED_FOLDER = combine_arguments(CSV_FOLDER, FILES_PER_BATCH, TRIGGER_INTERVAL)
SUBSCRIPTION = combine_arguments(TOPIC, START_POSITION, TRIGGER_INTERVAL)


def csv_folder(spark: SparkSession, options: Namespace) -> CsvFolder:
    """Build the CSV source from the :data:`CSV_FOLDER` or :data:`WATCHED_FOLDER` arguments."""
    files_per_batch = getattr(options, "files_per_batch", None)
    return CsvFolder(spark, options.csv_folder, options.separator, files_per_batch)


def resolve_topic(spark: SparkSession, options: Namespace) -> Topic:
    """Open the topic specified by the :data:`TOPIC` or :data:`SUBSCRIPTION` arguments."""
    return open_topic(spark, options.topic, dict(options.topic_option))


def resolve_reports[R: Report](
    catalog: Mapping[str, R], names: list[str], overrides: list[tuple[str, str]]
) -> dict[str, R]:
    """Look up reports by name and apply parameter overrides, cast to each default's type."""
    if unknown := [name for name in names if name not in catalog]:
        raise UsageError(
            f"unknown report {unknown[0]}; choose from {', '.join(catalog)}"
        )
    reports = {name: catalog[name] for name in names}
    for key, text in overrides:
        name, _, parameter = key.partition(".")
        defaults = reports[name].parameters if name in reports else {}
        if parameter not in defaults:
            raise UsageError(f"{key} is no parameter of a chosen report")
        try:
            value = type(defaults[parameter])(text)
        except ValueError as error:
            raise UsageError(f"bad value for {key}: {text!r}") from error
        reports[name] = reports[name].with_parameters(**{parameter: value})
    return reports
