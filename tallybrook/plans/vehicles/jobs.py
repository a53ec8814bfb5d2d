"""Batch and streaming jobs for vehicle records.

A streaming job resumes when rerun with the same output folder. Without ``every`` it processes the
available data and returns; with a trigger interval such as ``"30 seconds"`` it keeps running.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallybrook.operators.aggregates import summarize_reports
from tallybrook.plans.line_and_clusters import SEED, Study, run_analysis
from tallybrook.plans.vehicles.models import samples
from tallybrook.plans.vehicles.reports import LIVE_REPORTS, filter_complete_rows
from tallybrook.sources import schemas
from tallybrook.sources.csv_folders import CsvFolder
from tallybrook.storage.tables import ResultTable
from tallybrook.streaming.console import MAX_ROWS_MULTI_REPORT, print_reports
from tallybrook.streaming.reports import LiveReport
from tallybrook.streaming.runner import run_side_by_side

CONSOLE_REPORTS = {
    name: LIVE_REPORTS[name]
    for name in (
        "small_engines",
        "by_fuel",
        "highway_frequency",
        "cylinder_count",
        "engine_range_count",
    )
}


def watch_folder(
    files: CsvFolder,
    output: str,
    reports: Mapping[str, LiveReport] = LIVE_REPORTS,
    every: str | None = None,
) -> dict[str, DataFrame]:
    """Ingest each new CSV file once and update each of ``reports`` in ``output/<name>``."""
    source = files.stream(schemas.VEHICLES)
    tables = run_side_by_side(source, reports, output, shared="records", every=every)
    return {name: tables[name] for name in reports}


def show_folder(
    files: CsvFolder,
    reports: Mapping[str, LiveReport] = CONSOLE_REPORTS,
    max_rows: int = MAX_ROWS_MULTI_REPORT,
    every: str | None = None,
) -> dict[str, DataFrame]:
    """Print ``reports`` for each CSV micro-batch and return their final, untruncated results."""
    return print_reports(files.stream(schemas.VEHICLES), reports, max_rows, every)


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``reports``, tagged by name. A count report's grouping column becomes ``value``."""

    def normalize_report(name: str, df: DataFrame) -> DataFrame:
        if "count" in df.columns:
            (group_col,) = df.drop("position", "count").columns
            df = df.select(col(group_col).cast("float").alias("value"), "count")
        return df.select(lit(name).alias("report"), "*")

    tables = (normalize_report(name, df) for name, df in reports.items())
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def summarize(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and one metric per live report, as a quick sanity check of a run."""
    total_count = coalesce(F.sum("count"), lit(0))
    metrics = {
        "total": F.max("total"),
        "small_engines": lit(None),
        "by_fuel": lit(None),
        "lowest_emission": F.sum("co2_emission"),
        "city_frequency": total_count,
        "highway_frequency": total_count,
        "cylinder_count": total_count,
        "engine_range_count": total_count,
    }
    return summarize_reports(reports, metrics, figure_type="bigint")


def write_complete_rows(vehicles: DataFrame, target: str) -> DataFrame:
    """Write the records with no missing values to the ``target`` table and return it."""
    return ResultTable(vehicles.sparkSession, target).replace(
        filter_complete_rows(vehicles)
    )


def study_engines(files: CsvFolder, output: str, seed: int = SEED) -> Study:
    """Regress cylinders on engine size with a 25% holdout and fit two engine size clusters."""
    with files.parsed_once(list(schemas.VEHICLES)) as parsed:
        return run_analysis(parsed, samples, output, seed)
