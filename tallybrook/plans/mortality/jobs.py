"""Batch jobs over a folder of mortality CSV files. Rerunning a job overwrites its tables."""

import posixpath
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybrook.functions.numbers import decimal_number
from tallybrook.operators.aggregates import summarize_reports
from tallybrook.plans.line_and_clusters import SEED, Study, run_analysis
from tallybrook.plans.mortality.measures import CASES, FIELDS
from tallybrook.plans.mortality.models import samples
from tallybrook.plans.mortality.reports import BATCH_REPORTS
from tallybrook.report import Report
from tallybrook.session import run_concurrently
from tallybrook.sources import schemas
from tallybrook.sources.csv_folders import CsvFolder
from tallybrook.storage.tables import ResultTable
from tallybrook.storage.workspace import temporary_table


def load_table(files: CsvFolder, target: str) -> DataFrame:
    """Load all records, with numeric measures, into the table ``target`` and return it."""
    return ResultTable(files.spark, target).replace(files.read(schemas.MORTALITY))


def write_reports(
    files: CsvFolder, output: str, reports: Mapping[str, Report] = BATCH_REPORTS
) -> dict[str, DataFrame]:
    """Write ``reports``, by default all eight, in full to ``output/<name>``; return them by name.

    The CSV files are parsed once into Parquet, from which each report reads only what it needs.
    Reports with a ``position`` column are sorted by it before writing.
    """

    def write_report(name: str, records: DataFrame) -> DataFrame:
        report_df = reports[name].at_rest(records)
        if "position" in report_df.columns:
            report_df = report_df.orderBy("position")
        return ResultTable(files.spark, posixpath.join(output, name)).replace(report_df)

    with temporary_table(files.read_text(FIELDS)) as records:
        write_tasks = [partial(write_report, name, records) for name in reports]
        return dict(
            zip(reports, run_concurrently(files.spark, write_tasks), strict=True)
        )


def summarize(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and one key metric per written report, as a sanity check of a run."""
    total_cases = F.sum(decimal_number(col(CASES)))
    metrics = {
        "total": F.max("total"),
        "by_sex": total_cases,
        "by_cohort": total_cases,
        "peak_row": F.sum(CASES),
        "cohort_ascending": F.sum(CASES),
        "country_total": F.max("sum_cases"),
        "year_fraction": F.max("percentage"),
        "country_fraction": F.max("percentage"),
    }
    return summarize_reports(reports, metrics)


def study_population(files: CsvFolder, output: str, seed: int = SEED) -> Study:
    """Regress cases on population with a 25% holdout set and find two population clusters."""
    with files.parsed_once(FIELDS) as parsed:
        return run_analysis(parsed, samples, output, seed)
