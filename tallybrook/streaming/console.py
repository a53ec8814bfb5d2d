"""Console output for streams. No state is kept between runs, so each run starts from scratch."""

import threading
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from tallybrook.storage.tables import Table
from tallybrook.storage.workspace import create_scratch_folder, temporary_table
from tallybrook.streaming.reports import (
    AppendReport,
    AppendLogReport,
    FirstKReport,
    LiveReport,
    TableReport,
    UpsertReport,
)
from tallybrook.streaming.runner import run_side_by_side, start_report, start_stream

MAX_ROWS = 1000
MAX_ROWS_MULTI_REPORT = 20

_console_lock = threading.Lock()


def print_stream(
    df: DataFrame, output_mode: str, max_rows: int = MAX_ROWS, every: str | None = None
) -> StreamingQuery:
    """Print up to ``max_rows`` rows per batch in append, update or complete ``output_mode``.

    Spark's built-in console sink collects the entire batch before printing the first rows; this
    collects only the rows it prints.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the entire batch is consumed, not just the displayed rows.
        # Materialize instead of caching, because Spark cannot read a sorted batch from its cache.
        renamed_df = batch_df.toDF(
            *(f"cell_{index}" for index in range(len(batch_df.columns)))
        )
        indexed_df = renamed_df.withColumn("place", monotonically_increasing_id())
        with temporary_table(indexed_df) as materialized_df:
            ordered_df = (
                materialized_df.orderBy("place").drop("place").toDF(*batch_df.columns)
            )
            _print_batch(ordered_df, batch_id, max_rows)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(show_batch)
    return start_stream(writer, create_scratch_folder(df.sparkSession), every)


def print_report(
    source: DataFrame,
    report: LiveReport,
    max_rows: int = MAX_ROWS,
    every: str | None = None,
) -> StreamingQuery:
    """Print new rows, updated groups or the full table after each batch, by ``report`` type."""
    if not isinstance(report, TableReport):
        return print_stream(report.plan(source), report.output_mode, max_rows, every)
    folder = create_scratch_folder(source.sparkSession)
    return start_report(
        source, with_console_output(report, max_rows), folder, every
    ).query


def print_reports(
    source: DataFrame,
    reports: Mapping[str, LiveReport],
    max_rows: int = MAX_ROWS_MULTI_REPORT,
    every: str | None = None,
) -> dict[str, DataFrame]:
    """Run ``reports`` concurrently on one read of ``source``, printing batches by report name.

    Blocks until all reports finish and returns their final results, untruncated. If one fails, the
    others are stopped and its error is raised.
    """
    console_reports = {
        name: with_console_output(report, max_rows, name)
        for name, report in reports.items()
    }
    folder = create_scratch_folder(source.sparkSession)
    tables = run_side_by_side(
        source, console_reports, folder, "input", every, promptly=True
    )
    return {name: tables[name] for name in reports}


def with_console_output(
    report: AppendReport | TableReport, max_rows: int = MAX_ROWS, name: str = ""
) -> TableReport:
    """Return an equivalent report that prints each batch in addition to updating its table."""
    if isinstance(report, AppendReport):
        report = AppendLogReport(report.plan)

    def show_batch(batch_id: int, batch_df: DataFrame, table: Table) -> None:
        if isinstance(report, FirstKReport):
            df = (
                table.last_write()
                if table.has_reached(batch_id + 1)
                else table.read().limit(0)
            )
        else:
            df = (
                batch_df
                if isinstance(report, AppendLogReport | UpsertReport)
                else table.read()
            )
        _print_batch(df, batch_id, max_rows, name)

    return replace(report, observer=show_batch)


def _print_batch(df: DataFrame, batch_id: int, max_rows: int, name: str = "") -> None:
    heading = f"Batch {batch_id}{name and ' of ' + name}: {df.count()} rows"
    with _console_lock:
        print(heading)
        df.show(max_rows)
