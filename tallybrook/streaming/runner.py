"""Start streaming reports, await their termination and read their output.

Each report has its own folder, which also contains its checkpoint. Restarting a report on the same
folder resumes it. Without ``every``, it processes all available input and then stops; with a
trigger interval such as ``"30 seconds"``, it runs until stopped.
"""

import posixpath
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallybrook.session import SHUFFLE_PARTITIONS, session_settings
from tallybrook.storage.files import SharedPath
from tallybrook.storage.tables import KeyedTable, LogTable, ResultTable
from tallybrook.storage.workspace import create_scratch_folder
from tallybrook.streaming.reports import (
    AppendReport,
    LiveReport,
    OutputReader,
    unchanged,
)

_CHECKPOINT = "_checkpoint"
_POLL_SECONDS = 0.2
_MIN_TRIGGER_INTERVAL = "0.05 seconds"

# Keep unbounded state off-heap in RocksDB and use changelog checkpointing.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition is a RocksDB instance that would reserve disk and memory regardless of size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class RunningReport:
    """A started report's streaming query and a function that reads its current output."""

    query: StreamingQuery
    rows: OutputReader


def start_stream(
    writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint in ``folder``."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", posixpath.join(folder, _CHECKPOINT)
    ).start()


def start_report(
    source: DataFrame, report: LiveReport, folder: str, every: str | None = None
) -> RunningReport:
    """Start or resume ``report`` on the stream ``source`` without blocking.

    Rejects a folder that was initialized with a different report or different parameters.
    """
    spark = source.sparkSession
    _reject_output_without_checkpoint(spark, folder)
    identity_file = SharedPath(spark, posixpath.join(folder, _CHECKPOINT, "report"))
    stored_identity = (
        identity_file.read_bytes().decode() if identity_file.exists() else None
    )
    if stored_identity and stored_identity != report.identity:
        raise RuntimeError(
            f"{folder} holds {stored_identity}, not {report.identity}; use a new folder"
        )
    writer, read_output = report.connect(source, folder)
    with session_settings(spark, _state_settings(report)):
        query = start_stream(writer.outputMode(report.output_mode), folder, every)
    if stored_identity is None:
        identity_file.create_file(report.identity.encode())
    return RunningReport(query, read_output)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    pending = list(queries)
    try:
        while pending:
            pending = [
                query for query in pending if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in pending:
            query.stop()


def run_report(
    source: DataFrame, report: LiveReport, folder: str, every: str | None = None
) -> DataFrame:
    """Run ``report`` in ``folder`` until its query terminates, then return its output."""
    running = start_report(source, report, folder, every)
    await_all([running.query])
    return running.rows()


def run_report_once(source: DataFrame, report: LiveReport) -> DataFrame:
    """Run ``report`` once on all data available in ``source``, using a temporary checkpoint."""
    return run_report(source, report, create_scratch_folder(source.sparkSession))


def run_side_by_side(
    source: DataFrame,
    reports: Mapping[str, LiveReport],
    output: str,
    shared: str,
    every: str | None = None,
    promptly: bool = False,
) -> dict[str, DataFrame]:
    """Run ``reports`` concurrently, each in ``output/<name>``, and return their output by name.

    The source is read and parsed once into the staging table ``output/<shared>``, which is also
    returned. Each report streams from that table with its own checkpoint, so it reads only the
    columns it needs, and a report added later catches up from the beginning.

    Without ``every``, the reports process all available input as one batch, which is cheapest.
    With ``promptly``, they process each source batch as soon as it is written.
    """
    if shared in reports:
        raise ValueError(
            f"no report may be called {shared}, like the table that they follow"
        )
    spark = source.sparkSession
    staging_folder = posixpath.join(output, shared)
    running: dict[str, RunningReport] = {}
    with ExitStack() as stack:

        def start(
            name: str, df: DataFrame, report: LiveReport, interval: str | None
        ) -> None:
            running[name] = start_report(
                df, report, posixpath.join(output, name), interval
            )
            stack.callback(running[name].query.stop)

        start(shared, source, AppendReport(unchanged), every)
        tail_staging = every is None and promptly
        if every is None and not promptly:
            await_all([running[shared].query])
        staging_df = spark.readStream.schema(source.schema).parquet(staging_folder)
        for name, report in reports.items():
            start(
                name,
                staging_df,
                report,
                _MIN_TRIGGER_INTERVAL if tail_staging else every,
            )
        if tail_staging:
            _await_leader_and_followers(
                running[shared].query, [running[name].query for name in reports]
            )
        else:
            await_all(report.query for report in running.values())
    return {name: report.rows() for name, report in running.items()}


def _await_leader_and_followers(
    leader: StreamingQuery, followers: list[StreamingQuery]
) -> None:
    """Wait for ``leader`` to terminate and ``followers`` to catch up, propagating any failure."""
    while not leader.awaitTermination(_POLL_SECONDS):
        await_all(query for query in followers if not query.isActive)
    # Wait twice: the first call may return on a poll that began before the leader's last write.
    for query in followers * 2:
        query.processAllAvailable()


def _reject_output_without_checkpoint(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` has streaming output but no checkpoint.

    A new checkpoint restarts batch IDs at 0, so new batches would be mistaken for replays.
    """
    path = SharedPath(spark, folder)
    if (path / _CHECKPOINT).exists():
        return
    tables = (
        table_type(spark, folder) for table_type in (ResultTable, KeyedTable, LogTable)
    )
    if (path / "_spark_metadata").exists() or any(
        table.has_reached(1) for table in tables
    ):
        raise RuntimeError(f"{folder} has output but no checkpoint; use a new folder")


def _state_settings(report: LiveReport) -> Mapping[str, str]:
    settings = dict(_LARGE_STATE_SETTINGS) if report.large_state else {}
    if report.state_partitions is not None:
        settings[SHUFFLE_PARTITIONS] = str(report.state_partitions)
    return settings
