"""Report history, stored as end-of-day snapshots."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallybrook.report import Plan
from tallybrook.storage.tables import KeyedTable, Table
from tallybrook.streaming.reports import (
    IncrementalAggregateReport,
    LiveReport,
    OutputReader,
)


@dataclass(frozen=True)
class DailyHistory(LiveReport):
    """Logs one entry per calendar day, regardless of micro-batch boundaries.

    ``plan`` assigns each row a ``day``. Rows are read once and aggregated into daily ``subtotals``,
    which ``combine`` merges with the stored ones; raw rows are not retained. ``entries`` converts
    the subtotals into the report's end-of-day output, with at most one row per day and ``keys``.

    Each day's entry is appended to the log as a separate partition. If late data arrives for a day
    that is already logged, all entries from the first changed day onward are appended again and
    supersede the old ones, so a resumed run always produces the same log as a fresh run.
    """

    subtotals: Plan = field(kw_only=True)
    combine: Plan = field(kw_only=True)
    entries: Plan = field(kw_only=True)
    keys: Sequence[str] = field(kw_only=True)

    def at_rest(self, df: DataFrame) -> DataFrame:
        return self.entries(self.subtotals(self.plan(df)))

    def connect(
        self, source: DataFrame, folder: str
    ) -> tuple[DataStreamWriter, OutputReader]:
        log = KeyedTable(source.sparkSession, folder, ["day", *self.keys])
        accumulator = _HistoryAccumulator(
            self.plan,
            subtotals=self.subtotals,
            combine=self.combine,
            entries=self.entries,
            log=log,
        )
        writer, read_subtotals = accumulator.connect(
            source, posixpath.join(folder, "_subtotals")
        )

        def read_history() -> DataFrame:
            history_df = log.read() if log.exists() else self.entries(read_subtotals())
            return history_df.select("day", *history_df.drop("day").columns)

        return writer, read_history


@dataclass(frozen=True)
class _HistoryAccumulator(IncrementalAggregateReport):
    """Maintains the subtotals and keeps ``log`` in sync with them, even on a replayed batch."""

    entries: Plan = field(kw_only=True)
    log: KeyedTable = field(kw_only=True)

    def store_once(self, table: Table, batch_df: DataFrame, batch_id: int) -> None:
        super().store_once(table, batch_df, batch_id)
        pending_df = self.entries(table.read())
        if self.log.exists():
            first_changed_day_df = pending_df.exceptAll(
                self.log.read().select(pending_df.columns)
            ).agg(F.min("day"))
            pending_df = pending_df.filter(col("day") >= first_changed_day_df.scalar())
        if not self.log.has_reached(batch_id + 1) and not pending_df.isEmpty():
            self.log.write(
                pending_df.repartition("day"), batch_id + 1, partition_by=["day"]
            )
