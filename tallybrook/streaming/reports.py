"""Write strategies for streaming reports.

A report's *plan* is a plain DataFrame-to-DataFrame function applied to the stream. Each class here
defines how the resulting micro-batches are written: appended, upserted, merged with the stored
rows, and so on. All of them write each batch exactly once, even when Spark replays it after a
failure.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallybrook.report import Plan, Report
from tallybrook.storage.tables import KeyedTable, LogTable, ResultTable, Table
from tallybrook.storage.workspace import cached

type OutputReader = Callable[[], DataFrame]
type Observer = Callable[[int, DataFrame, Table], None]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity plan)."""
    return rows


@dataclass(frozen=True)
class LiveReport(Report, ABC):
    """Base class for streaming reports, pairing a ``plan`` with a write strategy.

    Set ``large_state`` if the number of groups in the plan's state grows with the stream. The
    state uses the session's shuffle partition count unless ``state_partitions`` is set. Spark
    locks in both settings when the query first starts.
    """

    large_state: bool = field(default=False, kw_only=True)
    state_partitions: int | None = field(default=None, kw_only=True)

    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def connect(
        self, source: DataFrame, folder: str
    ) -> tuple[DataStreamWriter, OutputReader]:
        """Return a writer that maintains the report in ``folder`` and a function to read it."""


@dataclass(frozen=True)
class AppendReport(LiveReport):
    """Appends each row once, in the batch it arrives in. A ``limit`` applies across all batches."""

    partition_by: Sequence[str] = ()

    def connect(
        self, source: DataFrame, folder: str
    ) -> tuple[DataStreamWriter, OutputReader]:
        output_df = self.plan(source)
        writer = output_df.writeStream.format("parquet").partitionBy(*self.partition_by)
        reader = source.sparkSession.read.schema(output_df.schema)
        return writer.option("path", folder), partial(reader.parquet, folder)


@dataclass(frozen=True)
class TableReport(LiveReport):
    """A report that writes once per batch, based on the batch and the table's current contents.

    The optional ``observer`` is called after each write with the batch ID, its rows and the table.
    """

    observer: Observer | None = field(default=None, kw_only=True, compare=False)

    table_type: ClassVar[type[Table]] = ResultTable

    def connect(
        self, source: DataFrame, folder: str
    ) -> tuple[DataStreamWriter, OutputReader]:
        spark = source.sparkSession
        table = self.open_table(spark, folder)

        def read_output() -> DataFrame:
            if table.exists():
                return table.read()
            return self.at_rest(spark.createDataFrame([], source.schema).limit(0))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.observer is None:
                self.store_once(table, batch_df, batch_id)
            elif self.output_mode == "complete":
                self.store_once(table, batch_df, batch_id)
                self.observer(batch_id, table.read(), table)
            else:
                with cached(batch_df):
                    self.store_once(table, batch_df, batch_id)
                    self.observer(batch_id, batch_df, table)

        return self.plan(source).writeStream.foreachBatch(process_batch), read_output

    def open_table(self, spark: SparkSession, folder: str) -> Table:
        return self.table_type(spark, folder)

    def store_once(self, table: Table, batch_df: DataFrame, batch_id: int) -> None:
        """Write ``batch_df`` unless already committed. Version 0 is reserved for a backfill."""
        version = batch_id + 1
        if table.has_reached(version):
            # Spark commits a batch's state only if all its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        elif (output_df := self.next_write(table, batch_df)) is not None:
            table.write(output_df, version)

    @abstractmethod
    def next_write(self, table: Table, batch_df: DataFrame) -> DataFrame | None:
        """Return the rows to write for ``batch_df``, or None if there are no changes."""


@dataclass(frozen=True)
class OverwriteReport(TableReport):
    """Overwrites the table with the full running aggregate after each batch.

    ``finish`` applies final transformations that streaming does not support, such as row numbering.
    """

    finish: Plan | None = None

    output_mode = "complete"

    def at_rest(self, df: DataFrame) -> DataFrame:
        return self._finished(self.plan(df))

    def next_write(self, table: Table, batch_df: DataFrame) -> DataFrame:
        return self._finished(batch_df)

    def _finished(self, rows: DataFrame) -> DataFrame:
        return self.finish(rows) if self.finish else rows


@dataclass(frozen=True)
class UpsertReport(TableReport):
    """Upserts each batch's updated groups by ``keys``, using null-safe key matching."""

    keys: Sequence[str] = ()

    output_mode = "update"

    def open_table(self, spark: SparkSession, folder: str) -> Table:
        if ResultTable(spark, folder).exists():
            raise RuntimeError(
                f"{folder} holds a table that takes no upserts; use a new folder"
            )
        return KeyedTable(spark, folder, self.keys)

    def next_write(self, table: Table, batch_df: DataFrame) -> DataFrame:
        return batch_df


@dataclass(frozen=True)
class AppendLogReport(TableReport):
    """Like :class:`AppendReport`, but writes each batch as a log entry so it can be observed."""

    table_type = LogTable

    def next_write(self, table: Table, batch_df: DataFrame) -> DataFrame:
        return batch_df


@dataclass(frozen=True)
class UpdateLogReport(AppendLogReport):
    """Appends each batch's updated groups to a log, preserving their change history."""

    output_mode = "update"


@dataclass(frozen=True)
class SelectionReport(TableReport):
    """Selects ``k`` of the candidate rows produced by ``plan``, using ``pick(rows, k)``.

    Put filters and projections in ``plan``; otherwise they are not pushed down to the source scan.
    """

    pick: Callable[[DataFrame, int], DataFrame]
    k: int = 1

    @property
    def parameters(self) -> dict[str, object]:
        return {**super().parameters, "k": self.k}

    def with_parameters(self, k: int | None = None, **parameters: object) -> Self:
        return replace(
            super().with_parameters(**parameters), k=self.k if k is None else k
        )

    def at_rest(self, df: DataFrame) -> DataFrame:
        return self.pick(self.plan(df), self.k)


@dataclass(frozen=True)
class TopKReport(SelectionReport):
    """Selects the top ``k`` rows from the union of each batch and the stored top ``k``.

    Only ``k`` rows are retained between batches, whereas a streaming sort would retain all rows.
    """

    def next_write(self, table: Table, batch_df: DataFrame) -> DataFrame:
        if table.exists():
            batch_df = batch_df.unionByName(
                table.last_write().select(*batch_df.columns)
            )
        return self.pick(batch_df, self.k)


@dataclass(frozen=True)
class FirstKReport(SelectionReport):
    """Appends the first ``k`` rows to arrive and never retracts them.

    ``pick`` defines the order within a batch, where a streaming ``limit`` is nondeterministic.
    """

    def open_table(self, spark: SparkSession, folder: str) -> Table:
        # Every write after the first adds at least one row, so compaction never runs and the last
        # write contains only the new rows.
        return LogTable(spark, folder, max_layers=self.k + 1)

    def next_write(self, table: Table, batch_df: DataFrame) -> DataFrame | None:
        if not table.exists():
            return self.pick(batch_df, self.k)
        selected_df = self.pick(batch_df, max(0, self.k - table.read().count()))
        return None if selected_df.isEmpty() else selected_df


@dataclass(frozen=True)
class IncrementalAggregateReport(TableReport):
    """Merges each batch's ``subtotals`` into the stored totals using ``combine``.

    The table itself holds the state, so it can be backfilled from historical records. ``plan``
    transforms the stream before aggregation.
    """

    subtotals: Plan = field(kw_only=True)
    combine: Plan = field(kw_only=True)

    output_mode = "update"

    def at_rest(self, df: DataFrame) -> DataFrame:
        return self.subtotals(self.plan(df))

    def next_write(self, table: Table, batch_df: DataFrame) -> DataFrame:
        subtotals_df = self.subtotals(batch_df)
        return (
            self.combine(subtotals_df.unionByName(table.read()))
            if table.exists()
            else subtotals_df
        )
