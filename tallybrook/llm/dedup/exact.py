"""Exact deduplication of an append-only folder of Parquet documents using stateful streaming.

Each incoming document is reduced to its digest, ID and row locator. Keyed RocksDB state, which
never expires, tracks for each digest the document count, the ID and locator of the retained
document, and the locator of the first document seen. No text is stored in the state. When a digest
recurs, the new texts and the first-seen text are fetched by locator and compared byte for byte.
Digests therefore only identify candidate duplicates and never establish equality on their own.

The state is a streaming aggregate, so duplicates of a frequent text are combined map-side.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from tallybrook.llm.core.documents import doc_id, select_rows_by_key, row_key
from tallybrook.llm.core.steps import create_step_folder, store, stored, temporary_steps
from tallybrook.llm.dedup.locators import row_locator, fetch_rows
from tallybrook.sources.tables import file_stream_options
from tallybrook.storage.tables import Table
from tallybrook.storage.workspace import create_scratch_folder
from tallybrook.streaming.reports import AppendReport, UpdateLogReport
from tallybrook.streaming.runner import run_report


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class Deduplicator:
    """Incrementally deduplicates the Parquet files under ``source``, storing state in ``folder``.

    Ingested files must not be moved or deleted, because row locators reference them.
    ``digest`` can be any bytes-to-bytes function: a weaker hash affects speed, not correctness.
    """

    spark: SparkSession
    source: str
    schema: StructType
    folder: str
    files_per_batch: int | None = None
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> DataFrame:
        """Ingest files added since the last call and return results for all documents seen so far.

        Each row has ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        Texts are compared byte for byte, with null treated as empty. Each duplicate group retains
        the row with the largest ID; a row with a null ID is retained only if all IDs are null.
        Ties go to the last row by file and row index, so exactly one row per group is ``kept``.
        """
        reader = self.spark.readStream.schema(self.schema)
        documents = reader.options(**file_stream_options(self.files_per_batch)).parquet(
            self.source
        )
        arrivals_path = posixpath.join(self.folder, "arrivals")
        arrivals = run_report(
            documents, AppendReport(self._fingerprints), arrivals_path
        )

        reader = self.spark.readStream.schema(arrivals.schema)
        arrivals_stream = reader.options(
            **file_stream_options(self.files_per_batch)
        ).parquet(arrivals_path)
        report = _CheckedLog(
            _union_with_group_state, check=self._check_hits, large_state=True
        )
        update_log = run_report(
            arrivals_stream, report, posixpath.join(self.folder, "groups")
        )
        return self._decide(arrivals, update_log)

    def _fingerprints(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            self.digest(_text_bytes()).alias("digest"),
            doc_id(),
            row_locator(documents).alias("locator"),
            current_timestamp().alias("arrived"),
        )

    def _check_hits(self, batch: DataFrame) -> DataFrame:
        """Return the batch's groups, setting ``collided`` if a new text differs from the first."""
        batch = store(batch)
        groups = batch.filter(col("size").isNotNull())
        duplicate_groups = groups.filter(col("size") > 1)
        new_members = batch.filter(col("size").isNull()).join(
            duplicate_groups, "digest", "semi"
        )
        texts = fetch_rows(
            new_members.union(duplicate_groups), StructType([self.schema["text"]])
        )
        collisions = (
            texts.groupBy(self.digest(_text_bytes()).alias("digest"))
            .agg((F.min(_text_bytes()) != F.max(_text_bytes())).alias("collided"))
            .filter("collided")
        )
        return groups.select("digest", "size", "keeper").join(
            store(collisions), "digest", "left"
        )

    def _decide(self, arrivals: DataFrame, update_log: DataFrame) -> DataFrame:
        # A group's size and keeper never decrease, so the maximum is the latest value.
        latest_values = (
            F.max(name).alias(name) for name in ("size", "keeper", "collided")
        )
        groups = store(update_log.groupBy("digest").agg(*latest_values))
        results = arrivals.join(groups, "digest")
        if not groups.filter("collided").isEmpty():
            regrouped = self._group_by_bytes(results.filter("collided"))
            results = results.filter(col("collided").isNull()).unionByName(
                regrouped, True
            )
        return results.select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("size").alias("group_size"),
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _group_by_bytes(self, members: DataFrame) -> DataFrame:
        scan = self.spark.read.schema(self.schema).parquet(
            self.source, recursiveFileLookup=True
        )
        contents = scan.select(
            row_locator(scan).alias("locator"), _text_bytes().alias("content")
        )
        members = store(
            members.select("doc_id", "digest", "locator").join(contents, "locator")
        )
        return members.join(
            store(members.groupBy("content").agg(*_group_aggregates())), "content"
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows retained by :class:`Deduplicator`, preserving all columns."""
    return select_rows_by_key(documents, _get_retained_keys(documents))


@stored
def _get_retained_keys(documents: DataFrame) -> DataFrame:
    """Return the keys of the rows retained after deduplication.

    ``documents`` can be any DataFrame, so its texts are staged as Parquet to obtain row locators.
    """
    spark = documents.sparkSession
    texts = documents.select(row_key().alias("key"), "doc_id", "text")
    staging_path = create_step_folder(spark)
    texts.write.mode("append").parquet(staging_path)
    results = Deduplicator(
        spark, staging_path, texts.schema, create_scratch_folder(spark)
    ).catch_up()
    return fetch_rows(results.filter("kept"), texts.schema[:1])


@dataclass(frozen=True)
class _CheckedLog(UpdateLogReport):
    """An update log that applies ``check`` to each batch and writes the result."""

    check: Callable[[DataFrame], DataFrame] = field(kw_only=True)

    def at_rest(self, records: DataFrame) -> DataFrame:
        return self.check(self.plan(records))

    def store_once(self, table: Table, batch: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            super().store_once(table, batch, batch_id)

    def next_write(self, table: Table, batch: DataFrame) -> DataFrame:
        return self.check(batch)


def _union_with_group_state(arrivals: DataFrame) -> DataFrame:
    """Union per-digest state (with its first-seen locator) and incoming rows (with null size)."""
    first_locator = F.min(struct("arrived", "locator"))["locator"].alias("locator")
    groups = arrivals.groupBy("digest").agg(first_locator, *_group_aggregates())
    return groups.unionByName(
        arrivals.select("digest", "locator"), allowMissingColumns=True
    )


def _group_aggregates() -> tuple[Column, Column]:
    return count("*").alias("size"), F.max(struct("doc_id", "locator")).alias("keeper")


def _text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))
