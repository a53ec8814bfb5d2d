"""Topics of keyless binary messages, backed by either Kafka or a folder.

Both implementations return the :data:`tallybrook.sources.schemas.MESSAGES` schema, so jobs can
use them interchangeably.
"""

import json
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from tallybrook.functions.times import to_utc_time
from tallybrook.operators.splitting import with_content_id
from tallybrook.session import get_parallelism
from tallybrook.sources import schemas
from tallybrook.sources.tables import file_stream_options
from tallybrook.storage.files import OwnedFolder, SharedPath
from tallybrook.storage.versions import VersionedFolder

_KAFKA_SCHEME = "kafka://"

# A Kafka message ID packs the partition in the high bits and the offset in this many low bits.
_OFFSET_BITS = 48

# monotonically_increasing_id() uses this many low bits for the row number within a partition.
_ROW_BITS = 33

_RECORD_HEADER = "tallybrook-record"
_FILE_ID = "xxhash64(_metadata.file_path)"


class StartPosition(StrEnum):
    """Starting position for a new subscriber. A restarted one resumes from its checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Topic(Protocol):
    """A message log that supports publishing, batch reads and streaming subscriptions.

    ``may_resend`` indicates whether publisher retries can produce duplicate messages.
    """

    may_resend: ClassVar[bool]

    def create(self) -> None:
        """Create the topic so that subscribing before the first publish does not fail."""

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        """Publish each row's binary ``value``; ``delivery`` identifies this batch of messages."""

    def read(self) -> DataFrame:
        """Read all messages stored so far as a batch DataFrame."""

    def subscribe(
        self,
        state_dir: str,
        start: StartPosition = StartPosition.EARLIEST,
        drop_resent: bool = False,
    ) -> DataFrame:
        """Return a message stream for the subscriber whose state is stored in ``state_dir``.

        ``drop_resent`` deduplicates messages resent by :meth:`publish`. On topics that can have
        duplicates, this requires keeping an ID for every message in the state store.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, for example ``kafka.security.protocol`` or
    ``maxOffsetsPerTrigger``. Spark's Kafka writes are at-least-once: a retried task or batch resends
    its messages. Each message therefore has a header with its delivery and row ID for deduplication.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    may_resend: ClassVar[bool] = True

    def create(self) -> None:
        """Do nothing; Kafka topics are created by the broker or its administrator."""

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        options = self._options({"topic": self.name, "kafka.acks": "all"})
        record_id = concat_ws("/", lit(delivery), "row_id").cast("binary")
        header = struct(lit(_RECORD_HEADER).alias("key"), record_id.alias("value"))
        records_df = with_content_id(messages_df.select("value")).withColumn(
            "headers", array(header)
        )
        records_df.drop("row_id").write.save(
            format=self.connector, mode="append", **options
        )

    def read(self) -> DataFrame:
        options = self._reader_options(StartPosition.EARLIEST)
        return self._as_messages(self.spark.read.load(format=self.connector, **options))

    def subscribe(
        self,
        state_dir: str,
        start: StartPosition = StartPosition.EARLIEST,
        drop_resent: bool = False,
    ) -> DataFrame:
        options = {
            **self._reader_options(StartPosition(start)),
            "includeHeaders": str(drop_resent).lower(),
        }
        records_df = self.spark.readStream.load(format=self.connector, **options)
        return self._as_messages(
            self._first_copies(records_df) if drop_resent else records_df
        )

    @staticmethod
    def _first_copies(records_df: DataFrame) -> DataFrame:
        """Deduplicate messages by record ID header and payload hash.

        Messages from other publishers lack the header, so partition and offset serve as their ID.
        """
        header_value = get(
            F.filter("headers", lambda header: header["key"] == _RECORD_HEADER), 0
        )["value"]
        record_id = coalesce(
            header_value.cast("string"), concat_ws(":", "partition", "offset")
        )
        keyed_df = records_df.withColumns(
            {"name": record_id, "content": F.hash("value")}
        )
        return keyed_df.dropDuplicates(["name", "content"])

    def _reader_options(self, start: StartPosition) -> dict[str, str]:
        # Without minPartitions, a single task reads each Kafka partition regardless of skew.
        return self._options(
            {
                "subscribe": self.name,
                "startingOffsets": start.value,
                "minPartitions": str(get_parallelism(self.spark)),
            }
        )

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @staticmethod
    def _as_messages(records_df: DataFrame) -> DataFrame:
        """Convert to the message schema, using Kafka's single timestamp for both time columns."""
        base_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
        return records_df.select(
            (base_id + col("offset")).alias("message_id"),
            col("partition").alias("shard"),
            col("offset").alias("shard_offset"),
            to_utc_time(col("timestamp")).alias("sent_at"),
            to_utc_time(col("timestamp")).alias("received_at"),
            "value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files.

    Each delivery is written to a hidden staging folder and then renamed, so publishing is atomic
    and idempotent. As with Spark checkpoints, the file system must support atomic renames.
    ``options``, such as ``maxBytesPerTrigger``, are passed to each subscriber's file source.

    A message's shard is the partition ID of the task that wrote it. Offsets increase within a
    shard, with a gap after each delivery, and are unique unless two publishers write concurrently.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    may_resend: ClassVar[bool] = False

    def create(self) -> None:
        SharedPath(self.spark, self.path).make_folder()

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        topic_dir = SharedPath(self.spark, self.path)
        target_dir = topic_dir / delivery
        if target_dir.exists():
            return
        now = to_utc_time(current_timestamp())
        row_id = col("serial")
        base_offset = topic_dir.entry_count() << _ROW_BITS
        records_df = messages_df.select(
            "value", monotonically_increasing_id().alias("serial")
        ).select(
            xxhash64(lit(delivery), row_id).alias("message_id"),
            shiftright(row_id, _ROW_BITS).cast("int").alias("shard"),
            (row_id % (1 << _ROW_BITS) + base_offset).alias("shard_offset"),
            now.alias("sent_at"),
            now.alias("received_at"),
            "value",
        )
        staging_dir = OwnedFolder(self.spark, self.path, "_pending")
        with staging_dir.removed_on_error():
            records_df.write.mode("append").parquet(str(staging_dir))
        staging_dir.rename(target_dir)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(schemas.MESSAGES))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def subscribe(
        self,
        state_dir: str,
        start: StartPosition = StartPosition.EARLIEST,
        drop_resent: bool = False,
    ) -> DataFrame:
        messages_df = (
            self.spark.readStream.schema(schemas.to_ddl(schemas.MESSAGES))
            .options(**{**file_stream_options(), **self.options})
            .parquet(self.path)
        )
        skipped_ids = ", ".join(
            map(str, self._skipped_files(state_dir, StartPosition(start)))
        )
        # A path-only predicate is applied during file listing, so skipped files are never opened.
        return (
            messages_df.filter(f"{_FILE_ID} NOT IN ({skipped_ids})")
            if skipped_ids
            else messages_df
        )

    def _skipped_files(self, state_dir: str, start: StartPosition) -> list[int]:
        """Return the IDs of files present on the subscriber's first run, if it used ``LATEST``."""
        subscription_state = VersionedFolder(
            self.spark, posixpath.join(state_dir, "_subscription")
        )

        def get_skip_list_path(folder: str) -> SharedPath:
            return SharedPath(self.spark, posixpath.join(folder, "skipped.json"))

        if subscription_state.version is None:
            file_ids_json = json.dumps(
                self._present_files() if start is StartPosition.LATEST else []
            )
            subscription_state.commit(
                lambda folder: get_skip_list_path(folder).create_file(
                    file_ids_json.encode()
                )
            )
        return json.loads(get_skip_list_path(subscription_state.newest()).read_bytes())

    def _present_files(self) -> list[int]:
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return [row[0] for row in files_df.selectExpr(_FILE_ID).collect()]


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address, options or {})
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, not {address}")
    return KafkaTopic(spark, servers, name, options or {})
