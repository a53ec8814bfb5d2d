"""Parquet output tables with atomic commits, so readers never see partial writes."""

import json
import posixpath
import time
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import and_
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct
from pyspark.sql.types import StructType

from tallybrook.functions.text import column
from tallybrook.session import run_concurrently
from tallybrook.storage.files import OwnedFolder, SharedPath
from tallybrook.storage.versions import VersionedFolder

# Retain superseded versions for this long, since readers may still be scanning them.
GRACE_SECONDS = 3600
MAX_LAYERS = 16

_LAYER_MANIFEST = "_LAYERS"


class Table(ABC):
    """A versioned table. Streams use the batch ID as the version to detect replayed batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._schema: StructType | None = None
        self._own_folders: dict[str, OwnedFolder] = {}
        self._retired: deque[tuple[float, OwnedFolder]] = deque()

    def exists(self) -> bool:
        return self._versions.version is not None

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later one has been committed."""
        latest_version = self._versions.version
        return latest_version is not None and latest_version >= version

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``rows`` as ``version``, which defaults to the next version."""
        writer = rows.write.mode("append").partitionBy(*partition_by)
        self._commit(writer.parquet, rows.schema, version)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""

    def last_write(self) -> DataFrame:
        """Read only the rows in the latest version's folder."""
        return self._scan(self._versions.newest())

    def _scan(self, *folders: str) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*folders)

    def _commit(
        self, write_fn: Callable[[str], None], schema: StructType, version: int | None
    ) -> None:
        folder = self._versions.commit(write_fn, version)
        self._own_folders[str(folder)] = folder
        self._schema = schema

    def _retire(self, folders: Iterable[str]) -> None:
        """Queue superseded versions for deletion and delete those past the grace period.

        Only versions written by this instance are deleted. Those from earlier runs are no longer
        read and are left for the table's owner to expire.
        """
        now = time.monotonic()
        owned_folders = self._own_folders.keys() & folders
        self._retired.extend(
            (now, self._own_folders.pop(folder)) for folder in owned_folders
        )
        while self._retired and now - self._retired[0][0] >= GRACE_SECONDS:
            self._retired.popleft()[1].remove()


class ResultTable(Table):
    """A table in which each write overwrites the previous contents."""

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        superseded_folders = list(self._own_folders)
        super().write(rows, version, partition_by)
        self._retire(superseded_folders)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and read back the result."""
        self.write(rows, partition_by=partition_by)
        return self.read()

    def read(self) -> DataFrame:
        return self.last_write()


class LayeredTable(Table):
    """A log-structured table in which each write adds an incremental layer.

    Each layer's manifest lists the older layers, so readers need only the latest manifest. At
    ``max_layers``, the newest layers of similar size are compacted into the next write. This bounds
    the number of folders per read, and each row is rewritten a logarithmic number of times.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_layers: int = MAX_LAYERS
    ) -> None:
        super().__init__(spark, path)
        self._max_layers = max_layers

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        layers = self._layers() if self.exists() else []
        layers_to_compact = (
            self._newest_of_like_size(layers) if len(layers) >= self._max_layers else []
        )
        retained_layers = [
            posixpath.basename(folder) for folder in layers[len(layers_to_compact) :]
        ]
        manifest = json.dumps(
            {**self._properties(), "beneath": retained_layers}
        ).encode()
        layer_df = self._merge([rows, *map(self._scan, layers_to_compact)])

        def write_layer(folder: str) -> None:
            layer_df.write.mode("append").partitionBy(*partition_by).parquet(folder)
            (SharedPath(self._spark, folder) / _LAYER_MANIFEST).create_file(manifest)

        self._commit(write_layer, rows.schema, version)
        self._retire(layers_to_compact)

    @abstractmethod
    def _merge(self, layer_dfs: list[DataFrame]) -> DataFrame:
        """Merge ``layer_dfs``, ordered newest first, into a single equivalent layer."""

    def _properties(self) -> dict[str, list[str]]:
        """Return additional table properties to store in the manifest for readers."""
        return {}

    def _note(self, layer: str) -> dict[str, list[str]]:
        return json.loads(
            (SharedPath(self._spark, layer) / _LAYER_MANIFEST).read_bytes()
        )

    def _layers(self) -> list[str]:
        """Return the folders of the table's active layers, newest first."""
        latest_layer = self._versions.newest()
        older_layers = self._note(latest_layer)["beneath"]
        return [
            latest_layer,
            *(posixpath.join(self._versions.path, name) for name in older_layers),
        ]

    def _newest_of_like_size(self, layers: list[str]) -> list[str]:
        sizes = [SharedPath(self._spark, folder).size() for folder in layers]
        count = 1
        while count < len(layers) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return layers[:count]


class KeyedTable(LayeredTable):
    """A table that upserts on ``keys``, keeping the latest row per key. Matching is null-safe."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, posixpath.join(path, "layers"))
        self._keys = list(keys)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the table at ``path``, loading its key columns from the manifest."""
        table = cls(spark, path)
        if table.exists():
            table._keys = table._note(table._versions.newest())["keys"]
        return table

    def read(self) -> DataFrame:
        *newer_dfs, base_df = map(self._scan, self._layers())
        if not newer_dfs:
            return base_df
        updates_df = self._merge(newer_dfs)
        updated_keys_df = updates_df.select(
            struct(*map(column, self._keys)).alias("_changed")
        )
        join_conditions = (
            column(key).eqNullSafe(col("_changed")[key]) for key in self._keys
        )
        return base_df.join(
            updated_keys_df, reduce(and_, join_conditions, lit(True)), "anti"
        ).union(updates_df)

    def _properties(self) -> dict[str, list[str]]:
        return {"keys": self._keys}

    def _merge(self, layer_dfs: list[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        dfs_with_age = (
            df.withColumn("_age", lit(age)) for age, df in enumerate(layer_dfs)
        )
        latest_row = min_by(struct(*map(column, layer_dfs[0].columns)), "_age").alias(
            "_row"
        )
        combined_df = reduce(DataFrame.unionByName, dfs_with_age)
        return (
            combined_df.groupBy(*map(column, self._keys))
            .agg(latest_row)
            .select("_row.*")
        )


class LogTable(LayeredTable):
    """An append-only table containing the rows from all writes."""

    def __init__(
        self, spark: SparkSession, path: str, max_layers: int = MAX_LAYERS
    ) -> None:
        super().__init__(spark, posixpath.join(path, "log"), max_layers)

    def read(self) -> DataFrame:
        return self._scan(*self._layers())

    def _merge(self, layer_dfs: list[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        # Rebalance so that small files are compacted rather than just copied.
        return reduce(DataFrame.unionByName, layer_dfs).hint("rebalance")


def write_tables(tables: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Overwrite the result table ``output/<name>`` for each entry and read back the results."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(ResultTable(spark, posixpath.join(output, name)).replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions), strict=True))


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output from a result, keyed or log table, or an append-mode streaming sink."""
    for table in (
        ResultTable(spark, path),
        KeyedTable.open(spark, path),
        LogTable(spark, path),
    ):
        if table.exists():
            return table.read()
    return spark.read.parquet(path)
