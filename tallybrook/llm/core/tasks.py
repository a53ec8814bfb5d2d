"""Helpers for applying NumPy functions to a DataFrame's texts in size-bounded chunks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallybrook
from tallybrook.llm.core.ragged import lengths_to_offsets
from tallybrook.storage.files import SharedPath
from tallybrook.storage.workspace import create_scratch_folder

type Columns = Mapping[str, pa.Array | np.ndarray | list]

CHUNK_SIZE = 1 << 20
# Minimum size counted per row, which caps the number of rows in a chunk of short texts.
_MIN_ROW_SIZE = 512

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_chunks(
    df: DataFrame,
    chunk_fn: Callable[[pa.RecordBatch], Columns],
    added_ddl: str,
    source: str = "text",
) -> DataFrame:
    """Replace the ``source`` column with the columns declared in ``added_ddl``.

    ``chunk_fn`` computes the new columns and must return one row per input row, in order.
    """
    passthrough_fields = [field for field in df.schema if field.name != source]

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            yield {
                **{field.name: chunk[field.name] for field in passthrough_fields},
                **chunk_fn(chunk),
            }

    return map_partitions(
        df,
        process_chunks,
        StructType([*passthrough_fields, *StructType.fromDDL(added_ddl)]),
        source,
    )


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    source: str = "text",
) -> DataFrame:
    """Call ``partition_fn`` once per partition, chunking rows by the size of column ``source``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(
            chunk for batch in batches for chunk in _split_batch(batch, source)
        ):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def ship_library(spark: SparkSession) -> None:
    """Ship this library once per SparkContext so executors do not need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(tallybrook), tallybrook.__name__)
    archive_path = (
        SharedPath(spark, create_scratch_folder(spark)) / "tallybrook-tasks.zip"
    )
    archive_path.create_file(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri())
    _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def _split_batch(batch: pa.RecordBatch, source: str) -> Iterator[pa.RecordBatch]:
    column = batch[source]
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(
        np.maximum(length_fn(column).fill_null(0).to_numpy(), _MIN_ROW_SIZE)
    )
    start = 0
    while start < len(batch):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + CHUNK_SIZE, "right") - 1,
        )
        yield batch.slice(start, end - start)
        start = end
