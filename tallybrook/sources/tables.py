"""Batch and streaming readers for Parquet tables.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a folder.
"""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallybrook.sources import schemas

TABLES: Mapping[str, schemas.Columns] = {
    "mortality": {"row_id": "bigint", **schemas.to_string_schema(schemas.MORTALITY)},
    "mortality_messages": schemas.MESSAGES,
    "movies": {"row_id": "bigint", **schemas.MOVIES, "landed_at": "timestamp_ntz"},
    "vehicles": {"row_id": "bigint", **schemas.VEHICLES, "landed_at": "timestamp_ntz"},
}

# By default Spark silently skips files more than a week older than the newest one it has seen,
# which drops late-arriving files moved into the source folder.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` as a batch DataFrame."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(schemas.to_ddl(TABLES[name])).options(
        **file_stream_options()
    )
    return reader.parquet(table_path(data_dir, name))


def stream_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Stream an append-only Parquet table, inferring the schema from its existing files."""
    schema = spark.read.parquet(path, recursiveFileLookup=True).schema
    return (
        spark.readStream.schema(schema).options(**file_stream_options()).parquet(path)
    )


def file_stream_options(files_per_batch: int | None = None) -> dict[str, str]:
    """Return options to stream a folder recursively, up to ``files_per_batch`` files per trigger."""
    options = {"recursiveFileLookup": "true", "maxFileAge": _MAX_FILE_AGE}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options
