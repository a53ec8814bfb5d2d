"""Intermediate tables stored in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallybrook.session import runs_locally
from tallybrook.storage.files import OwnedFolder, SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_verified_shared_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset and use the temporary folder. On a
    cluster a ``file:`` path is refused, unless it proves to be mounted on the executors too.
    """
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        if not runs_locally(spark):
            _require_shared(spark, configured_folder)
        return configured_folder
    if not runs_locally(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


def create_owned_folder(spark: SparkSession) -> OwnedFolder:
    """Create an empty subfolder of the shared folder that is removed on application exit."""
    folder = OwnedFolder(spark, get_shared_folder(spark), "tallybrook")
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder with :func:`create_owned_folder` and return its path."""
    return str(create_owned_folder(spark))


def write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to the empty ``folder`` and read them back."""
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return them as a table that lasts until the application exits."""
    return write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but remove the table when the context exits."""
    folder = create_owned_folder(rows.sparkSession)
    try:
        yield write_and_read(rows, str(folder))
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _require_shared(spark: SparkSession, folder: str) -> None:
    if folder in _verified_shared_folders:
        return
    if SharedPath(spark, folder).uri().startswith(
        "file:"
    ) and not _is_shared_across_executors(spark, folder):
        raise RuntimeError(
            f"{SHARED_FOLDER_SETTING} names {folder}, which executors do not share"
        )
    _verified_shared_folders.add(folder)


def _is_shared_across_executors(spark: SparkSession, folder: str) -> bool:
    """Write one row per cluster core under ``folder`` and return whether all can be read back."""
    num_tasks = spark.sparkContext.defaultParallelism
    probe_folder = OwnedFolder(spark, folder, "tallybrook")
    try:
        return (
            write_and_read(
                spark.range(num_tasks, numPartitions=num_tasks), str(probe_folder)
            ).count()
            == num_tasks
        )
    finally:
        probe_folder.remove()
