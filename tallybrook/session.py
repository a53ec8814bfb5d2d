"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every Column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let concurrent streams share generated code, and size the codegen cache to hold all of it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# On a local disk the default manager spawns a shell process for every checkpoint file it renames.
_LOCAL_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, the launcher (e.g. ``spark-submit``) sets it.

    The library works with any session. In local mode, this function adds single-machine defaults
    unless ``settings`` or the launcher override them.
    """
    builder = SparkSession.builder.appName("tallybrook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    if runs_locally(spark):
        local_defaults = {
            SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.streaming.checkpointFileManagerClass": _LOCAL_CHECKPOINT_MANAGER,
        }
        for key, value in local_defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def runs_locally(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks per stage needed to fully utilise the cluster."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def copy_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with its views, functions and config, and apply ``settings`` to the clone."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the logical plan of ``df`` to ``spark`` so that it runs with that session's config."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    plan = df._jdf.queryExecution().analyzed()
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``. A stream started inside the block keeps its own copy.

    The block holds a global lock, and other threads still see the settings, so keep it short.
    """
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps one action's straggler tasks from leaving the rest of the cluster idle. The actions
    inherit the caller's job group, so cancelling that group cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
