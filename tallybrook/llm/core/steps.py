"""Intermediate tables materialized between the steps of an operator.

Tables are written to shared storage, so losing an executor only reruns its active tasks and row
IDs remain stable. Materialization also mitigates key skew. Per-key totals are partially aggregated
before the shuffle and materialized before being joined back. Both join inputs are then plain
shuffles, so adaptive query execution (AQE) can split a skewed partition across as many tasks as
needed, which it cannot do when a join reads directly from an aggregate.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallybrook.session import session_settings
from tallybrook.storage.files import OwnedFolder
from tallybrook.storage.workspace import create_owned_folder, write_and_read

_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a completed step's shuffle files remain until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("made_in_block")


def create_step_folder(spark: SparkSession) -> str:
    """Create a folder scoped to the enclosing :func:`temporary_steps`, or else the application."""
    folder = create_owned_folder(spark)
    _scoped_folders.get([]).append(folder)
    return str(folder)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with skew join optimization enabled and return the stored table."""
    with session_settings(rows.sparkSession, _STEP_SETTINGS):
        return write_and_read(rows, create_step_folder(rows.sparkSession))


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the tables materialized within this context on exit."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def stored[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``compute`` to materialize its result and then delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with temporary_steps():
            return caller_context.run(store, compute(*args, **kwargs))

    return wrapper
