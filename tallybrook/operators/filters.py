"""Filters that compare columns with Python literals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, lit
from pyspark.sql.types import FloatType

from tallybrook.functions.text import column


def where_equal(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows where every named column equals the given value. Nulls never match."""
    for name, value in values.items():
        df = df.filter(column(name) == _cast_to_column_precision(df, name, value))
    return df


def where_below(df: DataFrame, name: str, threshold: float) -> DataFrame:
    """Keep rows where column ``name`` is strictly below ``threshold``, excluding null and NaN."""
    return df.filter(column(name) < _cast_to_column_precision(df, name, threshold))


def where_at_least(df: DataFrame, name: str, threshold: float) -> DataFrame:
    """Keep rows where column ``name`` is at least ``threshold``. NaN exceeds any number."""
    # Parquet statistics may omit NaN, so the comparison alone could skip files that contain it.
    return df.filter(
        (column(name) >= _cast_to_column_precision(df, name, threshold))
        | isnan(column(name))
    )


def where_between(df: DataFrame, name: str, lower: float, upper: float) -> DataFrame:
    """Keep rows where column ``name`` is between ``lower`` and ``upper``, inclusive."""
    return df.filter(
        column(name).between(
            _cast_to_column_precision(df, name, lower),
            _cast_to_column_precision(df, name, upper),
        )
    )


def _cast_to_column_precision(df: DataFrame, name: str, value: object) -> Column:
    """Return ``value`` as a literal matching the precision of column ``name``.

    The 32-bit float 1.4 is less than the double 1.4, so an uncast literal would give wrong results
    at the boundary. It would also upcast the column, preventing predicate pushdown.
    """
    is_float = isinstance(df.schema[name].dataType, FloatType)
    return lit(value).cast("float") if is_float else lit(value)
