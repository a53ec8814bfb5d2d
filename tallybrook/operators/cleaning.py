"""Type parsing, column name normalization and missing-value filters for batch and streaming."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnan, lit, struct

from tallybrook.functions.numbers import decimal_number, is_finite, whole_number
from tallybrook.functions.text import column

_FLOATING_TYPES = ("float", "double")
_INTEGRAL_TYPES = ("int", "bigint")


def with_columns_no_pushdown(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, blocking predicate pushdown through costly expressions.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    re-evaluate it for every reference. Wrapping the expressions in a generator prevents this,
    while filters on other columns are still pushed down to the scan.
    """
    if not expressions:
        return df
    aliases = {name: f"_derived_{index}" for index, name in enumerate(expressions)}
    derived = struct(
        *(expressions[name].alias(alias) for name, alias in aliases.items())
    )
    output_cols = dict.fromkeys([*df.columns, *expressions])
    return df.select("*", inline(array(derived))).select(
        *(column(aliases.get(name, name)).alias(name) for name in output_cols)
    )


def parse_cell(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values."""
    if data_type in _FLOATING_TYPES:
        return decimal_number(text, data_type)
    if data_type in _INTEGRAL_TYPES:
        return whole_number(text, data_type)
    if data_type == "string":
        return text
    raise ValueError(f"cannot read text as {data_type}")


def parse_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as ``target_types``. Invalid values become null; no rows are dropped.

    Non-string columns are skipped, so the operation is idempotent.
    """
    current_types = dict(df.dtypes)
    parsed_cols = {
        name: parse_cell(column(name), data_type)
        for name, data_type in target_types.items()
        if current_types[name] == "string" and data_type != "string"
    }
    return with_columns_no_pushdown(df, parsed_cols)


def normalize_name(name: str) -> str:
    """Replace spaces with underscores so that ``name`` can be used unquoted in SQL."""
    return name.replace(" ", "_")


def normalize_names(df: DataFrame) -> DataFrame:
    """Apply :func:`normalize_name` to every column name."""
    return df.toDF(*map(normalize_name, df.columns))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in ``subset`` (default: all columns).

    Unlike ``DataFrame.dropna``, this uses separate predicates that push down to the Parquet scan.
    """
    return _filter_valid_rows(df, subset, lambda col: ~isnan(col))


def drop_non_finite(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in ``subset`` (default: all columns)."""
    return _filter_valid_rows(df, subset, is_finite)


def _filter_valid_rows(
    df: DataFrame,
    subset: Sequence[str] | None,
    is_valid_float: Callable[[Column], Column],
) -> DataFrame:
    dtypes = dict(df.dtypes)
    names = df.columns if subset is None else subset
    predicates = [column(name).isNotNull() for name in names]
    predicates += [
        is_valid_float(column(name))
        for name in names
        if dtypes[name] in _FLOATING_TYPES
    ]
    return df.filter(reduce(and_, predicates, lit(True)))
