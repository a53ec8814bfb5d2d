"""Data profiling: previews, null counts, type inference and quantiles.

Each profile is computed in a single pass, regardless of the number of columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tallybrook.functions.literals import literal_array
from tallybrook.functions.numbers import decimal_number, finite_double, whole_number
from tallybrook.functions.text import column, truncate_text
from tallybrook.session import get_parallelism

# Candidate types for inference, ordered from narrowest to widest.
_WIDENING_TYPES = ("int", "bigint", "double", "string")


@dataclass(frozen=True)
class Preview:
    """The first rows of a table, with its column names and types."""

    rows: DataFrame
    column_types: list[tuple[str, str]]

    def describe_columns(self) -> str:
        return "\n".join(
            f"{name}: {data_type}" for name, data_type in self.column_types
        )


def preview(
    df: DataFrame, key: str | None = None, count: int = 20, width: int | None = 20
) -> Preview:
    """Preview the first ``count`` rows, truncating strings to ``width`` code points.

    Rows are ordered by the ID column ``key``, if given. Only that column is scanned in full;
    filtering on the largest selected key then lets the main scan skip most files.
    """
    head_df = df
    if key is not None:
        max_key = df.select(key).orderBy(key).limit(count).agg(F.max(key)).first()[0]
        head_df = df.filter(col(key).isNull() | (col(key) <= max_key)).orderBy(key)
    head_df = head_df.limit(count)
    if width is not None:
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        head_df = head_df.withColumns(
            {name: truncate_text(column(name), width) for name in string_cols}
        )
    return Preview(head_df, df.dtypes)


def null_profile(df: DataFrame) -> DataFrame:
    """Return null counts for columns that contain nulls. NaN and empty strings are not counted."""
    null_counts = (
        struct(lit(name).alias("column_name"), _null_count(name)) for name in df.columns
    )
    return filter_columns_with_nulls(_aggregate_to_rows(df, list(null_counts)))


def filter_columns_with_nulls(profile: DataFrame) -> DataFrame:
    """Build the null report from a profile with ``column_name`` and ``null_count`` columns."""
    return profile.filter(col("null_count") > 0).select(
        col("column_name").alias("column_with_null_value"),
        col("null_count").alias("null_values_count"),
    )


def profile_text(df: DataFrame, display_names: Sequence[str | None]) -> DataFrame:
    """Return ``position``, ``column_name``, ``data_type`` and ``null_count`` per string column.

    ``display_names`` may contain duplicates. The inferred type is the narrowest of int, bigint,
    double and string that fits every value, or string if the column has no non-null values.
    """
    types = literal_array(_WIDENING_TYPES, "string")
    profiles = [
        struct(
            lit(position).alias("position"),
            lit(name).cast("string").alias("column_name"),
            coalesce(
                get(types, F.max(_type_rank(column(source_col)))), lit("string")
            ).alias("data_type"),
            _null_count(source_col),
        )
        for position, (source_col, name) in enumerate(
            zip(df.columns, display_names, strict=True), start=1
        )
    ]
    return _aggregate_to_rows(df, profiles)


def compute_quantile_cuts(
    df: DataFrame, bins: int, accuracy: int = 10_000
) -> DataFrame:
    """Compute the ``bins - 1`` boundaries of equal-frequency bins for each numeric column.

    The relative rank error over a column's finite values is at most ``1 / accuracy``. Each task
    emits one bounded-size sketch per column, so raw values are never shuffled.
    """
    probabilities = literal_array([i / bins for i in range(1, bins)], "double")
    finite_df = df.select(
        *(finite_double(column(name)).alias(name) for name in df.columns)
    )
    sketches = [
        struct(
            lit(name).alias("feature"),
            F.count(column(name)).alias("value_count"),
            percentile_approx(column(name), probabilities, accuracy).alias("cuts"),
        )
        for name in df.columns
    ]
    quantiles_df = _aggregate_to_rows(
        coalesce_for_sketches(finite_df), sketches
    ).select("*", posexplode("cuts"))
    return quantiles_df.select(
        "feature",
        (col("pos") + 1).alias("cut_no"),
        "value_count",
        col("col").alias("boundary"),
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count at the cluster's parallelism, without a shuffle.

    A single task merges the quantile sketches from all partitions, so the partition count must
    scale with cluster size rather than table size.
    """
    return df.coalesce(get_parallelism(df.sparkSession))


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Compute aggregate structs that share a schema in one pass, returning one row per struct."""
    return df.agg(array(*aggregates).alias("results")).select(inline("results"))


def _null_count(name: str) -> Column:
    return (F.count("*") - F.count(column(name))).alias("null_count")


def _type_rank(text: Column) -> Column:
    """Return the index in ``_WIDENING_TYPES`` of the narrowest type that fits ``text``."""
    return (
        when(text.isNull(), None)
        .when(whole_number(text, "int").isNotNull(), 0)
        .when(decimal_number(text).isNull(), 3)
        .when(whole_number(text, "bigint").isNotNull(), 1)
        .otherwise(2)
    )
