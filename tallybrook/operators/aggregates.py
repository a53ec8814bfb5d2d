"""Count and sum aggregations for batch and streaming DataFrames.

Partial aggregation reduces each task's rows to one per group before the shuffle, so skewed
keys add no extra cost.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit


def count_rows(rows: DataFrame, name: str = "total") -> DataFrame:
    """Return a single-row DataFrame containing the row count."""
    return rows.agg(count("*").alias(name))


def sum_by(rows: DataFrame, keys: Sequence[str], **sums: str | Column) -> DataFrame:
    """Group by ``keys`` and sum the given columns. A sum is null only if all its inputs are."""
    return rows.groupBy(*keys).agg(
        *(F.sum(col).alias(name) for name, col in sums.items())
    )


def add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial ``totals`` into one row per ``keys`` by summing all non-key columns."""
    return sum_by(
        totals, keys, **{name: name for name in totals.columns if name not in keys}
    )


def summarize_reports(
    reports: Mapping[str, DataFrame],
    metrics: Mapping[str, Column],
    figure_type: str = "double",
) -> DataFrame:
    """Return one row per report with its name, ``row_count`` and aggregate from ``metrics``."""
    summaries = (
        rows.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            metrics[name].cast(figure_type).alias("figure"),
        )
        for name, rows in reports.items()
    )
    return reduce(DataFrame.unionByName, summaries)
