"""Sorting, row numbering and top-k without moving a whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallybrook.functions.literals import literal_array
from tallybrook.functions.text import column
from tallybrook.session import get_parallelism
from tallybrook.storage.workspace import materialize

type Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``. Each task emits only its local top ``k``.

    Ties are broken by all columns from left to right, so the result is deterministic regardless
    of how rows are distributed across files or batches.
    """
    return df.orderBy(*order, *map(column, df.columns)).limit(k)


def top_k_distinct(
    df: DataFrame, score_col: str, tiebreakers: Order, k: int
) -> DataFrame:
    """Return the ``k`` distinct rows with the highest ``score_col``, NaN first and nulls last.

    Only rows with one of the top ``k`` scores can qualify, so a broadcast semi join filters out
    the rest and only the candidates are shuffled for deduplication.
    """
    order = [desc_nulls_last(score_col), *tiebreakers]
    if k == 1:
        return top_k(df, order, k)
    top_scores = top_k(df.select(score_col).distinct(), order[:1], k).toDF("_leading")
    candidates = df.join(
        broadcast(top_scores), col(score_col).eqNullSafe(col("_leading")), "semi"
    )
    return top_k(candidates.distinct(), order, k)


def top_k_distinct_per_day(
    df: DataFrame, score_col: str, tiebreakers: Order, k: int
) -> DataFrame:
    """Return the :func:`top_k_distinct` rows for each date in the ``day`` column.

    The broadcast is bounded at ``k`` scores per day. Spark also applies the row number limit
    before the shuffle, so no task receives a whole day's rows.
    """

    def limit_per_day(candidates: DataFrame, order: Order) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("day").orderBy(*order))
        return (
            candidates.distinct()
            .withColumn("_place", row_number)
            .filter(col("_place") <= k)
        )

    order = [desc_nulls_last(score_col), *tiebreakers]
    top_scores = limit_per_day(df.select("day", score_col), order[:1]).toDF(
        "_day", "_score", "_place"
    )
    join_condition = col("day").eqNullSafe(col("_day")) & col(score_col).eqNullSafe(
        col("_score")
    )
    return limit_per_day(
        df.join(broadcast(top_scores), join_condition, "semi"), order
    ).drop("_place")


def rank_top_rows(top_df: DataFrame, order: Order) -> DataFrame:
    """Prepend a 1-based ``position`` column to a small :func:`top_k` result.

    Numbering runs in a single task; use :func:`with_row_number` for large inputs.
    """
    position = F.row_number().over(Window.orderBy(*order, *map(column, top_df.columns)))
    return top_df.select(position.alias("position"), "*")


def ranked_top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the :func:`top_k` rows with a 1-based ``position`` as the first column."""
    return rank_top_rows(top_k(df, order, k), order)


def most_frequent(df: DataFrame, name: str, k: int) -> DataFrame:
    """Return a column's ``k`` most frequent values with their ``count``, smaller first on ties."""
    return ranked_top_k(df.groupBy(name).count(), [desc("count")], k)


def sort_with_salt(df: DataFrame, order: Order) -> DataFrame:
    """Sort by ``order``, salting the sort key so that skewed keys can span multiple partitions.

    A plain sort sends equal keys to one task. Appending the source partition ID as a salt lets
    the range partitioner split them. The partition count is fixed because duplicates compress so
    well that adaptive query execution would coalesce the partitions again.
    """
    salted_df = df.withColumn("_from", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        get_parallelism(df.sparkSession), *order, "_from"
    )
    return partitioned_df.sortWithinPartitions(*order).drop("_from")


def with_row_number(
    df: DataFrame, order: Order, output_col: str = "position", repeats: bool = False
) -> DataFrame:
    """Prepend a consecutive, 1-based row number column, ordered by ``order``.

    Rows are range-sorted, numbered within each partition and materialized so that the numbers
    stay stable after executor loss. Per-partition counts then give the global offsets.
    Set ``repeats`` to salt the sort if ``order`` may produce many ties.
    """
    sorted_df = sort_with_salt(df, order) if repeats else df.orderBy(*order)
    id_cols = {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
    numbered_df = materialize(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        numbered_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 0)
    next_position = 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_position - min_id
        next_position += row_count
    position = col("_serial") + get(literal_array(offsets, "bigint"), "_part")
    return numbered_df.select(position.alias(output_col), "*").drop("_part", "_serial")
