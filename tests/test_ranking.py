"""Tests for top-k selection, sorting and row numbering."""

import math
import random

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    least,
    lit,
    spark_partition_id,
    when,
)

from tallybrook.operators import ranking
from tallybrook.session import session_settings
from tests.support import assert_rows_equal, create_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_top_k_breaks_ties_by_remaining_columns(spark):
    df = create_df(
        spark, [(3, 1), (2, 1), (2, 1), (1, 0)], "id int, score int"
    ).repartition(3)
    assert ranking.ranked_top_k(df, [desc("score")], 2).collect() == [
        (1, 2, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize("k", [1, 2, 5, 50])
def test_top_k_distinct_matches_deduplicating_first(spark, k):
    choose = random.Random(k).choice
    pairs = [
        (choose("abcd"), choose([None, 1.0, 2.0, 3.0, math.nan])) for _ in range(200)
    ]
    df = create_df(spark, pairs, "name string, score float").repartition(4)
    expected_df = df.distinct().orderBy(desc_nulls_last("score"), "name").limit(k)
    assert_rows_equal(ranking.top_k_distinct(df, "score", ["name"], k), expected_df)


def test_most_frequent_breaks_ties_by_smaller_value(spark):
    df = create_df(spark, [(value,) for value in (5, 5, 9, 3, 7, 7)], "value int")
    assert ranking.most_frequent(df, "value", 3).collect() == [
        (1, 5, 2),
        (2, 7, 2),
        (3, 3, 1),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    score = when(col("id") % 3 == 0, 50).otherwise(col("id") * 7 % 101)
    df = spark.range(5000, numPartitions=7).withColumn("score", score)
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = ranking.with_row_number(df, [desc("score"), "id"])

    assert len(numbered_df.inputFiles()) > 1
    sorted_rows = sorted(df.collect(), key=lambda row: (-row["score"], row["id"]))
    assert_rows_equal(
        numbered_df,
        [(position, *row) for position, row in enumerate(sorted_rows, start=1)],
    )


def test_duplicate_rows_get_distinct_row_numbers(spark):
    df = spark.range(3000, numPartitions=6).select((col("id") % 3 > 0).alias("key"))
    numbered_df = ranking.with_row_number(df, [desc("key")], repeats=True)
    assert_rows_equal(
        numbered_df, [(position, position <= 2000) for position in range(1, 3001)]
    )


def test_with_row_number_handles_empty_input(spark):
    numbered_df = ranking.with_row_number(spark.range(0), ["id"])
    assert numbered_df.dtypes == [("position", "bigint"), ("id", "bigint")]
    assert numbered_df.collect() == []


def test_salted_sort_spreads_skewed_key_across_partitions(spark):
    df = spark.range(16_000, numPartitions=16).select(least(col("id") % 10, lit(1)))
    sorted_df = ranking.sort_with_salt(df.toDF("key"), ["key"])
    keys, partition_ids = zip(
        *sorted_df.withColumn("task", spark_partition_id()).collect(), strict=True
    )

    assert list(keys) == sorted(keys)
    assert (
        max(partition_ids.count(partition_id) for partition_id in set(partition_ids))
        < len(partition_ids) / 4
    )
