"""Tests for reproducible random splits."""

from collections import Counter

import pytest
from pyspark.sql.functions import rand, spark_partition_id

from tallybrook.operators import splitting
from tests.brute_force import assert_binomial
from tests.support import assert_rows_equal, create_df

ROW_COUNT = 20_000


@pytest.fixture
def rows(spark):
    return spark.range(2**40, 2**40 + ROW_COUNT).toDF("row_id")


def test_split_depends_on_seed_but_not_partitioning_or_row_order(rows):
    split_df = splitting.with_split(rows, (4, 1), seed=11)
    shuffled_df = rows.repartition(5).sortWithinPartitions(rand())
    assert_rows_equal(splitting.with_split(shuffled_df, (0.8, 0.2), seed=11), split_df)

    train_df, test_df = splitting.get_train_test_sets(split_df)
    assert train_df.count() + test_df.count() == ROW_COUNT
    assert_binomial(test_df.count(), ROW_COUNT, 0.2)
    _, other_test_df = splitting.get_train_test_sets(
        splitting.with_split(rows, (4, 1), seed=12)
    )
    assert_binomial(test_df.intersect(other_test_df).count(), ROW_COUNT, 0.2 * 0.2)


def test_fold_assignment_is_uniform(rows):
    fold_sizes = dict(
        splitting.with_fold(rows, 3, seed=11).groupBy("fold").count().collect()
    )
    assert sorted(fold_sizes) == [1, 2, 3]
    for size in fold_sizes.values():
        assert_binomial(size, ROW_COUNT, 1 / 3)


def test_rejects_invalid_weights_and_fold_count(rows):
    with pytest.raises(ValueError, match="weights"):
        splitting.with_split(rows, (0, 0), seed=1)
    with pytest.raises(ValueError, match="folds"):
        splitting.with_fold(rows, 1, seed=1)


def test_duplicates_are_preserved_spread_across_partitions_and_split_independently(
    spark,
):
    records = (
        [("hot", 1.0)] * 6000
        + [(None, None)] * 3
        + [("cold", float(n)) for n in range(50)]
    )
    df = create_df(spark, records, "name string, value double")
    keyed_df = splitting.with_content_id(df, copies_per_block=64)

    assert_rows_equal(keyed_df.drop("row_id"), records)
    assert keyed_df.select("row_id").distinct().count() == len(records)
    assert_rows_equal(splitting.with_content_id(df.repartition(5)), keyed_df)
    partition_sizes = Counter(
        row[0] for row in keyed_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(records) / 3
    _, test_df = splitting.get_train_test_sets(
        splitting.with_split(keyed_df, (3, 1), seed=1)
    )
    assert_binomial(test_df.count(), len(records), 0.25)
