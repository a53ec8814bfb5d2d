"""Deterministic train/test and k-fold splitting.

Rows are assigned by hashing the seed and the row key. Unlike ``randomSplit``, this needs no sort
and is independent of row order, file layout, cluster size and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallybrook.functions.text import column
from tallybrook.session import get_parallelism

TRAIN = "train"
TEST = "test"

_DUPLICATES_PER_BLOCK = 1 << 18


def with_split(
    df: DataFrame,
    weights: tuple[float, float],
    seed: int,
    keys: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Add a ``split`` column assigning rows to 'train' or 'test' in proportion to ``weights``."""
    train_weight, test_weight = weights
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"weights must not be negative or all zero: {weights}")
    is_test = _hash_to_uniform(keys, seed) < test_weight / (train_weight + test_weight)
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def get_train_test_sets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets assigned by :func:`with_split`."""
    return df.filter(col("split") == TRAIN), df.filter(col("split") == TEST)


def with_fold(
    df: DataFrame, folds: int, seed: int, keys: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Add a ``fold`` column uniformly distributed from 1 to ``folds``."""
    if folds < 2:
        raise ValueError(f"at least two folds are needed, not {folds}")
    return df.withColumn("fold", (_hash_to_uniform(keys, seed) * folds).cast("int") + 1)


def with_content_id(
    df: DataFrame, copies_per_block: int = _DUPLICATES_PER_BLOCK
) -> DataFrame:
    """Add a surrogate key ``row_id`` for splitting, hashed from row content and duplicate index.

    Hashing only the content would put all duplicates of a record in the same split. Duplicates
    are aggregated to counts before the shuffle and exploded afterwards. Blocks after a record's
    first are repartitioned so that a single task does not have to expand billions of duplicates.
    """
    content_cols = [column(name) for name in df.columns]
    duplicate_count = col("_copies")
    block_start = col("_first")
    counts_df = df.groupBy(*content_cols).agg(count("*").alias("_copies"))
    overflow_starts = sequence(
        lit(1 + copies_per_block), duplicate_count, lit(copies_per_block)
    )
    overflow_df = (
        counts_df.filter(duplicate_count > copies_per_block)
        .withColumn("_first", explode(overflow_starts))
        .repartition(get_parallelism(df.sparkSession), *content_cols, "_first")
    )
    blocks_df = counts_df.withColumn("_first", lit(1)).unionByName(overflow_df)
    duplicate_indices = sequence(
        block_start, least(block_start + (copies_per_block - 1), duplicate_count)
    )
    return blocks_df.withColumn("_copy", explode(duplicate_indices)).select(
        xxhash64(*content_cols, "_copy").alias("row_id"), *content_cols
    )


def _hash_to_uniform(keys: Sequence[str], seed: int) -> Column:
    """Return a uniform value in [0, 1) from the top 53 bits of the seeded key hash."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *keys), 11) / float(
        1 << 53
    )
