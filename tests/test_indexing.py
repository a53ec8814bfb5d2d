"""Tests for frequency-ordered category indexing."""

import pytest
from pyspark.ml.feature import StringIndexer

from tallybrook.ml.indexing import BROADCAST_BYTES, CategoryIndex
from tests.support import assert_rows_equal, create_df


def make_tags_df(spark, values):
    return create_df(spark, [(value,) for value in values], "tag string")


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 150, 0])
def test_indexes_match_spark_ml_regardless_of_broadcast_limit(spark, broadcast_bytes):
    df = make_tags_df(spark, [*"cccccbbaaed", "", None])
    index = CategoryIndex.fit(df, "tag", broadcast_bytes)
    spark_model = StringIndexer(
        inputCol="tag", outputCol="tag_index", handleInvalid="skip"
    ).fit(df)

    assert (index.head_size < index.size) == (broadcast_bytes < BROADCAST_BYTES)
    with_unseen_df = df.union(make_tags_df(spark, ["unseen"]))
    assert_rows_equal(
        index.transform(with_unseen_df), spark_model.transform(with_unseen_df)
    )
    filled_df = index.transform(make_tags_df(spark, ["unseen", "e", None]), unseen=0)
    assert_rows_equal(filled_df, [("unseen", 0.0), ("e", 5.0)])


def test_ties_are_ordered_by_code_point_after_save_and_load(spark, tmp_path):
    first = "\N{FULLWIDTH TILDE}"
    second = "\N{GRINNING FACE}"
    df = make_tags_df(spark, [second, first])
    CategoryIndex.fit(df, "tag").save(str(tmp_path / "index"))
    loaded_index = CategoryIndex.load(spark, str(tmp_path / "index"))
    assert_rows_equal(loaded_index.transform(df), [(first, 0.0), (second, 1.0)])
