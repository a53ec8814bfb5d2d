"""Tests for cleaning, filtering, profiling and SQL views."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, isnan, lit, randn, when

from tallybrook.operators import cleaning, filters, profiling
from tallybrook.operators.aggregates import add_up
from tallybrook.operators.views import run_sql
from tests.support import add_parquet_file, assert_rows_equal, create_df


@pytest.fixture
def sizes(spark):
    rows = [
        ("a", 1.4),
        ("", 1.5),
        (None, 1.6),
        ("d", math.inf),
        ("e", math.nan),
        ("f", None),
    ]
    return create_df(spark, rows, "name string, size float")


def names(df):
    return [row["name"] for row in df.collect()]


def test_parse_columns_preserves_column_order_and_is_idempotent(spark):
    df = create_df(
        spark, [("1", "x", "2.5"), ("bad", None, "")], "a.b string, c string, d string"
    )
    column_types = {"d": "double", "a.b": "int", "c": "string"}
    parsed_df = cleaning.parse_columns(
        cleaning.parse_columns(df, column_types), column_types
    )
    assert parsed_df.dtypes == [("a.b", "int"), ("c", "string"), ("d", "double")]
    assert_rows_equal(parsed_df, [(1, "x", 2.5), (None, None, None)])


def test_parse_columns_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="date"):
        cleaning.parse_columns(create_df(spark, [("x",)], "a string"), {"a": "date"})


def test_normalize_names_replaces_spaces_with_underscores(spark):
    df = spark.range(1).toDF(" Engine Size (l.)")
    assert cleaning.normalize_names(df).columns == ["_Engine_Size_(l.)"]


def test_drop_missing_drops_null_and_nan_but_keeps_empty_and_infinite_values(sizes):
    assert (
        names(cleaning.drop_missing(sizes)) == names(sizes.dropna()) == ["a", "", "d"]
    )
    assert names(cleaning.drop_missing(sizes, ["size"])) == ["a", "", None, "d"]
    assert names(cleaning.drop_non_finite(sizes)) == ["a", ""]
    assert cleaning.drop_missing(sizes, []).count() == 6


def test_filters_compare_bounds_at_column_precision(sizes):
    assert names(filters.where_equal(sizes, size=1.4)) == ["a"]
    assert names(filters.where_below(sizes, "size", 1.4)) == []
    assert names(filters.where_between(sizes, "size", 1.4, 1.6)) == ["a", "", None]
    assert names(filters.where_at_least(sizes, "size", 1.6)) == [None, "d", "e"]


def test_lower_bound_keeps_nan_omitted_from_parquet_statistics(spark, tmp_path):
    add_parquet_file(tmp_path, [{"size": 1.0}, {"size": math.nan}], {"size": "float"})
    assert_rows_equal(
        filters.where_at_least(spark.read.parquet(str(tmp_path)), "size", 8),
        [(math.nan,)],
    )


def test_add_up_returns_null_only_when_all_values_are_null(spark):
    partial_sums = [("a", 1, None), ("a", 2, None), (None, 1, 2.0), (None, 1, None)]
    totals_df = add_up(
        create_df(spark, partial_sums, "key string, n bigint, x double"), ["key"]
    )
    assert_rows_equal(totals_df, [("a", 3, None), (None, 2, 2.0)])


def test_null_profile_lists_only_columns_with_nulls(sizes):
    assert_rows_equal(profiling.null_profile(sizes), [("name", 1), ("size", 1)])
    assert_rows_equal(profiling.null_profile(sizes.dropna()), [])
    assert_rows_equal(profiling.null_profile(sizes.limit(0)), [])


def test_preview_truncates_strings_by_code_point(spark):
    rows = [(3, "x"), (2, "\U0001f600" * 7), (1, "\U0001f600" * 6), (0, None)]
    df = create_df(spark, rows, "n int, text string")
    preview = profiling.preview(df, "n", count=3, width=6)
    assert preview.rows.collect() == [(0, None), rows[2], (2, "\U0001f600" * 3 + "...")]
    assert preview.describe_columns() == "n: int\ntext: string"
    assert_rows_equal(profiling.preview(df, width=None).rows, rows)


def test_quantile_cuts_stay_within_rank_error_on_skewed_data(spark):
    skewed_col = when(col("id") % 3 == 0, 7.0).when(col("id") % 50 == 1, math.nan)
    df = spark.range(200_000, numPartitions=40).select(
        skewed_col.otherwise(exp(randn(1) * 3)).alias("x"),
        lit(None).cast("double").alias("none"),
    )
    values = np.sort(df.filter(~isnan("x")).toArrow()["x"].to_numpy())
    cuts = profiling.compute_quantile_cuts(df, bins=100).orderBy("cut_no").collect()

    assert [cut[:3] for cut in cuts] == [
        ("x", cut_no, len(values)) for cut_no in range(1, 100)
    ]
    tolerance = 1 + len(values) / 10_000
    for cut in cuts:
        target_rank = len(values) * cut["cut_no"] / 100
        assert (
            np.searchsorted(values, cut["boundary"], "left") <= target_rank + tolerance
        )
        assert (
            np.searchsorted(values, cut["boundary"], "right") >= target_rank - tolerance
        )


def test_run_sql_resolves_views_by_name_and_can_build_vectors(spark, sizes):
    labels_df = create_df(spark, [("", "blank")], "name string, label string")
    sql = "SELECT label, oneElementVec(`SIZE`) FROM `sizes` JOIN LABELS USING (name) LIMIT (5)"
    assert_rows_equal(
        run_sql(spark, sql, {"Sizes": sizes, "labels": labels_df}), [("blank", [1.5])]
    )


def test_run_sql_raises_on_invalid_cast_only_in_strict_mode(spark):
    views = {
        "cells": create_df(
            spark, [("2", "0"), ("", "n/a")], "cases string, people string"
        )
    }
    sql = "SELECT sum(cases), sum(cases) / sum(people) FROM cells"
    assert_rows_equal(run_sql(spark, sql, views), [(2.0, None)])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        run_sql(spark, sql, views, strict=True).collect()
