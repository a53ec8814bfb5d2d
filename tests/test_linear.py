"""Tests for least-squares regression and regression metrics."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, rand, randn

from tallybrook.functions.vectors import feature_vector
from tallybrook.ml.linear import LinearModel, fit_linear, fit_streaming_regression
from tallybrook.ml.metrics import compute_regression_metrics
from tests import brute_force
from tests.support import assert_rows_equal, create_df


def make_points_df(spark, pairs):
    return create_df(spark, pairs, "feature double, label double").repartition(5)


def test_coefficients_and_metrics_match_spark_ml(spark):
    df = spark.range(500).select(rand(1).alias("a"), (rand(2) * 1000).alias("b"))
    df = df.withColumn("label", 3 + 2 * col("a") - col("b") / 100 + randn(3))
    spark_model = LinearRegression().fit(
        df.withColumn("features", feature_vector(df.a, df.b))
    )

    model = fit_linear(df, ["a", "b"])
    assert model.weights == pytest.approx(list(spark_model.coefficients))
    assert model.intercept == pytest.approx(spark_model.intercept)
    assert model.rmse == pytest.approx(spark_model.summary.rootMeanSquaredError)
    metrics = compute_regression_metrics(model.predict(df)).first()
    for metric in ("rmse", "mae", "r2"):
        expected = RegressionEvaluator(metricName=metric).evaluate(model.predict(df))
        assert metrics[metric] == pytest.approx(expected)


def test_fit_is_numerically_stable_for_large_values(spark):
    features = 1e12 + np.arange(200.0)
    labels = 3 * np.arange(200.0) + np.random.default_rng(0).normal(size=200)
    _, (slope,), _ = brute_force.least_squares(features, labels)
    model = fit_linear(
        make_points_df(spark, zip(features.tolist(), labels.tolist(), strict=True))
    )
    assert model.weights == pytest.approx([slope], rel=1e-5)


def test_exact_fit_has_near_zero_rmse(spark):
    model = fit_linear(
        make_points_df(spark, [(x * 1e5, x * 7e4 + 0.1) for x in range(100)])
    )
    assert model.rmse < 1e-8


def test_constant_feature_predicts_mean_label(spark):
    model = fit_linear(
        make_points_df(spark, [(0.1, float(label)) for label in range(101)])
    )
    assert (model.weights, model.intercept) == ([0.0], 50.0)


def test_collinear_feature_does_not_change_predictions(spark):
    df = make_points_df(spark, [(1, 1), (2, 3), (3, 2), (4, 7)]).withColumn(
        "twice", col("feature") * 2
    )
    baseline_model = fit_linear(df)
    collinear_model = fit_linear(df, ["feature", "twice"])
    assert_rows_equal(collinear_model.predict(df), baseline_model.predict(df))


@pytest.mark.parametrize("pairs", [[], [(1, 0.1), (3, 1 / 3)]])
def test_model_save_load_round_trip(spark, tmp_path, pairs):
    model = fit_linear(make_points_df(spark, pairs))
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == model
    assert (
        model.predict(make_points_df(spark, [(2, 0)])).first()["prediction"] is None
    ) == (not pairs)


def test_streaming_regression_requires_two_distinct_feature_values(spark):
    def fit_regression(pairs):
        return fit_streaming_regression(
            make_points_df(spark, pairs), "feature", "label"
        )

    assert_rows_equal(fit_regression([]), [(0, None, None, None)])
    assert_rows_equal(
        fit_regression([(0.1, label) for label in range(30)]), [(30, None, None, None)]
    )
    assert_rows_equal(
        fit_regression([(0, 0), (0, 2), (1, 3), (1, 5)]), [(4, 3.0, 1.0, 1.0)]
    )
