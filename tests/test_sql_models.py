"""Tests for training models on SQL query results."""

import pytest
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.regression import LinearRegression

from tallybrook.plans.sql_models import fit_regression_from_sql, select_examples
from tests.support import create_df


@pytest.fixture
def views(spark):
    rows = [(x, x * x, 3 * x + 2) for x in range(6)]
    return {"points": create_df(spark, rows, "x int, square int, y int")}


def test_selected_examples_are_compatible_with_spark_ml(spark, views):
    sql = "SELECT oneElementVec(x) AS features, y AS label FROM points"
    examples_df = select_examples(spark, sql, views)
    model = LinearRegression().fit(examples_df)
    assert (*model.coefficients, model.intercept) == pytest.approx((3, 2))
    assert (
        len(BisectingKMeans(k=2, seed=1, maxIter=2).fit(examples_df).clusterCenters())
        == 2
    )
    assert fit_regression_from_sql(
        spark, "FROM ready", {"ready": examples_df}
    ).weights == pytest.approx([3])


def test_regression_fits_one_weight_per_feature(spark, views):
    sql = "SELECT array(x, square, 7) AS features, y - square AS label FROM points"
    model = fit_regression_from_sql(spark, sql, views)
    assert (*model.weights, model.intercept) == pytest.approx(
        (3, -1, 0, 2)
    ) and model.rmse < 1e-9
