"""Regression metrics as aggregate expressions that can be grouped and computed in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when


def rmse(prediction: Column, label: Column) -> Column:
    """Return the root mean squared error, or null for empty input."""
    error = prediction - label
    return sqrt(avg(error * error))


def compute_regression_metrics(predictions_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count``, ``rmse``, ``mae`` and ``r2``, grouped by ``keys``.

    Metrics compare ``prediction`` with ``label``. ``r2`` is null where the label is constant.
    """
    prediction = col("prediction")
    label = col("label")
    rmse_expr = rmse(prediction, label)
    r2_expr = 1 - try_divide(rmse_expr * rmse_expr, var_pop(label))
    return predictions_df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        rmse_expr.alias("rmse"),
        avg(F.abs(prediction - label)).alias("mae"),
        when(F.min(label) < F.max(label), r2_expr).alias("r2"),
    )
