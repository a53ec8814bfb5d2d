"""Models trained on the result of a user-supplied SQL query."""

from collections.abc import Mapping

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tallybrook.ml.linear import LinearModel, fit_linear
from tallybrook.operators.views import run_sql


def select_examples(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Run ``query`` against ``views`` and convert ``features`` to Spark ML vectors."""
    return run_sql(spark, query, views, vectors=["features"])


def fit_regression_from_sql(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame]
) -> LinearModel:
    """Regress ``label`` on ``features`` using all rows of :func:`select_examples`, unmodified.

    The model has one weight per vector element, or no weights if the query returns no rows.
    """
    examples = select_examples(spark, query, views)
    train = examples.select(vector_to_array("features").alias("features"), "label")
    first_row = train.first()
    feature_names = [
        f"feature_{i}" for i in range(len(first_row["features"]) if first_row else 0)
    ]
    feature_cols = {name: train["features"][i] for i, name in enumerate(feature_names)}
    return fit_linear(train.withColumns(feature_cols), feature_names)
