"""Ordinary least squares regression with an intercept, fitted in a single aggregation.

The fit needs only means and covariances. Spark accumulates these around running means, which is
numerically stable for very large values, and the same aggregation can run on a stream.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from tallybrook.functions.literals import literal_table
from tallybrook.ml.metrics import rmse
from tallybrook.storage.tables import ResultTable

_MODEL_SCHEMA = "features array<string>, weights array<double>, intercept double, row_count bigint, rmse double"

# Relative singular value cutoff below which the standardized features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12

# Below this fraction of unexplained label variance, the covariance-based RMSE is rounding noise.
_EXACT_FIT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model and its training RMSE. All estimates are None for empty input."""

    features: list[str]
    weights: list[float | None]
    intercept: float | None
    row_count: int
    rmse: float | None

    def prediction(self) -> Column:
        """Return a column expression that computes the prediction from the feature columns."""
        expr = lit(self.intercept).cast("double")
        for name, weight in zip(self.features, self.weights, strict=True):
            expr += col(name).cast("double") * lit(weight).cast("double")
        return expr

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame."""
        return df.withColumn("prediction", self.prediction())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame."""
        return literal_table(spark, [asdict(self)], _MODEL_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        ResultTable(spark, path).write(self.to_frame(spark))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**ResultTable(spark, path).read().first().asDict())


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str] = ("feature",), label_col: str = "label"
) -> LinearModel:
    """Regress ``label_col`` on ``feature_cols``. All values must be finite.

    Constant features get a weight of 0; if all are constant, the model predicts the mean label.
    Collinear features share their weight.
    """
    feature_cols = list(feature_cols)
    columns = [col(name).cast("double") for name in (*feature_cols, label_col)]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count, means, is_varying, covariances = df.agg(
        count("*"),
        array(*(avg(column) for column in columns)),
        array(*(F.min(column) < F.max(column) for column in columns[:-1])),
        array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    if row_count == 0:
        return LinearModel(feature_cols, [None] * len(feature_cols), None, 0, None)

    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, covariances, strict=True):
        covariance[i, j] = covariance[j, i] = value
    weights = _solve_weights(covariance, np.flatnonzero(is_varying))
    intercept = float(means[-1] - weights @ means[:-1])
    residual_variance = covariance[-1, -1] - weights @ covariance[:-1, -1]
    train_rmse = math.sqrt(max(residual_variance, 0.0))
    model = LinearModel(
        feature_cols, weights.tolist(), intercept, row_count, train_rmse
    )
    if residual_variance < _EXACT_FIT_TOLERANCE * covariance[-1, -1]:
        return replace(
            model, rmse=df.agg(rmse(model.prediction(), columns[-1])).first()[0]
        )
    return model


def fit_streaming_regression(
    df: DataFrame, feature_col: str, label_col: str
) -> DataFrame:
    """Return one row of ``row_count``, ``slope``, ``intercept`` and ``rmse``; supports streaming.

    The last three are null with fewer than two distinct feature values. Streaming allows no second
    pass for residuals, so ``rmse`` is accurate only to about 1e-7 of the label's standard deviation.
    """
    slope = when(
        F.min(feature_col) < F.max(feature_col), regr_slope(label_col, feature_col)
    )
    residual_variance = var_pop(label_col) - slope * covar_pop(feature_col, label_col)
    return df.agg(
        count("*").alias("row_count"),
        slope.alias("slope"),
        (avg(label_col) - slope * avg(feature_col)).alias("intercept"),
        sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
    )


def _solve_weights(covariance: np.ndarray, varying_idx: np.ndarray) -> np.ndarray:
    """Solve the normal equations on standardized features so that the fit is scale-invariant."""
    weights = np.zeros(len(covariance) - 1)
    if varying_idx.size:
        std = np.sqrt(covariance[varying_idx, varying_idx])
        correlation = covariance[np.ix_(varying_idx, varying_idx)] / np.outer(std, std)
        solution, *_ = np.linalg.lstsq(
            correlation, covariance[varying_idx, -1] / std, _COLLINEARITY_TOLERANCE
        )
        weights[varying_idx] = solution / std
    return weights
