"""Vehicle regression and clustering. Records with missing or non-finite values are excluded."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, lit

from tallybrook.ml.clustering import sweep_clusters, value_counts
from tallybrook.ml.linear import fit_linear
from tallybrook.ml.silhouette import silhouette_by_group, weighted_silhouette
from tallybrook.ml.vector_clustering import with_clusters
from tallybrook.operators.cleaning import drop_non_finite, parse_columns
from tallybrook.plans.line_and_clusters import SEED, fit_regression_on_totals
from tallybrook.plans.vehicles.reports import make_class_totals
from tallybrook.session import run_concurrently
from tallybrook.sources import schemas
from tallybrook.storage.workspace import materialize

# Features that describe a vehicle's drivetrain: engine dimensions and fuel consumption.
PROFILE_FEATURES = ("engine_size", "cylinders", "fuel_con_comb")

_REGRESSION_COLUMNS = {"feature": "engine_size", "label": "cylinders"}


def samples(vehicles: DataFrame) -> DataFrame:
    """Return the complete records, with engine size as ``feature`` and cylinders as ``label``.

    Input columns may be typed or all strings. For strings, only those two must parse as numbers.
    """
    complete_df = drop_non_finite(
        parse_columns(vehicles, dict.fromkeys(_REGRESSION_COLUMNS.values(), "double"))
    )
    regression_cols = {
        alias: col(name).cast("double") for alias, name in _REGRESSION_COLUMNS.items()
    }
    return complete_df.withColumns(regression_cols).drop(*schemas.VEHICLES, "landed_at")


def fit_totals_regression(vehicles: DataFrame) -> DataFrame:
    """Fit a linear regression on the make-class totals and add ``prediction`` and ``rmse``."""
    totals = make_class_totals(drop_non_finite(vehicles))
    return fit_regression_on_totals(totals, "engine_size_l", "cylinders")


def fit_co2_regression(vehicles: DataFrame) -> DataFrame:
    """Regress CO2 emissions on engine size, cylinders and consumption; return one summary row."""
    model = fit_linear(drop_non_finite(vehicles), PROFILE_FEATURES, "co2_emission")
    weights = (
        col("weights")[i].alias(f"{name}_weight")
        for i, name in enumerate(PROFILE_FEATURES)
    )
    return model.to_frame(vehicles.sparkSession).select(
        "row_count", "intercept", *weights, "rmse"
    )


def sweep_cluster_counts(vehicles: DataFrame, max_k: int = 5) -> DataFrame:
    """Return each engine size's cluster and the silhouette score for ``k`` from 2 to ``max_k``."""
    counts = value_counts(samples(vehicles))
    models_by_k = sweep_clusters(counts, max_k, max_steps=None)

    def evaluate_clustering(k: int) -> DataFrame:
        model = models_by_k[k]
        return model.assign(counts).select(
            lit(k).alias("k"),
            col("feature").cast("float").alias("engine_size"),
            "row_count",
            "cluster",
            "centre",
            lit(model.silhouette(counts)).cast("double").alias("silhouette"),
        )

    tasks = [partial(evaluate_clustering, k) for k in range(2, max_k + 1)]
    return reduce(DataFrame.unionByName, run_concurrently(vehicles.sparkSession, tasks))


def cluster_by_profile(vehicles: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """Cluster vehicles on the profile features, for comparison with their assigned classes."""
    assignments = with_clusters(_distinct_profiles(vehicles), PROFILE_FEATURES, k, seed)
    centre_cols = (
        get("centre", i).alias(name) for i, name in enumerate(PROFILE_FEATURES)
    )
    cluster_scores = silhouette_by_group(
        assignments, PROFILE_FEATURES, "cluster", keep=["centre"]
    )
    return cluster_scores.select("cluster", *centre_cols, "row_count", "silhouette")


def compute_class_silhouette(vehicles: DataFrame) -> DataFrame:
    """Compute per-class and overall silhouette scores on the profile features."""
    points = _distinct_profiles(vehicles, "vehicle_class")
    class_scores = materialize(
        silhouette_by_group(points, PROFILE_FEATURES, "vehicle_class")
    )
    return class_scores.withColumn(
        "overall_silhouette", class_scores.agg(weighted_silhouette()).scalar()
    )


def _distinct_profiles(vehicles: DataFrame, *keys: str) -> DataFrame:
    groups = drop_non_finite(vehicles).groupBy(*keys, *PROFILE_FEATURES)
    return materialize(groups.agg(count("*").alias("row_count")))
