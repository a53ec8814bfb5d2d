"""Single-feature linear regression and clustering shared by the mortality and vehicle datasets.

The input *samples* are rows with finite ``feature`` and ``label`` values.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from tallybrook.ml.clustering import RangeClusters, fit_clusters, value_counts
from tallybrook.ml.linear import LinearModel, fit_linear
from tallybrook.ml.metrics import compute_regression_metrics
from tallybrook.operators.aggregates import sum_by
from tallybrook.operators.ranking import sort_with_salt, with_row_number
from tallybrook.operators.splitting import (
    get_train_test_sets,
    with_content_id,
    with_split,
)
from tallybrook.session import run_concurrently
from tallybrook.sources.csv_folders import ParsedCsv
from tallybrook.storage.tables import ResultTable, write_tables
from tallybrook.storage.workspace import materialize

SEED = 1
SPLIT_WEIGHTS = (0.75, 0.25)


@dataclass(frozen=True)
class Study:
    """The fitted models, all ``scored`` samples and the output ``tables`` keyed by name."""

    line: LinearModel
    clusters: RangeClusters
    scored: DataFrame
    tables: dict[str, DataFrame]


def fit_and_predict_with_holdout(samples: DataFrame, seed: int = SEED) -> DataFrame:
    """Hold out 25% by ``row_id``, fit a linear model on the rest and score all samples."""
    split_df = materialize(with_split(samples, SPLIT_WEIGHTS, seed))
    train_df, _ = get_train_test_sets(split_df)
    return fit_linear(train_df).predict(split_df)


def rank_test_rows(predictions: DataFrame) -> DataFrame:
    """Add a 1-based ``test_position`` by descending label. Only test rows are sorted and ranked."""
    train_df, test_df = get_train_test_sets(predictions)
    ranked_df = with_row_number(test_df, [desc("label"), "row_id"], "test_position")
    return train_df.unionByName(ranked_df, allowMissingColumns=True)


def fit_regression_on_totals(
    totals: DataFrame, feature_col: str, label_col: str
) -> DataFrame:
    """Fit a linear model on all aggregated rows and add ``prediction`` and ``rmse`` columns."""
    materialized_df = materialize(totals)
    model = fit_linear(materialized_df, [feature_col], label_col)
    return model.predict(materialized_df).withColumn(
        "rmse", lit(model.rmse).cast("double")
    )


def cluster_samples(samples: DataFrame, output_path: str, k: int = 2) -> DataFrame:
    """Write cluster assignments by ``row_id`` to ``output_path`` and return a cluster summary."""
    counts = value_counts(samples)
    clusters = fit_clusters(counts, k)
    assignments = clusters.assign(samples).select("row_id", "cluster", "centre")
    write_assignments = partial(
        ResultTable(samples.sparkSession, output_path).write, assignments
    )
    silhouette, _ = run_concurrently(
        samples.sparkSession, [partial(clusters.silhouette, counts), write_assignments]
    )
    return _describe_clusters(clusters, counts, silhouette)


def run_analysis(
    parsed: ParsedCsv,
    extract_samples: Callable[[DataFrame], DataFrame],
    output_path: str,
    seed: int = SEED,
) -> Study:
    """Fit a linear model and two clusters on the extracted samples and write the results.

    Writes these tables to ``output_path``: ``column_types``, ``line``, ``errors``, ``clusters``
    (centroids, sizes and silhouette) and ``test_predictions`` (sorted by descending label across
    files).
    """
    spark = parsed.records.sparkSession
    keyed_df = with_content_id(extract_samples(parsed.records))

    def run_regression() -> tuple[LinearModel, DataFrame, dict[str, DataFrame]]:
        split_df = materialize(with_split(keyed_df, SPLIT_WEIGHTS, seed).drop("row_id"))
        train_df, test_df = get_train_test_sets(split_df)
        model = fit_linear(train_df)
        tables = {
            "line": model.to_frame(spark),
            "errors": compute_regression_metrics(model.predict(split_df), "split"),
            "test_predictions": sort_with_salt(
                model.predict(test_df), [desc("label"), "feature"]
            ),
        }
        return model, split_df, write_tables(tables, output_path)

    def run_clustering() -> tuple[RangeClusters, float | None, dict[str, DataFrame]]:
        counts = value_counts(extract_samples(parsed.records))
        clusters = fit_clusters(counts)
        silhouette = clusters.silhouette(counts)
        tables = {"clusters": _describe_clusters(clusters, counts, silhouette)}
        return clusters, silhouette, write_tables(tables, output_path)

    write_column_types = partial(
        write_tables, {"column_types": parsed.profile.drop("null_count")}, output_path
    )
    (
        type_tables,
        (model, split_df, regression_tables),
        (clusters, silhouette, cluster_tables),
    ) = run_concurrently(spark, [write_column_types, run_regression, run_clustering])
    scored = _with_silhouette(clusters.assign(model.predict(split_df)), silhouette)
    return Study(
        model, clusters, scored, type_tables | regression_tables | cluster_tables
    )


def _with_silhouette(df: DataFrame, silhouette: float | None) -> DataFrame:
    return df.withColumn("silhouette", lit(silhouette).cast("double"))


def _describe_clusters(
    clusters: RangeClusters, counts: DataFrame, silhouette: float | None
) -> DataFrame:
    cluster_sizes = sum_by(
        clusters.assign(counts), ["cluster", "centre"], row_count="row_count"
    )
    return _with_silhouette(cluster_sizes, silhouette)
