"""Tests for bisecting k-means and silhouette scores."""

import math

import numpy as np
import pytest
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql.functions import col

from tallybrook.functions.vectors import feature_vector
from tallybrook.ml.clustering import fit_clusters, value_counts
from tallybrook.ml.silhouette import silhouette_by_group, with_silhouette
from tallybrook.plans.line_and_clusters import cluster_samples
from tallybrook.storage.tables import read_output
from tests import brute_force
from tests.support import assert_rows_equal, create_df

HEAVY_TAILED_VALUES = np.random.default_rng(5).lognormal(3, 1.2, 800).round().tolist()


def features(spark, values):
    return create_df(spark, [(value,) for value in values], "feature double")


def test_centres_and_silhouette_match_spark_ml(spark):
    df = features(spark, HEAVY_TAILED_VALUES).withColumn(
        "features", feature_vector(col("feature"))
    )
    spark_model = BisectingKMeans(k=2, seed=1).fit(df)
    counts = value_counts(df)
    clusters = fit_clusters(counts)

    assert clusters.centres == pytest.approx(
        sorted(np.ravel(spark_model.clusterCenters()))
    )
    expected = ClusteringEvaluator().evaluate(spark_model.transform(df))
    assert clusters.silhouette(counts) == pytest.approx(expected)


@pytest.mark.parametrize("steps", [1, 2, 20])
def test_bisection_stops_at_max_steps(spark, steps):
    df = features(spark, HEAVY_TAILED_VALUES)
    cluster_ids, centres = brute_force.two_means(HEAVY_TAILED_VALUES, steps)
    expected = zip(
        HEAVY_TAILED_VALUES,
        cluster_ids.tolist(),
        centres[cluster_ids].tolist(),
        strict=True,
    )
    assert_rows_equal(fit_clusters(value_counts(df), 2, steps).assign(df), expected)


def test_unconverged_cluster_can_be_bisected_again(spark):
    values = np.array(HEAVY_TAILED_VALUES)
    cluster_ids, (_, upper_centre) = brute_force.two_means(values, steps=1)
    _, lower_centres = brute_force.two_means(values[cluster_ids == 0], steps=1)
    clusters = fit_clusters(
        value_counts(features(spark, HEAVY_TAILED_VALUES)), 3, max_steps=1
    )
    assert clusters.centres == pytest.approx([*lower_centres, upper_centre])


@pytest.mark.parametrize(
    ("values", "centres", "silhouette"),
    [
        ([], [], None),
        ([0.1] * 7, [0.1], None),
        ([1.0, math.nextafter(1.0, 2.0)], [1.0, 1.0], 0.0),
        ([0.0, 1.0, 2.0], [0.5, 2.0], 0.25),
    ],
    ids=["no rows", "one value", "neighbouring doubles", "a tie goes low"],
)
def test_degenerate_inputs(spark, values, centres, silhouette):
    counts = value_counts(features(spark, values))
    clusters = fit_clusters(counts)
    assert clusters.centres == pytest.approx(centres)
    assert clusters.silhouette(counts) == pytest.approx(silhouette)


def test_writes_cluster_assignment_for_each_row(spark, output):
    samples_df = create_df(
        spark, [(7, 0), (8, 12), (9, 1), (2**40, 10)], "row_id bigint, feature double"
    )
    summary_df = cluster_samples(samples_df, output).drop("silhouette")
    assert_rows_equal(summary_df, [(0, 0.5, 2), (1, 11.0, 2)])
    assignments_df = read_output(spark, output).select("row_id", "cluster")
    assert_rows_equal(assignments_df, [(7, 0), (8, 1), (9, 0), (2**40, 1)])


@pytest.mark.parametrize("groups_per_pass", [2, 64])
def test_silhouettes_match_pairwise_brute_force(spark, groups_per_pass):
    rng = np.random.default_rng(1)
    weighted_points = [
        (
            str(rng.integers(4)),
            1e7 + rng.normal(),
            rng.normal(),
            int(rng.integers(1, 4)),
        )
        for _ in range(60)
    ] + [("alone", 1e7, 0.0, 1)]
    expanded_points = [point for point in weighted_points for _ in range(point[3])]
    scores = brute_force.silhouettes(
        [p[1:3] for p in expanded_points], [p[0] for p in expanded_points]
    )
    expected = dict(zip(expanded_points, scores, strict=True))

    points_df = create_df(
        spark, weighted_points, "kind string, x double, y double, row_count bigint"
    )
    scored_rows = with_silhouette(
        points_df, ["x", "y"], "kind", groups_per_pass
    ).collect()
    assert {row[:4]: row["silhouette"] for row in scored_rows} == pytest.approx(
        expected, abs=1e-6
    )


def test_coincident_groups_have_zero_silhouette(spark):
    points_df = create_df(
        spark, [("a", 0.1, 3), ("b", 0.1, 7)], "kind string, x double, row_count bigint"
    )
    assert_rows_equal(
        silhouette_by_group(points_df, ["x"], "kind"), [("a", 3, 0.0), ("b", 7, 0.0)]
    )
