"""Exact silhouette scores using squared Euclidean distance, without pairwise comparisons.

A point's mean squared distance to a group equals its squared distance to the group's centroid
plus the group's variance, so scoring only needs per-group summary statistics.

Inputs are distinct points weighted by ``row_count``, so duplicate rows add no cost.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tallybrook.storage.workspace import materialize

_GROUPS_PER_PASS = 64


def with_silhouette(
    points: DataFrame,
    features: Sequence[str],
    group_col: str,
    groups_per_pass: int = _GROUPS_PER_PASS,
) -> DataFrame:
    """Add a ``silhouette`` score for each point. ``group_col`` must be non-null.

    The score is (b - a) / max(a, b), where a is the mean distance to the group's other members
    and b is the minimum mean distance to another group. It is 0 for singleton groups or when
    both distances are 0, and null if there is only one group.

    Group statistics are inlined as literals in batches of ``groups_per_pass`` to bound the query
    plan size. More groups require more passes, but batching does not affect the result.
    """
    feature_cols = [F.col(name).cast("double") for name in features]
    scored = points.withColumns(
        dict.fromkeys(["_own", "_other"], lit(None).cast("double"))
    )
    centroids = _compute_centroids(points, feature_cols, group_col).toLocalIterator()
    for batch_index, batch in enumerate(batched(centroids, groups_per_pass)):
        scored = _update_group_distances(
            materialize(scored) if batch_index else scored,
            feature_cols,
            group_col,
            batch,
        )

    intra, inter = F.col("_own"), F.col("_other")
    score = coalesce(try_divide(inter - intra, greatest(intra, inter)), lit(0.0))
    return scored.select(
        *points.columns, when(inter.isNotNull(), score).alias("silhouette")
    )


def silhouette_by_group(
    points: DataFrame, features: Sequence[str], group_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and mean ``silhouette`` grouped by ``group_col`` and ``keep``."""
    grouped = with_silhouette(points, features, group_col).groupBy(group_col, *keep)
    return grouped.agg(F.sum("row_count").alias("row_count"), weighted_silhouette())


def mean_silhouette(
    points: DataFrame, features: Sequence[str], group_col: str
) -> float | None:
    """Return the mean silhouette of all rows, or None if there are fewer than two groups."""
    return (
        with_silhouette(points, features, group_col)
        .agg(weighted_silhouette())
        .first()[0]
    )


def weighted_silhouette() -> Column:
    """Return the mean of ``silhouette`` weighted by ``row_count``."""
    return _weighted_mean(F.col("silhouette")).alias("silhouette")


def _weighted_mean(values: Column) -> Column:
    return F.sum(values * F.col("row_count")) / F.sum("row_count")


def _compute_centroids(
    points: DataFrame, feature_cols: Sequence[Column], group_col: str
) -> DataFrame:
    """Compute group sizes and centroids, clamped to avoid rounding error for identical points."""
    means = (
        least(greatest(_weighted_mean(col), F.min(col)), F.max(col))
        for col in feature_cols
    )
    return points.groupBy(F.col(group_col).alias("key")).agg(
        F.sum("row_count").alias("size"), array(*means).alias("centre")
    )


def _update_group_distances(
    points: DataFrame,
    feature_cols: Sequence[Column],
    group_col: str,
    centroids: Sequence[Row],
) -> DataFrame:
    """Update each point's mean intra-group and nearest-group distances for a batch of groups."""
    in_group = [F.col(group_col) == row["key"] for row in centroids]
    distances = [_squared_distance(feature_cols, row["centre"]) for row in centroids]
    own_centroid_distance = coalesce(*map(when, in_group, distances))
    members = points.filter(F.col(group_col).isin([row["key"] for row in centroids]))
    variances = dict(
        members.groupBy(group_col).agg(_weighted_mean(own_centroid_distance)).collect()
    )

    intra, inter = [F.col("_own")], []
    for (key, size, _), is_member, distance in zip(
        centroids, in_group, distances, strict=True
    ):
        mean_distance = distance + variances[key]
        inter.append(when(~is_member, mean_distance))
        if size > 1:
            intra.append(when(is_member, mean_distance * (size / (size - 1))))
    return points.withColumns(
        {"_own": coalesce(*intra), "_other": least("_other", *inter)}
    )


def _squared_distance(
    feature_cols: Sequence[Column], centroid: Sequence[float]
) -> Column:
    diffs = [
        col - coordinate for col, coordinate in zip(feature_cols, centroid, strict=True)
    ]
    return sum(diff * diff for diff in diffs)
