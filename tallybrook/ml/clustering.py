"""Bisecting k-means on a single feature.

In one dimension, equal values always share a cluster and every cluster is a range. The input is
therefore aggregated once into value counts, and each iteration scans that much smaller table,
whereas Spark ML's ``BisectingKMeans`` scans every row in every iteration. Each bisection is
initialized at the mean, so no seed is needed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from tallybrook.functions.literals import literal_array
from tallybrook.ml.silhouette import mean_silhouette
from tallybrook.storage.workspace import cached, materialize

MAX_ITERATIONS = 20

_VALUES_PER_TASK = 100_000


@dataclass(frozen=True)
class RangeClusters:
    """Clusters indexed from 0 in ascending order. Boundary values belong to the lower cluster."""

    centres: tuple[float, ...]
    boundaries: tuple[float, ...]

    def assign(self, df: DataFrame, feature_col: str = "feature") -> DataFrame:
        """Add each row's ``cluster`` and that cluster's ``centre``."""
        above_boundary = (
            (col(feature_col) > boundary).cast("int") for boundary in self.boundaries
        )
        return df.withColumn("cluster", sum(above_boundary, lit(0))).withColumn(
            "centre", get(literal_array(self.centres, "double"), "cluster")
        )

    def silhouette(self, counts_df: DataFrame) -> float | None:
        """Return the mean silhouette from value counts, or None with fewer than two clusters."""
        return mean_silhouette(self.assign(counts_df), ["feature"], "cluster")


@dataclass(frozen=True)
class _ClusterRange:
    """Summary statistics for the rows whose feature is in ``[low, high]``."""

    low: float
    high: float
    row_count: int
    total: float

    @property
    def mean(self) -> float:
        return min(max(self.total / self.row_count, self.low), self.high)


def value_counts(df: DataFrame) -> DataFrame:
    """Materialize the ``row_count`` of each distinct ``feature`` value. Values must be finite."""
    return materialize(df.groupBy("feature").agg(count("*").alias("row_count")))


def fit_clusters(
    counts_df: DataFrame, k: int = 2, max_steps: int | None = MAX_ITERATIONS
) -> RangeClusters:
    """Fit ``k`` clusters to :func:`value_counts` output, capped at one per distinct value."""
    return sweep_clusters(counts_df, k, max_steps)[k]


def sweep_clusters(
    counts_df: DataFrame, max_k: int, max_steps: int | None = MAX_ITERATIONS
) -> dict[int, RangeClusters]:
    """Fit a model for each k from 1 to ``max_k`` by bisecting the divisible cluster with most rows.

    Each bisection stops on convergence or after ``max_steps`` iterations (None for no limit).
    """
    if max_k < 1 or (max_steps is not None and max_steps < 1):
        raise ValueError("at least one cluster and one step are needed")
    with cached(counts_df.select("feature", "row_count")) as cached_df:
        cached_df = cached_df.coalesce(
            max(1, math.ceil(cached_df.count() / _VALUES_PER_TASK))
        )
        models = list(islice(_iter_bisections(cached_df, max_steps), max_k))
    return {k: models[min(k, len(models)) - 1] for k in range(1, max_k + 1)}


def _iter_bisections(
    counts_df: DataFrame, max_steps: int | None
) -> Iterator[RangeClusters]:
    clusters = _split_at_boundary(counts_df, -math.inf, math.inf, math.inf)
    centres = [cluster.mean for cluster in clusters]
    boundaries: list[float] = []
    yield RangeClusters(tuple(centres), ())
    while divisible := [cluster for cluster in clusters if cluster.low < cluster.high]:
        parent = max(divisible, key=lambda cluster: cluster.row_count)
        idx = clusters.index(parent)
        lower, upper, boundary = _bisect(counts_df, parent, max_steps)
        centres[idx : idx + 1] = lower.mean, upper.mean
        boundaries.insert(idx, boundary)
        yield RangeClusters(tuple(centres), tuple(boundaries))
        if not lower.high <= boundary < upper.low:
            lower, upper = _split_at_boundary(
                counts_df, parent.low, boundary, parent.high
            )
        clusters[idx : idx + 1] = lower, upper


def _bisect(
    counts_df: DataFrame, parent: _ClusterRange, max_steps: int | None
) -> tuple[_ClusterRange, _ClusterRange, float]:
    """Return the two child clusters and the midpoint between their means (the final centres)."""
    # Floating-point rounding can make a mean equal the maximum, which would leave one child empty.
    max_boundary = math.nextafter(parent.high, -math.inf)
    boundary = min(parent.mean, max_boundary)
    steps = 0
    while True:
        lower, upper = _split_at_boundary(counts_df, parent.low, boundary, parent.high)
        boundary = min((lower.mean + upper.mean) / 2, max_boundary)
        steps += 1
        if lower.high <= boundary < upper.low or steps == max_steps:
            return lower, upper, boundary


def _split_at_boundary(
    counts_df: DataFrame, low: float, boundary: float, high: float
) -> list[_ClusterRange]:
    """Aggregate the ranges ``[low, boundary]`` and ``(boundary, high]``, omitting empty ones."""
    feature = col("feature")
    weight = col("row_count")
    stats_df = (
        counts_df.filter(feature.between(low, high))
        .groupBy(feature > boundary)
        .agg(F.min(feature), F.max(feature), F.sum(weight), F.sum(feature * weight))
    )
    return [_ClusterRange(*row[1:]) for row in sorted(stats_df.collect())]
