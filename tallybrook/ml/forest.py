"""Deterministic random forest training and prediction."""

import math
import posixpath
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from tallybrook.storage.workspace import cached, create_owned_folder

NUM_TREES = 20
MAX_DEPTH = 5
NUM_BINS = 523

_ROWS_PER_PARTITION = 2_000_000
_MIN_ROWS_PER_TASK = 10_000
_TASKS_PER_CORE = 3

# In deeper trees, caching each row's node ID is faster than traversing from the root at each level.
_MAX_DEPTH_WITHOUT_NODE_CACHE = 5


def fit_forest(
    train_df: DataFrame, num_categories: int, seed: int, max_depth: int = MAX_DEPTH
) -> RandomForestRegressionModel:
    """Fit a forest to a :func:`training_set`, with enough bins for ``num_categories`` values."""
    regressor = RandomForestRegressor(
        numTrees=NUM_TREES,
        maxDepth=max_depth,
        maxBins=max(NUM_BINS, num_categories),
        seed=seed,
        cacheNodeIds=max_depth > _MAX_DEPTH_WITHOUT_NODE_CACHE,
    )
    return regressor.fit(train_df)


def predict_at_depths(
    forest: RandomForestRegressionModel, prepared: DataFrame, depths: Mapping[str, int]
) -> DataFrame:
    """Replace ``features`` with one prediction column per named truncation depth in ``depths``.

    Trees grow level by level, so for a given seed a shallow forest is a truncated deep one, and a
    single traversal covers all depths. The exception is a level too large for one training pass
    (e.g. tens of thousands of categories), which samples different features than a separate fit.
    """
    nodes = _build_node_arrays(prepared.sparkSession, forest)
    levels = list(depths.values())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch["features"]
            values = features.values.to_numpy()
            starts = features.offsets.to_numpy()[:-1]
            sums = {level: np.zeros(len(batch)) for level in levels}
            for root in nodes.roots:
                node_idx = np.full(len(batch), root)
                for level in range(max(levels) + 1):
                    if level:
                        value = values[starts + nodes.feature[node_idx]]
                        offset = nodes.first_category[node_idx]
                        category = offset + np.where(offset, value, 0).astype(np.intp)
                        go_left = (
                            value <= nodes.threshold[node_idx]
                        ) | nodes.category_goes_left[category]
                        node_idx = nodes.right_and_left[2 * node_idx + go_left]
                    if level in sums:
                        sums[level] += nodes.prediction[node_idx]
            means = [pa.array(sums[level] / len(nodes.roots)) for level in levels]
            yield pa.record_batch(
                [*batch.drop_columns("features").columns, *means], schema.names
            )

    schema = StructType(
        [
            *prepared.drop("features").schema,
            *(StructField(name, DoubleType()) for name in depths),
        ]
    )
    return prepared.withColumn("features", vector_to_array("features")).mapInArrow(
        predict, schema
    )


@contextmanager
def training_set(prepared: DataFrame, row_count: int) -> Iterator[DataFrame]:
    """Cache the ``row_count`` rows of ``prepared`` with deterministic partitioning and ordering.

    Bootstrap samples depend on partitioning and row order. A seed only gives reproducible results
    if both are stable across input file layouts and recomputation of lost partitions.
    """
    sorted_df = prepared.repartition(
        _partition_count(row_count), "row_id"
    ).sortWithinPartitions("row_id", "label", vector_to_array("features"))
    with cached(sorted_df.select("label", "features")) as train_df:
        yield train_df


def max_concurrent_forests(spark: SparkSession, row_count: int) -> int:
    """Return how many forests to fit concurrently on ``row_count`` rows each.

    Small fits must run in parallel to keep the cluster busy. Each caches a binned copy of its
    training data, so fits that saturate the cluster on their own run sequentially.
    """
    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return math.ceil(target_tasks / _partition_count(row_count))


def _build_node_arrays(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> SimpleNamespace:
    """Flatten all tree nodes into NumPy arrays that executors can use without this package.

    Leaves point to themselves as children. Categorical splits have no threshold and use a slice of
    ``category_goes_left`` starting at ``first_category``. Other nodes point to a False at index 0.
    """
    node_table = _export_nodes(spark, forest)
    columns = {name: node_table[name].to_numpy() for name in node_table.column_names}
    node_idx = np.arange(len(node_table))
    root = node_idx - columns["id"]
    is_leaf = columns["leftChild"] < 0
    children = [
        np.where(is_leaf, node_idx, root + columns[side])
        for side in ("rightChild", "leftChild")
    ]

    num_categories = np.maximum(columns["numCategories"], 0)
    first_category = np.where(
        num_categories, 1 + np.cumsum(num_categories) - num_categories, 0
    )
    category_goes_left = np.zeros(1 + num_categories.sum(), bool)
    threshold = np.full(len(node_table), np.nan)
    for node in node_idx[~is_leaf]:
        split = columns["leftCategoriesOrThreshold"][node]
        if num_categories[node]:
            category_goes_left[first_category[node] + split.astype(np.intp)] = True
        else:
            threshold[node] = split[0]
    return SimpleNamespace(
        roots=np.unique(root),
        prediction=columns["prediction"],
        feature=np.maximum(columns["featureIndex"], 0).astype(np.intp),
        threshold=threshold,
        first_category=first_category,
        category_goes_left=category_goes_left,
        right_and_left=np.column_stack(children).ravel(),
    )


def _export_nodes(spark: SparkSession, forest: RandomForestRegressionModel) -> pa.Table:
    """Return one row per node, sorted by tree. PySpark only exposes nodes via the saved model."""
    temp_dir = create_owned_folder(spark)
    try:
        path = posixpath.join(str(temp_dir), "forest")
        forest.save(path)
        model_df = spark.read.parquet(posixpath.join(path, "data"))
        nodes = (
            model_df.select("treeID", "nodeData.*", "nodeData.split.*")
            .drop("split")
            .toArrow()
        )
    finally:
        temp_dir.remove()
    return nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])


def _partition_count(row_count: int) -> int:
    # Every partition shuffles histograms for each tree level, so avoid many small partitions.
    return max(
        math.ceil(row_count / _ROWS_PER_PARTITION),
        1 + math.isqrt(row_count // _MIN_ROWS_PER_TASK),
    )
