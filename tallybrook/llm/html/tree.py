"""A decision tree that classifies text blocks as content or boilerplate."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand

from tallybrook.functions.vectors import feature_vector
from tallybrook.llm.html.features import FEATURES, MarkupHint
from tallybrook.session import run_concurrently
from tallybrook.storage.workspace import cached

type Tree = Split | bool

_MARKUP_HINT_GROUPS = (
    (MarkupHint.IN_FURNITURE, MarkupHint.OUTSIDE_ARTICLE),
    (MarkupHint.NONE, MarkupHint.OUTSIDE_FURNITURE),
    (MarkupHint.IN_ARTICLE,),
)


@dataclass(frozen=True)
class Split:
    """An internal node that routes blocks to ``low`` if ``feature <= threshold``, else ``high``."""

    feature: str
    threshold: float
    low: Tree
    high: Tree


def train_tree(
    labelled_df: DataFrame, max_depth: int = 7, max_rows: int = 100_000
) -> Tree:
    """Fit a tree to the rows with no missing values in :data:`FEATURES` or ``is_content``.

    Larger inputs are downsampled to ``max_rows``. The tree is returned as plain Python objects so
    that the task that parses a page can also classify its blocks, without a shuffle.

    The top splits are always on the markup hint. A greedy learner would split on neighbour features
    first and misclassify a short final paragraph inside article markup as a footer.
    """
    sample_df = (
        labelled_df.dropna(subset=[*FEATURES, "is_content"])
        .select(*(col(name).cast("double") for name in (*FEATURES, "is_content")))
        .orderBy(rand(0))
        .limit(max_rows)
    )
    with cached(sample_df):
        observed_hints = {
            hint for (hint,) in sample_df.select("claim").distinct().collect()
        }
        hint_groups = [
            group
            for group in _MARKUP_HINT_GROUPS
            if not observed_hints.isdisjoint(group)
        ]
        subsets = (
            sample_df.filter(col("claim").isin(*map(int, group)))
            for group in hint_groups
        )
        fit_jobs = [partial(_fit_tree, subset, max_depth) for subset in subsets]
        subtrees = run_concurrently(labelled_df.sparkSession, fit_jobs)
    if not subtrees:
        raise ValueError("there are no labelled blocks to learn from")
    tree = subtrees[0]
    for group, subtree in zip(hint_groups[1:], subtrees[1:], strict=True):
        tree = Split("claim", min(group) - 0.5, tree, subtree)
    return tree


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Predict whether each row of :data:`FEATURES` is content."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    low_mask = features[:, FEATURES.index(tree.feature)] <= tree.threshold
    is_content = np.empty(len(features), bool)
    is_content[low_mask] = classify(tree.low, features[low_mask])
    is_content[~low_mask] = classify(tree.high, features[~low_mask])
    return is_content


def _fit_tree(blocks: DataFrame, max_depth: int) -> Tree:
    classifier = DecisionTreeClassifier(
        labelCol="is_content",
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=15,
        seed=0,
    )
    model = classifier.fit(
        blocks.withColumn("features", feature_vector(*map(col, FEATURES)))
    )
    return _convert_java_node(model._call_java("rootNode"))


def _convert_java_node(node: JavaObject) -> Tree:
    if node.numDescendants() == 0:
        return node.prediction() == 1
    split = node.split()
    children = _convert_java_node(node.leftChild()), _convert_java_node(
        node.rightChild()
    )
    return Split(FEATURES[split.featureIndex()], split.threshold(), *children)
