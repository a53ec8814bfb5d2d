"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a path of n nodes converges in about log n iterations. No task collects a node's
adjacency list: the minimum neighbour is computed as an aggregate and joined back.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tallybrook.llm.core.steps import store, stored
from tallybrook.llm.core.tasks import ship_library

_BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of node IDs. Direction, duplicate edges and self-loops are ignored.
    """
    ship_library(edges.sparkSession)
    edges = store(
        edges.hint("rebalance").mapInArrow(_contract_edges, "node bigint, root bigint")
    )
    while not _is_star_forest(edges):
        edges = _run_iteration(edges)
    return edges


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each group of batches into stars, with every edge pointing to a smaller node."""
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        nodes, endpoints = np.unique(
            np.array(pa.Table.from_batches(batch_group)), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_leaf = roots != np.arange(len(nodes))
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("leads", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("leads").alias("leads"), count("*").alias("edges")
    )
    return degrees.filter("leads = 1 AND edges > 1").count() == 0


@stored
def _run_iteration(edges: DataFrame) -> DataFrame:
    return _small_star(store(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("root").alias("least")))
