"""Embed small fitted values, such as centroids or offsets, in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal, converting dictionaries in ``values`` to structs.

    The values are serialized as a single JSON string, which Spark constant-folds. Passing them
    directly to ``F.lit`` would make one JVM call per element.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from ``rows`` and a DDL ``schema`` without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_array(rows, f"struct<{schema}>"))
    )
