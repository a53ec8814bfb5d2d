"""Serialize and deserialize messages whose ``value`` is a flat UTF-8 JSON object of strings."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    md5,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallybrook.functions.text import column
from tallybrook.operators.cleaning import with_columns_no_pushdown

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_messages(df: DataFrame) -> DataFrame:
    """Serialize each row to a binary JSON ``value`` of strings. Nulls become empty strings."""
    string_cols = (
        coalesce(column(name).cast("string"), lit("")).alias(name)
        for name in df.columns
    )
    return df.select(to_json(struct(*string_cols)).cast("binary").alias("value"))


def decode_messages(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each binary ``value``, adding ``readable`` and the top-level ``fields`` as strings.

    A value is readable if it is exactly one UTF-8 JSON object; otherwise all its fields are null.
    Missing fields and JSON nulls also become null. Each value is parsed once.
    """
    # Spark stops parsing after the first JSON value, so it would accept trailing garbage. Wrap the
    # payload in an array with a sentinel, which is the second element only if the payload is one
    # complete value. The sentinel is the payload's own hash, so the payload cannot spoof it.
    payload = try_validate_utf8(col("value").cast("string"))
    sentinel_prefix = lit(f',{{{json.dumps(fields[0])}:"')
    wrapped_json = concat(lit("["), payload, sentinel_prefix, "_mark", lit('"}]'))
    schema = ArrayType(StructType([StructField(name, StringType()) for name in fields]))
    parsed_df = with_columns_no_pushdown(
        messages.withColumn("_mark", md5("value")).withColumn("_objects", wrapped_json),
        {"_objects": from_json("_objects", schema, _STRICT_JSON)},
    )

    message = get("_objects", 0)
    sentinel = get("_objects", 1)[fields[0]]
    valid_message = when((size("_objects") == 2) & (sentinel == col("_mark")), message)
    return parsed_df.withColumn("_message", valid_message).select(
        *messages.columns, col("_message").isNotNull().alias("readable"), "_message.*"
    )


def prefilter_messages(
    messages: DataFrame, required_values: Iterable[str]
) -> DataFrame:
    """Drop messages whose fields cannot match all ``required_values``, without parsing them.

    Field values appear verbatim in the payload unless it uses escape sequences. A substring
    search is much cheaper than decoding, but the remaining messages still need an exact filter.
    """
    payload = col("value").cast("string")
    for value in required_values:
        messages = messages.filter(payload.contains(value) | payload.contains("\\"))
    return messages
