"""Document loading and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallybrook.functions.text import column
from tallybrook.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with "" and invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def row_key(*extra_columns: str) -> Column:
    """Build a compact, null-safe join key from ``doc_id``, ``text`` and ``extra_columns``."""
    return struct(
        doc_id(), xxhash64("text", *map(column, extra_columns)).alias("content")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def nest_documents(documents: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest each row in a ``document`` struct to avoid column name collisions."""
    return documents.select(key.alias("key"), struct("*").alias("document"))


def unnest_documents(nested_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Undo :func:`nest_documents`. A non-null ``text`` replaces the text and updates ``n_chars``."""
    schema = nested_df.schema["document"].dataType
    columns = {name: col("document")[name] for name in schema.names}
    if text is not None:
        nested_df = nested_df.select("document", text.alias("new_text"))
        columns["text"] = coalesce("new_text", columns["text"])
        if "n_chars" in columns:
            length = F.length("new_text").cast(schema["n_chars"].dataType)
            columns["n_chars"] = coalesce(length, columns["n_chars"])
    return nested_df.select(*(value.alias(name) for name, value in columns.items()))


def select_rows_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one matching document for each :func:`row_key` in the ``key`` column of ``keys``."""
    matched_df = nest_documents(documents, row_key()).join(keys, "key", "semi")
    return unnest_documents(matched_df.dropDuplicates(["key"]))
