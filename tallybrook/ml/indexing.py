"""Index the categories of a string column by descending frequency.

Spark ML's ``StringIndexer`` collects all categories into one process regardless of cardinality.
This implementation keeps them in a DataFrame.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
)

from tallybrook.operators.ranking import with_row_number

BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class CategoryIndex:
    """A ``vocabulary`` that maps each of ``size`` categories to its ``_index``.

    The ``head_size`` most frequent categories are known to be small enough to broadcast.
    """

    vocabulary: DataFrame
    size: int
    head_size: int

    @classmethod
    def fit(
        cls, df: DataFrame, input_col: str, broadcast_bytes: int = BROADCAST_BYTES
    ) -> Self:
        """Index non-null values from 0 by descending count, breaking ties by code point."""
        counts_df = (
            df.filter(col(input_col).isNotNull())
            .groupBy(input_col)
            .agg(count("*").alias("_rows"))
        )
        ranked_df = with_row_number(counts_df, [desc("_rows"), input_col], "_place")
        vocabulary_df = ranked_df.select(input_col, (col("_place") - 1).alias("_index"))
        return cls._measure(vocabulary_df, broadcast_bytes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls._measure(spark.read.parquet(path), BROADCAST_BYTES)

    def save(self, path: str) -> None:
        self.vocabulary.write.parquet(path)

    def transform(self, df: DataFrame, unseen: int | None = None) -> DataFrame:
        """Add ``<input_col>_index`` with Spark ML categorical metadata; ``df`` may be streaming.

        Rows with a null category are dropped. Rows with an unseen category are also dropped,
        unless ``unseen`` provides a fallback index.
        """
        input_col = self.vocabulary.columns[0]
        indexed_df = self._look_up(df.filter(col(input_col).isNotNull()), input_col)
        index = coalesce("_index", lit(unseen)).cast("double")
        metadata = {"ml_attr": {"type": "nominal", "num_vals": self.size}}
        return indexed_df.filter(index.isNotNull()).select(
            *df.columns, index.alias(f"{input_col}_index", metadata=metadata)
        )

    def _look_up(self, df: DataFrame, join_key: str) -> DataFrame:
        """Broadcast join the frequent categories and shuffle only the unmatched rows.

        Each remaining category is rarer than ``head_size`` others, which limits partition skew.
        """
        in_head = col("_index") < self.head_size
        head_df = broadcast(self.vocabulary.filter(in_head))
        if self.size <= self.head_size:
            return df.join(head_df, join_key, "left")
        rare_df = df.join(head_df, join_key, "anti").join(
            self.vocabulary.filter(~in_head), join_key, "left"
        )
        return df.join(head_df, join_key).unionByName(rare_df)

    @classmethod
    def _measure(cls, vocabulary_df: DataFrame, broadcast_bytes: int) -> Self:
        lengths = octet_length(vocabulary_df.columns[0])
        size, max_length = vocabulary_df.agg(count("*"), F.max(lengths)).first()
        return cls(
            vocabulary_df,
            size,
            broadcast_bytes // ((max_length or 0) + _BYTES_PER_ENTRY),
        )
