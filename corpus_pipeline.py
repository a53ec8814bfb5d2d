"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input schema and update ``n_chars`` when they shorten a text. See the underlying operators for how
nulls, ties and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallybrook.llm.core.documents import read_corpus
from tallybrook.llm.core.steps import stored
from tallybrook.llm.dedup.exact import drop_exact_duplicates
from tallybrook.llm.dedup.near import drop_near_duplicates
from tallybrook.llm.dedup.passages import remove_duplicate_passages
from tallybrook.llm.dedup.shingles import Similarity
from tallybrook.llm.quality import apply_rules
from tallybrook.llm.queries import packing_plan


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive or boilerplate-heavy documents."""
    return apply_rules(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of long lines and passages, and drop documents left empty."""
    return remove_duplicate_passages(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4096 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory ``sf_dir``."""
    return _materialize_stage(len(STAGES) - 1, spark, sf_dir)


@stored
def _materialize_stage(number: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a stage's output to the shared folder as Parquet, replacing the previous stage's."""
    docs = (
        _materialize_stage(number - 1, spark, sf_dir)
        if number
        else read_corpus(spark, sf_dir)
    )
    _, stage = STAGES[number]
    return stage(spark, docs, sf_dir)
