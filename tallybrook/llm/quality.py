"""Quality filtering based on per-host document frequency of lines.

Boilerplate such as menus, notices and signatures recurs across the documents of a site. Each line
is normalised (ASCII lower-cased, digits replaced with 0, whitespace collapsed) and hashed, and the
distinct documents containing it are counted per host. Lines above the frequency thresholds are
removed, and documents with too little remaining text are rejected.

Documents with identical normalised words count once, so duplicates do not inflate line
frequencies; choosing among them is left to deduplication. The assessment shuffles hashes rather
than text, and the only aggregation keyed by host alone is a count.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallybrook.functions.text import column
from tallybrook.llm.core.documents import (
    unnest_documents,
    nest_documents,
    row_key,
    sanitize_text,
)
from tallybrook.llm.core.hashing import (
    hash_rows,
    hash_spans,
    hash_windows,
    salt_hashes_by_row,
)
from tallybrook.llm.core.ragged import (
    Ragged,
    span_mask,
    concat_ranges,
    build_struct_lists,
)
from tallybrook.llm.core.steps import store, stored
from tallybrook.llm.core.tasks import Columns, map_chunks
from tallybrook.llm.core.words import Lines, Words, is_continuation, is_space

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_REPEAT_WINDOW = 8
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(b"123456789", b"000000000").lower(), np.uint8
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents.

    A line is removed if it occurs in more than ``max_documents`` and more than
    ``max_percent_of_host`` of its host's documents. A document fails the base checks if it has
    fewer than ``min_words`` words, or more than ``max_percent_repeated`` of them are in repeated
    8-word windows. It is also rejected if line removal leaves fewer than ``min_words`` or less
    than ``min_percent_left`` of its words.
    """

    max_documents: int = 5
    max_percent_of_host: float = 1
    min_words: int = 20
    max_percent_repeated: float = 30
    min_percent_left: float = 50


def assess_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, full-text :data:`QUALITY_METRICS` and filter results.

    The results are ``base_failed``, ``kept``, ``n_removed_words`` and ``removed_lines`` (zero-based
    line numbers). Null text has no words and is rejected. Rows with a null host are grouped as one
    host. Duplicate rows count once and get the same result; ``doc_id`` may be null.
    """
    return _assess(documents, rules, host).drop("key")


def apply_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return rows that pass :func:`assess_documents`, with all columns and boilerplate removed."""
    assessments = _assess(documents, rules, host).select("key", "kept", "removed_lines")
    changes = store(
        assessments.where(~col("kept") | (size("removed_lines") > 0)).distinct()
    )
    accepted = (
        nest_documents(documents, row_key(host))
        .join(changes, "key", "left")
        .where(coalesce("kept", lit(True)))
        .withColumn("lines", when(col("kept"), split("document.text", "\n")))
    )
    kept_indices = array_except(transform("lines", lambda _, i: i), "removed_lines")
    return unnest_documents(
        accepted, array_join(transform(kept_indices, lambda i: get("lines", i)), "\n")
    )


@stored
def _assess(documents: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    texts = documents.select(
        row_key(host).alias("key"),
        xxhash64(column(host)).alias("host"),
        sanitize_text(),
    )
    metrics_schema = ", ".join(
        f"{name} bigint" for name in (*QUALITY_METRICS, "wording")
    )
    metrics_schema += ", lines array<struct<line: bigint, number: int, words: int>>"
    metrics = store(map_chunks(texts, _measure, metrics_schema))

    lines = metrics.select("key", "host", "wording", inline("lines"))
    removals = store(
        lines.join(
            _find_frequent_lines(metrics, lines, rules), ["host", "line"], "semi"
        )
        .groupBy("key")
        .agg(sort_array(collect_set(struct("number", "words"))).alias("removed"))
    )

    n_words = col("n_words")
    removed_lines = coalesce("removed", array())
    n_removed = aggregate(
        removed_lines["words"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    repetitive = 100 * col("n_repeat_words") > rules.max_percent_repeated * n_words
    base_failed = (n_words < rules.min_words) | repetitive
    n_left = n_words - n_removed
    too_few_left = (n_left < rules.min_words) | (
        100 * n_left < rules.min_percent_left * n_words
    )
    return metrics.join(removals, "key", "left").select(
        "key",
        "key.doc_id",
        *QUALITY_METRICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_left).alias("kept"),
        n_removed.alias("n_removed_words"),
        removed_lines["number"].alias("removed_lines"),
    )


def _find_frequent_lines(
    metrics: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    n_documents = count_distinct("wording")
    host_counts = store(metrics.groupBy("host").agg(n_documents.alias("of_host")))
    line_counts = lines.groupBy("host", "line").agg(n_documents.alias("with_line"))
    candidates = store(line_counts.where(col("with_line") > rules.max_documents))
    is_frequent = 100 * col("with_line") > rules.max_percent_of_host * col("of_host")
    return store(
        candidates.join(host_counts, "host").where(is_frequent).select("host", "line")
    )


def _measure(chunk: pa.RecordBatch) -> Columns:
    texts = Ragged.from_arrow(chunk["text"])
    words = Words(texts)
    normalised = Words(
        Ragged(_BYTE_NORMALIZATION_TABLE.take(texts.values), texts.offsets)
    )
    lines = Lines(normalised)
    raw_hashes = Ragged(
        hash_spans(texts.values, lines.starts, lines.ends), lines.offsets
    )
    excluded_bytes = is_space(texts.values) | is_continuation(texts.values)
    return {
        "n_words": words.hashes.lengths,
        "word_chars": texts.lengths - texts.count(excluded_bytes),
        "n_symbols": texts.count(_IS_SYMBOL.take(texts.values)),
        "n_dup_lines": raw_hashes.count(
            pd.Index(salt_hashes_by_row(raw_hashes)).duplicated()
        ),
        "n_repeat_words": _count_repeated_words(words.hashes),
        "wording": hash_rows(normalised.hashes).view(np.int64),
        "lines": build_struct_lists(
            lines.offsets,
            line=hash_rows(lines.words).view(np.int64),
            number=lines.numbers,
            words=lines.words.lengths,
        ),
    }


def _count_repeated_words(words: Ragged) -> np.ndarray:
    windows = hash_windows(words, _REPEAT_WINDOW)
    repeated = pd.Index(salt_hashes_by_row(windows)).duplicated(keep=False)
    starts = concat_ranges(words.offsets[:-1], windows.lengths)[repeated]
    return words.count(span_mask(len(words.values), starts, starts + _REPEAT_WINDOW))
