"""Hash-based deduplication of lines and passages across a corpus.

Text units are normalized, hashed and grouped by digest across all documents. The occurrence in the
document with the smallest ID is retained and the others are removed.

Line matching alone would miss passages that are embedded mid-line or wrapped differently, so the
same steps also run on segments with content-defined boundaries that ignore line breaks
(:mod:`tallybrook.llm.dedup.units`). Segments that share an anchor but differ contain the start or
end of a duplicate passage, and only those are compared window by window. This removes exactly the
words in duplicate windows while shuffling about one row per sixteen words.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from tallybrook.llm.core.documents import (
    unnest_documents,
    nest_documents,
    row_key,
    sanitize_text,
)
from tallybrook.llm.core.steps import store, stored
from tallybrook.llm.core.tasks import map_chunks
from tallybrook.llm.dedup.units import (
    RUNS_SCHEMA,
    UNITS_SCHEMA,
    remove_word_runs,
    lines_and_segments,
    extract_windows,
)

# Shorter lines, such as headings and greetings, recur without being copied.
LINE_WORDS = 20
PASSAGE_WORDS = 50

_MAX_RANK = (1 << 63) - 1
_EDIT_SCHEMA = (
    "struct<text: string, removed: array<struct<start: bigint, end: bigint>>>"
)


def find_duplicate_passages(
    documents: DataFrame,
    line_words: int = LINE_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed_chars`` and ``removed`` for each row.

    A word is removed if it belongs to a line of at least ``line_words`` words, or any run of
    ``passage_words`` words, that also appears in a document with a smaller ID or earlier in the
    same text. ``removed`` lists the ``start`` and ``end`` of each removed span as code point
    offsets into the original text.

    Null and empty texts are unchanged. Rows with a null ID rank last. Rows with the same ID rank
    equally, so they are not deduplicated against each other and duplicate rows get the same result.
    """
    edited = _compute_edits(
        documents.select("doc_id", "text"), line_words, passage_words
    )
    n_removed_chars = length("document.text") - length("edit.text")
    return edited.select(
        "key.doc_id",
        coalesce("edit.text", "document.text").alias("text"),
        coalesce(n_removed_chars, lit(0)).cast("bigint").alias("n_removed_chars"),
        coalesce("edit.removed", array()).alias("removed"),
    )


def remove_duplicate_passages(
    documents: DataFrame,
    line_words: int = LINE_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_passages`, preserving all columns.

    Rows whose text becomes empty as a result are dropped.
    """
    edited = _compute_edits(documents, line_words, passage_words)
    return unnest_documents(
        edited.filter(~col("edit.text").eqNullSafe("")), col("edit.text")
    )


def _compute_edits(
    documents: DataFrame, line_words: int, passage_words: int
) -> DataFrame:
    """Return the nested documents with an ``edit`` column, which is null if nothing is removed."""
    if min(line_words, passage_words) < 1:
        raise ValueError("lines and passages must have at least one word")
    runs_to_remove = _find_runs_to_remove(
        documents.select(row_key().alias("key"), sanitize_text()),
        line_words,
        passage_words,
    )
    text_to_edit = when(col("runs").isNotNull(), make_valid_utf8("document.text"))
    # Mark the UDF as nondeterministic so that filtering on its result does not evaluate it twice.
    edit_udf = arrow_udf(_remove_runs_batch, _EDIT_SCHEMA).asNondeterministic()
    joined = nest_documents(documents, row_key()).join(runs_to_remove, "key", "left")
    return joined.select(
        "key", "document", edit_udf(text_to_edit, "runs").alias("edit")
    )


@stored
def _find_runs_to_remove(
    texts: DataFrame, line_words: int, passage_words: int
) -> DataFrame:
    """Return the word ``runs`` to remove for each ``key``."""
    extract_units = partial(
        lines_and_segments, line_words=line_words, passage_words=passage_words
    )
    added_ddl = f"units {UNITS_SCHEMA}, repeats {RUNS_SCHEMA}"
    coarse_units = store(
        map_chunks(texts, lambda chunk: extract_units(chunk["text"]), added_ddl)
    )
    shared_units = store(_find_shared_units(coarse_units))

    unresolved = texts.join(
        store(_group_runs_by_key(shared_units.filter(~col("same")))), "key"
    )
    window_units = map_chunks(
        unresolved,
        lambda chunk: extract_windows(chunk["text"], chunk["runs"], passage_words),
        f"units {UNITS_SCHEMA}",
    )
    runs_to_remove = (
        coarse_units.select("key", inline("repeats")),
        shared_units.filter("same").drop("same"),
        _find_shared_units(store(window_units.drop("runs")))
        .filter("same")
        .drop("same"),
    )
    return _group_runs_by_key(reduce(DataFrame.unionByName, runs_to_remove))


def _find_shared_units(document_units: DataFrame) -> DataFrame:
    """Return the units whose anchor appears in multiple documents.

    ``same`` is true if all units with that anchor have the same digest, in which case occurrences
    in the earliest document are excluded.
    """
    rank = coalesce("key.doc_id", lit(_MAX_RANK))
    units = document_units.select("key", inline("units"))
    groups = units.groupBy("anchor").agg(
        F.min(rank).alias("earliest"),
        F.max(rank).alias("latest"),
        (F.min("digest") == F.max("digest")).alias("same"),
    )
    groups = store(groups.filter(col("earliest") < col("latest")).drop("latest"))
    return (
        units.join(groups, "anchor")
        .filter(~col("same") | (rank > col("earliest")))
        .select("key", "start", "length", "same")
    )


def _group_runs_by_key(runs: DataFrame) -> DataFrame:
    return runs.groupBy("key").agg(collect_set(struct("start", "length")).alias("runs"))


def _remove_runs_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    edits = (
        (
            remove_word_runs(
                text.as_py(),
                *(field.to_numpy() for field in text_runs.values.flatten()),
            )
            if text.is_valid
            else None
        )
        for text, text_runs in zip(texts, runs, strict=True)
    )
    return pa.array(
        edits, pa.struct([("text", pa.string()), ("removed", pa.list_(span_type))])
    )
