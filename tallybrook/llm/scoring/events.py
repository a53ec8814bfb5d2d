"""Count events across a corpus and sum their log probabilities per document.

An *event* is a model-specific 64-bit key, such as a word or a byte with its context. A model can
far exceed executor memory, so only a bounded number of its most frequent events are broadcast.
These cover nearly all of any text. The rest are scored with joins, so counts are never pruned.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from tallybrook.llm.core.documents import sanitize_text
from tallybrook.llm.core.ragged import Ragged
from tallybrook.llm.core.steps import store, stored
from tallybrook.llm.core.tasks import Columns, map_chunks, map_partitions
from tallybrook.llm.core.words import lower_ascii

type Events = Callable[[Ragged], Ragged]

# 16 MiB for each model.
MAX_BROADCAST_EVENTS = 1 << 20
_PARTIAL_COUNT_LIMIT = 1 << 20


class Model(Protocol):
    """A language model in which a text's probability is the product of its event probabilities."""

    @property
    def events(self) -> Events:
        """The function that extracts events from lower-cased texts on the executors."""

    def seen(self) -> DataFrame:
        """Return ``event``, ``count`` and ``log_p`` for each event seen in training."""

    def price(self, occurrences: DataFrame) -> DataFrame:
        """Add ``log_p`` and a ``seen`` (in training) flag for each row's ``event``."""


def count_events(documents: DataFrame, extract_events: Events) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``event``, pre-aggregating before the shuffle."""

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keys = np.zeros(0, np.int64)
        totals = np.zeros(0, np.int64)
        for chunk in chunks:
            chunk_keys, counts = np.unique(
                extract_events(_lowercase_texts(chunk)).values, return_counts=True
            )
            order = np.argsort(
                all_keys := np.concatenate([keys, chunk_keys]), kind="stable"
            )
            keys, group_starts = np.unique(all_keys[order], return_index=True)
            totals = np.add.reduceat(
                np.concatenate([totals, counts])[order], group_starts
            )
            if len(keys) > _PARTIAL_COUNT_LIMIT:
                yield {"event": keys, "count": totals}
                keys, totals = keys[:0], totals[:0]
        yield {"event": keys, "count": totals}

    partial_counts = map_partitions(
        documents.select(sanitize_text()), count_partition, "event bigint, count bigint"
    )
    return partial_counts.groupBy("event").agg(F.sum("count").alias("count"))


@stored
def score_documents(
    documents: DataFrame,
    models: Mapping[str, Model],
    carry: tuple[str, ...] = ("doc_id",),
    broadcast_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Score each row's full text with all ``models`` in one scan.

    Returns the ``carry`` columns and, under each model's name, a struct of ``n_events``,
    ``n_seen`` (in training) and ``log_p`` (base 10). Null text is treated as empty. Each row is
    scored independently, even if its id or the entire row is duplicated.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    lookups = {
        name: broadcast(_collect_frequent_events(model, broadcast_events))
        for name, model in models.items()
    }

    def score_frequent_events(chunk: pa.RecordBatch) -> Columns:
        texts = _lowercase_texts(chunk)
        return {
            f"head_{name}": lookup.value.look_up(texts)
            for name, lookup in lookups.items()
        }

    texts = documents.select(struct(*carry).alias("carried"), sanitize_text())
    head_type = "struct<n_events: bigint, log_p: double, rest: array<bigint>>"
    head_scores = map_chunks(
        texts,
        score_frequent_events,
        ", ".join(f"head_{name} {head_type}" for name in models),
    )
    scored = head_scores = store(
        head_scores.withColumn("row", monotonically_increasing_id())
    )

    score_columns = []
    for name, model in models.items():
        head = col(f"head_{name}")
        tail = col(f"rest_{name}")
        tail_scores = model.price(
            head_scores.select("row", explode(head["rest"]).alias("event"))
        )
        sums = struct(
            count_if(~col("seen")).alias("unseen"), F.sum("log_p").alias("log_p")
        )
        scored = scored.join(
            tail_scores.groupBy("row").agg(sums.alias(f"rest_{name}")), "row", "left"
        )
        score = struct(
            head["n_events"].alias("n_events"),
            (head["n_events"] - coalesce(tail["unseen"], lit(0))).alias("n_seen"),
            (head["log_p"] + coalesce(tail["log_p"], lit(0))).alias("log_p"),
        )
        score_columns.append(score.alias(name))
    return scored.select("carried.*", *score_columns)


@dataclass(frozen=True)
class _FrequentEvents:
    """Lookup table of log probabilities for a model's most frequent events."""

    events: Events
    frequent: np.ndarray
    log_p: np.ndarray

    def look_up(self, texts: Ragged) -> pa.StructArray:
        events = self.events(texts)
        index, log_p = self._table
        positions = index.get_indexer(events.values)
        sums = Ragged(log_p[positions], events.offsets).sums()
        fields = [events.lengths, sums, events.filter(positions < 0).to_lists()]
        return pa.StructArray.from_arrays(fields, ["n_events", "log_p", "rest"])

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        """The event index and log probabilities; misses (position -1) map to a trailing 0."""
        return pd.Index(self.frequent), np.append(self.log_p, 0)


def _collect_frequent_events(model: Model, limit: int) -> _FrequentEvents:
    """Collect at most ``limit`` events, using the lowest power-of-two count threshold that fits."""
    seen = model.seen().withColumn("magnitude", floor(log2("count")))
    running_total, cutoff = 0, -1
    for magnitude, n_events in sorted(
        seen.groupBy("magnitude").count().collect(), reverse=True
    ):
        running_total += n_events
        if running_total > limit:
            cutoff = magnitude
            break
    table = seen.where(col("magnitude") > cutoff).select("event", "log_p").toArrow()
    return _FrequentEvents(
        model.events, table["event"].to_numpy(), table["log_p"].to_numpy()
    )


def _lowercase_texts(chunk: pa.RecordBatch) -> Ragged:
    return lower_ascii(Ragged.from_arrow(chunk["text"]))
