"""Pretrained byte-level prediction by partial matching (PPM) with escape method C and exclusion.

See Cleary and Witten (1984) and Moffat (1990). A context seen n times with d distinct next symbols
assigns probability c / (n + d) to a symbol with count c. It reserves d / (n + d) for an escape to
the context one byte shorter, where the d symbols already ruled out are excluded: their counts are
subtracted from that context's n. An escape from the empty context falls back to a uniform
distribution over the remaining symbols.

A symbol seen in a context was also seen in all of its suffixes. The excluded symbols therefore
depend only on the context escaped from, and their effect is precomputed in that node's escape cost.

The trie is a table with one row per context. A context key is a 1 bit followed by its bytes, oldest
first, so dropping the oldest gives the parent key. A node has at most 256 symbols and children.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log10,
    map_from_entries,
    map_keys,
    max_by,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
)

from tallybrook.llm.core.hashing import eight_byte_windows
from tallybrook.llm.core.ragged import Ragged
from tallybrook.llm.core.steps import store
from tallybrook.llm.scoring.events import Events, count_events

MAX_ORDER = 6

_ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It marks the end of each text and pads the initial context.
_BOUNDARY = 0xFF


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model.

    ``trie`` has columns ``context``, ``depth``, symbol ``counts``, ``total`` and ``log_escape``.
    """

    trie: DataFrame
    order: int

    @property
    def events(self) -> Events:
        return partial(_encode_context_keys, order=self.order)

    def seen(self) -> DataFrame:
        leaves = self.trie.filter(col("depth") == self.order)
        edges = leaves.select(
            "context", "total", explode("counts").alias("symbol", "count")
        )
        return edges.select(
            (col("context") * _ALPHABET_SIZE + col("symbol")).alias("event"),
            "count",
            log10(col("count") / col("total")).alias("log_p"),
        )

    def price(self, occurrences: DataFrame) -> DataFrame:
        """Score each distinct event by backing off to the longest context that has its symbol."""
        contexts = _explode_contexts(occurrences.select("event").distinct(), self.order)
        count = try_element_at("counts", col("symbol"))
        match_depth = when(count.isNotNull(), col("depth"))
        escape_log_p = F.sum(when(count.isNull(), col("log_escape")))
        symbol_log_p = max_by(log10(count / col("total")), match_depth)
        log_p = coalesce(escape_log_p, lit(0)) + coalesce(
            symbol_log_p, lit(-math.log10(_ALPHABET_SIZE))
        )
        event_scores = (
            self._with_nodes(contexts)
            .groupBy("event")
            .agg(
                log_p.alias("log_p"),
                F.max(match_depth).eqNullSafe(self.order).alias("seen"),
            )
        )
        return occurrences.join(store(event_scores), "event")

    def _with_nodes(self, contexts: DataFrame) -> DataFrame:
        """Left join each ``context`` to its trie node.

        Every event passes through the root and one of its children, so those join keys are heavily
        skewed. Their nodes are broadcast to avoid the skew: at most 257 nodes of 256 counts.
        """
        is_shallow = col("depth") <= 1
        join_keys = ["context", "depth"]
        near_root = contexts.filter(is_shallow).join(
            broadcast(self.trie.filter(is_shallow)), join_keys, "left"
        )
        return near_root.unionByName(
            contexts.filter(~is_shallow).join(
                self.trie.filter(~is_shallow), join_keys, "left"
            )
        )


def train_ppm(documents: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by counting bytes and end markers in contexts of up to ``order`` bytes.

    Null text is treated as empty, and duplicate rows are counted each time. With no input rows,
    every symbol has probability 1/256.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be 0 to {MAX_ORDER}")
    events = count_events(documents, partial(_encode_context_keys, order=order))
    nodes = store(
        _explode_contexts(events, order)
        .groupBy("context", "depth", "symbol")
        .agg(F.sum("count").alias("count"))
        .groupBy("context", "depth")
        .agg(
            map_from_entries(collect_list(struct("symbol", "count"))).alias("counts"),
            (F.sum("count") + F.count("*")).alias("total"),
        )
    )
    return PpmModel(store(_with_escapes(nodes, order)), order)


def _with_escapes(nodes: DataFrame, order: int) -> DataFrame:
    """Add ``log_escape``, the log escape probability adjusted for exclusion in the parent."""
    parents = nodes.filter(col("depth") < order).select(
        col("context").alias("parent"),
        col("counts").alias("parent_counts"),
        col("total").alias("parent_total"),
    )
    parent_key = when(col("depth") > 0, _last_bytes(col("context"), col("depth") - 1))
    # Treat the empty context's parent as uniform, with a count of 1 for every symbol.
    parent_total = coalesce("parent_total", lit(_ALPHABET_SIZE))
    n_excluded = aggregate(
        map_keys("counts"),
        lit(0).cast("bigint"),
        lambda acc, symbol: acc + coalesce(col("parent_counts")[symbol], lit(1)),
    )
    escape_weight = (
        size("counts") / col("total") * parent_total / (parent_total - n_excluded)
    )
    joined = nodes.withColumn("parent", parent_key).join(parents, "parent", "left")
    return joined.select(*nodes.columns, log10(escape_weight).alias("log_escape"))


def _explode_contexts(events: DataFrame, order: int) -> DataFrame:
    """Emit a row per event and ``depth``, with its ``symbol`` and ``context`` of that length."""
    return events.withColumn("depth", explode(lit(list(range(order + 1))))).withColumns(
        {
            "symbol": (col("event") % _ALPHABET_SIZE).cast("int"),
            "context": _last_bytes(shiftright("event", 8), col("depth")),
        }
    )


def _last_bytes(key: Column, n_bytes: Column) -> Column:
    leading_bit = call_function("shiftleft", lit(1).cast("bigint"), 8 * n_bytes)
    return key.bitwiseAND(leading_bit - 1) + leading_bit


def _encode_context_keys(texts: Ragged, order: int) -> Ragged:
    """Encode each byte and end marker, with its ``order`` preceding bytes, as an event key."""
    row_indices = np.arange(len(texts.offsets))
    pad_positions = np.concatenate(
        [np.repeat(texts.offsets[:-1], order), texts.offsets[1:]]
    )
    padded = np.insert(texts.values, pad_positions, _BOUNDARY)
    keys = (eight_byte_windows(padded, ">u8") >> 8 * (7 - order)).view(np.int64)
    keys |= 1 << 8 * (order + 1)
    padded_ends = (texts.offsets + row_indices * (order + 1))[1:]
    incomplete_windows = padded_ends[:, None] - np.arange(1, order + 1)
    return Ragged(
        np.delete(keys, incomplete_windows.ravel()), texts.offsets + row_indices
    )
