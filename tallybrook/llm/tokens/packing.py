"""Bin packing of documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on a length histogram, which has
at most ``capacity`` entries regardless of corpus size. Each sequence starts with the longest
remaining piece, and a subset-sum over the available lengths finds the best-fitting combination
(Gupta and Ho 1999; Fleszar and Hindi 2002). That combination is repeated as often as possible.
Spark then ranks the pieces of each length and maps each rank to a sequence and offset.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallybrook.llm.core.steps import store
from tallybrook.llm.tokens.encoding import token_count
from tallybrook.llm.tokens.vocabulary import ID_TYPE

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
# Pieces of the same length are salted into this many buckets, each ranked independently.
_SALT_BUCKETS = 1024


class Slot(NamedTuple):
    """Placement of the pieces of one length with ranks in ``[first_rank, end_rank)``.

    Starting at ``first_sequence``, each sequence gets ``copies`` pieces at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


def split_into_pieces(encoded_df: DataFrame, capacity: int) -> DataFrame:
    """Split each row's ``ids`` into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the piece's ``ids``.
    Duplicate rows and rows with a null ``doc_id`` are split as usual; empty rows yield no pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    last_index = ((token_count() - 1) / capacity).cast("int")
    piece_indices = when(token_count() > 0, sequence(lit(0), last_index))
    start = col("piece").cast("bigint") * capacity
    bytes_per_id = ID_TYPE.itemsize
    ids = substring(
        "ids", (start * bytes_per_id + 1).cast("int"), capacity * bytes_per_id
    )
    return encoded_df.select(
        "doc_id", "ids", explode(piece_indices).alias("piece")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        least(token_count() - start, lit(capacity)).alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequence IDs start at 0 and pieces are placed contiguously. Every row, including duplicates,
    gets a unique position. Length ties are broken by row hash, so the result is independent of
    partitioning. Existing ``sequence_id`` and ``offset`` columns are replaced; others are kept.
    """
    pieces_df = store(
        pieces_df.drop(*_PLACEMENT_COLUMNS).select(struct("*").alias("piece"), "length")
    )
    salted_df = pieces_df.withColumn("draw", xxhash64("piece")).withColumn(
        "salt", pmod("draw", lit(_SALT_BUCKETS))
    )
    window = Window.partitionBy("length").orderBy("salt")
    buckets_df = salted_df.groupBy("length", "salt").count()
    buckets_df = store(
        buckets_df.withColumn("before", F.sum("count").over(window) - col("count"))
    )

    histogram = dict(
        buckets_df.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    slots = _slots_to_arrow(list(plan_slots(histogram, capacity)))

    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "salt").orderBy("draw")
    )
    rank = col("before") + rank_in_bucket - 1
    ranked_df = salted_df.join(buckets_df, ["length", "salt"]).withColumn("rank", rank)
    rank_in_slot = col("rank") - col("first_rank")
    return (
        ranked_df.join(
            broadcast(pieces_df.sparkSession.createDataFrame(slots)), "length"
        )
        .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .withColumn("step", rank_in_slot)
        .select(
            "piece.*",
            expr("first_sequence + step DIV copies").alias("sequence_id"),
            expr("first_offset + step % copies * length").alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[Slot]:
    """Yield slots covering ``histogram[length]`` pieces of each length.

    After each combination, some length has too few pieces to repeat it and at most half its
    previous count. The plan size is therefore bounded by ``capacity``, not by the piece count.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    remaining = dict(histogram)
    lengths = sorted(remaining)
    sequence_id = 0
    while lengths:
        combination = find_best_fit(lengths, remaining, capacity)
        repeats = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        offset = 0
        for length, copies in combination.items():
            rank = histogram[length] - remaining[length]
            yield Slot(
                length, rank, rank + repeats * copies, copies, sequence_id, offset
            )
            offset += length * copies
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        sequence_id += repeats


def find_best_fit(
    lengths: list[int], remaining: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the minimum-slack combination of lengths that includes the longest available piece.

    Bit s of ``reachable`` is set if a subset of the pieces considered so far sums to s. Pieces are
    tried longest first until there is an exact fit, which saves short ones for later sequences.
    """
    longest = lengths[-1]
    slack = capacity - longest
    slack_mask = (2 << slack) - 1
    reachable, history = 1, []
    for idx in reversed(range(bisect_right(lengths, slack))):
        length = lengths[idx]
        for _ in range(min(remaining[length] - (length == longest), slack // length)):
            next_reachable = (reachable | reachable << length) & slack_mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> slack:
            break

    combination = Counter([longest])
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            combination[length] += 1
            total -= length
    return combination


def _slots_to_arrow(slots: list[Slot]) -> pa.Table:
    schema = pa.schema([(name, pa.int64()) for name in Slot._fields])
    return pa.Table.from_pylist([slot._asdict() for slot in slots], schema)
