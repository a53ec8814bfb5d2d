"""Tests for document encoding, splitting and sequence packing by minimum bin slack."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm import queries
from tallybrook.llm.tokens import packing
from tallybrook.llm.tokens.encoding import DocumentEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, create_df

many_examples = settings(max_examples=300, deadline=None, database=None)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_sizes(pieces, capacity):
    """Assert that sequences are contiguous and within capacity, and return their token counts."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert (
        sorted(sizes) == list(range(len(sizes)))
        and max(sizes.values(), default=0) <= capacity
    )
    return list(sizes.values())


@pytest.fixture(scope="module", params=["word_tokenizer", "byte_tokenizer"])
def tokenizer_and_encoder(request):
    tokenizer = request.getfixturevalue(request.param)
    return tokenizer, DocumentEncoder(tokenizer.to_str())


@many_examples
@given(
    texts=st.lists(
        st.text()
        | st.text("aΣ's1 \n\u0301\u00a0!")
        | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_encoder_matches_tokenizer_and_appends_eos_id(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert (
        encoder.encode(pa.array(texts, pa.string()), 7).to_lists().to_pylist()
        == expected
    )


def test_encoder_matches_tokenizer_on_all_latin_character_pairs(tokenizer_and_encoder):
    tokenizer, encoder = tokenizer_and_encoder
    characters = [*map(chr, range(0x104)), "İ", "'s", "<|endoftext|>", "<|ENDOFTEXT|>"]
    text = " ".join(map("".join, product(characters, repeat=2)))
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text]), 7).values.tolist() == [*expected, 7]


def test_packs_all_pieces_with_near_optimal_sequence_count(
    spark, corpus, word_tokenizer
):
    corpus_dir, rows = corpus
    expected = []
    for row in rows:
        ids = [
            *word_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    index,
                    start,
                    len(piece),
                    zlib.crc32(pack_token_ids(piece)),
                )
            )
    pieces = queries.sequence_packing(spark, corpus_dir).collect()

    assert_rows_equal([piece[:5] for piece in pieces], expected)
    sizes = sequence_sizes(pieces, 4096)
    assert len(sizes) <= math.ceil(sum(sizes) / 4096) + 1


@many_examples
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_best_fit_minimizes_slack(lengths):
    longest, *remaining = sorted(lengths, reverse=True)
    subset_sums = {longest}
    for length in remaining:
        subset_sums |= {total + length for total in subset_sums if total + length <= 60}
    best_fit = packing.find_best_fit(sorted(set(lengths)), Counter(lengths), 60)
    assert best_fit <= Counter(lengths) and sum(best_fit.elements()) == max(subset_sums)


def test_plan_for_billions_of_pieces_is_compact_with_high_utilization():
    rng = random.Random(0)
    histogram = {
        length: rng.randint(1, 10**10 // (50 + length)) for length in range(20, 4097)
    }
    slots = list(packing.plan_slots(histogram, 4096))

    packed_counts = Counter()
    for slot in slots:
        assert slot.first_rank == packed_counts[slot.length]
        packed_counts[slot.length] = slot.end_rank
    n_sequences = max(
        s.first_sequence + (s.end_rank - s.first_rank) // s.copies for s in slots
    )
    assert packed_counts == histogram and len(slots) < 30_000
    assert sum(map(math.prod, histogram.items())) > 0.995 * 4096 * n_sequences


def test_packing_preserves_token_ids_and_is_independent_of_partitioning(spark):
    # First-fit decreasing would pair the length-4 pieces and need more sequences.
    lengths = [4, 3, 3] * 100 + [10, 20, 0]
    rows = [
        (n, pack_token_ids(range(n, n + length))) for n, length in enumerate(lengths)
    ]
    pieces_df = packing.split_into_pieces(
        create_df(spark, rows, "doc_id bigint, ids binary"), 10
    )
    packed_df = packing.pack_pieces(pieces_df, 10)

    assert sequence_sizes(packed_df.collect(), 10) == [10] * 103
    assert_rows_equal(packing.pack_pieces(packed_df.repartition(5), 10), packed_df)
    ids_by_doc = defaultdict(list)
    for _, ids, doc_ids, offsets in packing.assemble_sequences(packed_df).collect():
        for doc_id, start, end in zip(
            doc_ids, offsets, [*offsets[1:], 10], strict=True
        ):
            ids_by_doc[doc_id] += struct.unpack("<10I", ids)[start:end]
    assert [
        (n, pack_token_ids(sorted(ids_by_doc[n]))) for n in range(len(lengths))
    ] == rows


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        packing.pack_pieces(create_df(spark, [(3,), (length,)], "length bigint"), 10)
