"""Tests for forced-boundary BPE, using the tokenizers library as the reference."""

import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm import queries
from tallybrook.llm.core.ragged import Ragged
from tallybrook.llm.tokens import bpe
from tallybrook.llm.tokens.boundaries import ForcedBoundaries
from tallybrook.llm.tokens.vocabulary import FragmentCache, Vocabulary
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u3000\x1c\x85'stdm1½é!",
    "  ",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
    "aaa",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=14).map(
        "".join
    ),
    min_size=1,
    max_size=8,
)
many_examples = settings(max_examples=500, deadline=None, database=None)


@pytest.fixture(scope="module")
def encoder(byte_tokenizer):
    return bpe.Encoder(byte_tokenizer.to_str())


@pytest.fixture(scope="module")
def decoder(byte_tokenizer):
    return bpe.Decoder(byte_tokenizer.to_str())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_encodings_match(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_round_trip_matches_reference_ids_and_original_text(
    spark, corpus, byte_tokenizer
):
    folder, rows = corpus
    expected = []
    for row in rows:
        text = row["text"] or ""
        ids = byte_tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert_rows_equal(queries.bpe_round_trip(spark, folder), expected)


@many_examples
@given(texts=TEXTS)
def test_encode_matches_reference_for_arbitrary_text(encoder, byte_tokenizer, texts):
    assert_encodings_match(encoder, byte_tokenizer, texts)


def test_encode_handles_mixed_whitespace_contractions_and_special_tokens(
    encoder, byte_tokenizer
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 8))) for _ in range(20_000)
    ]
    assert_encodings_match(encoder, byte_tokenizer, texts)


def test_encode_matches_reference_for_long_text_without_boundaries(
    encoder, byte_tokenizer
):
    long_word = "".join(random.Random(0).choices("etaoinsr", k=100_000))
    assert_encodings_match(
        encoder, byte_tokenizer, [long_word, "short", "a" * 1001, " " * 999]
    )


@many_examples
@given(
    lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)), min_size=1
    )
)
def test_decode_matches_reference_for_arbitrary_ids(decoder, byte_tokenizer, lists):
    expected = [byte_tokenizer.decode(ids, skip_special_tokens=False) for ids in lists]
    assert decoder.decode(pa.array(lists, pa.list_(pa.int32()))) == expected


def test_decode_skips_null_and_negative_ids(decoder):
    id_lists = pa.array([None, [None, -1, 64], []], pa.list_(pa.int32()))
    assert decoder.decode(id_lists) == ["", "a", ""]


def test_forces_boundary_between_bytes_not_adjacent_in_any_token():
    boundary_mask = ForcedBoundaries([b"ab", b"c", b"cab"]).find(
        Ragged.from_bytes([b"abcab"]).values
    )
    assert boundary_mask.nonzero()[0].tolist() == [0, 2, 5]


def test_splits_word_at_forced_boundaries(encoder, byte_tokenizer):
    bigrams = {
        "".join(pair)
        for token in byte_tokenizer.get_vocab()
        for pair in pairwise(token)
    }
    word = "someQuiteZanyXylophoneJokes"
    expected = (
        "".join(a + "|" * (a + b not in bigrams) for a, b in pairwise(word)) + word[-1]
    )
    fragments = (
        encoder.split(Ragged.from_bytes([word.encode()])).to_binary().to_pylist()
    )
    assert len(fragments) > 1 and b"|".join(fragments).decode() == expected


def test_cache_eviction_does_not_change_results():
    cache_misses = []

    def fake_encode(fragments):
        cache_misses.extend(fragments)
        return Ragged.from_bytes([fragment * 4 for fragment in fragments], "<u4")

    cache = FragmentCache(fake_encode, capacity=4)
    fragments = Ragged.from_bytes([b"%d" % n for n in range(9)] * 2)
    first, second = (cache.encode(fragments, [0, 18]).values.tolist() for _ in range(2))
    assert first == second and len(cache_misses) == 9 + 6


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(spark.range(1), Vocabulary(spark, queries.WORD_VOCABULARY))
