"""Round-trip tests for frame-of-reference block encoding and token files."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm import queries
from tallybrook.llm.core.ragged import Ragged
from tallybrook.llm.tokens.encoding import encode_documents
from tallybrook.llm.tokens.files import read_token_files, write_token_files
from tallybrook.llm.tokens.frames import decode_blocks, encode_blocks
from tallybrook.llm.tokens.shards import ShardReader, ShardWriter
from tallybrook.llm.tokens.vocabulary import Vocabulary
from tallybrook.session import get_parallelism
from tests.llm.corpus import create_documents_df, make_documents
from tests.support import assert_rows_equal

VALUES = (
    st.integers(0, 3) | st.integers(0, 50_000) | st.sampled_from([0, 2**31, 2**32 - 1])
)


def serialize_shard(doc_ids, documents):
    writer = ShardWriter(90)
    sink = pa.BufferOutputStream()
    for doc_id, ids in zip(doc_ids, documents, strict=True):
        writer.add(
            pa.array([doc_id], pa.int64()), Ragged.from_bytes([ids.tobytes()], "<u4")
        )
    writer.write(sink)
    return sink.getvalue()


def test_all_rows_round_trip_in_doc_id_order(spark, corpus, word_tokenizer):
    corpus_dir, rows = corpus
    expected = []
    for row in rows:
        ids = [
            *word_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        expected.append((row["doc_id"], len(ids), zlib.crc32(np.array(ids, "<u4"))))
    actual = sorted(
        queries.token_files(spark, corpus_dir).collect(), key=lambda row: row.start
    )

    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    assert actual == sorted(actual, key=lambda row: (row.doc_id is None, row.doc_id))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(VALUES, max_size=60),
    st.integers(1, 9),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_block_encoding_round_trips_arbitrary_values(values, repeats, percentile):
    values = np.array(values, "<u4").repeat(repeats)
    assert (
        decode_blocks(encode_blocks(values, percentile))[: len(values)] == values
    ).all()


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 70_000 + np.arange(128, dtype="<u4") % 4
    values[[5, 100]] += 1024
    header = (70_000).to_bytes(4, "little") + bytes([2, 2, 2])
    bit_planes = b"\xaa" * 16 + b"\xcc" * 16
    assert (
        bytes(encode_blocks(values)[0])
        == header + bit_planes + bytes([5, 100]) + b"\0\1\0\1"
    )


def test_shard_indexes_support_random_access():
    rng = np.random.default_rng(0)
    documents = [rng.integers(0, 50_000, size, "<u4") for size in (1, 127, 0, 700, 129)]
    reader = ShardReader(
        pa.BufferReader(serialize_shard([-3, 0, 0, 2**62, None], documents))
    )

    assert reader.doc_ids.to_pylist() == [-3, 0, 0, 2**62, None]
    for index, ids in enumerate(documents):
        assert reader.documents(index, index + 1)[0].tolist() == ids.tolist()
    assert (
        reader.tokens(250, 520).tolist() == np.concatenate(documents)[250:520].tolist()
    )


def test_rejects_truncated_or_wrong_format_files():
    content = serialize_shard([1], [np.arange(500, dtype="<u4")])
    with pytest.raises(ValueError, match="size"):
        ShardReader(pa.BufferReader(content[:-1]))
    with pytest.raises(ValueError, match="not a token file"):
        ShardReader(pa.BufferReader(content[1:]))


def test_writer_rolls_over_files_and_reader_ignores_files_not_in_manifest(
    spark, tmp_path
):
    output_dir = str(tmp_path / "token files")
    vocabulary = Vocabulary(spark, queries.WORD_VOCABULARY)
    write_token_files(
        create_documents_df(spark, make_documents(["an earlier run"])),
        vocabulary,
        output_dir,
        1,
    )
    documents_df = create_documents_df(
        spark,
        make_documents([f"text {n}" for n in range(3000 * get_parallelism(spark))]),
    )
    manifest_df = write_token_files(
        documents_df, vocabulary, output_dir, 1, tokens_per_file=100
    )

    assert (
        get_parallelism(spark)
        < manifest_df.count()
        == len(list(Path(output_dir).glob("shards/*"))) - 1
    )
    expected = encode_documents(documents_df, vocabulary, 1).toArrow().sort_by("doc_id")
    actual = read_token_files(spark, output_dir).toArrow().sort_by("start")
    assert actual.drop_columns("start").to_pylist() == expected.to_pylist()
    lengths = [len(ids) // 4 for ids in actual["ids"].to_pylist()]
    assert np.diff(actual["start"]).tolist() == lengths[:-1]
