"""Encode documents as token ids that exactly match the ``tokenizers`` library, plus an end id."""

import json
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from tallybrook.llm.core.documents import doc_id, sanitize_text
from tallybrook.llm.core.ragged import Ragged
from tallybrook.llm.core.tasks import Columns, map_chunks
from tallybrook.llm.core.words import WHITE_SPACE, Words
from tallybrook.llm.tokens.latin import LatinWordEncoder
from tallybrook.llm.tokens.vocabulary import ID_TYPE, FragmentCache, Vocabulary

_PROBE_WORDS = ("It's", "a", "12", "3.", "!?", "'s", "\u0301é", "漢字", "end")


class DocumentEncoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer splits on whitespace and discards it, a word's encoding is independent of its
    position. Each distinct word is then encoded once and cached, which is many times faster. Other
    tokenizers encode the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = (
            FragmentCache(self._encode_words) if self._drops_white_space() else None
        )
        config = json.loads(definition)
        self._latin = (
            LatinWordEncoder(config) if LatinWordEncoder.supports(config) else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        if self._words:
            words = Words(Ragged.from_arrow(texts))
            ids = self._words.encode(words.spellings(), words.offsets)
        else:
            ids = Ragged.from_bytes(
                [self._ids(text) for text in texts.to_pylist()], ID_TYPE
            )
        with_end_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return Ragged(with_end_ids, ids.offsets + np.arange(len(ids.offsets)))

    def _ids(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _encode_words(self, word_bytes: list[bytes]) -> Ragged:
        words = list(map(bytes.decode, word_bytes))
        if not self._latin:
            return self._ask_library(words)
        is_latin = np.fromiter(map(self._latin.takes, words), bool, len(words))
        fallback_ids = self._ask_library(list(compress(words, ~is_latin)))
        all_ids = fallback_ids.followed_by(
            self._latin.encode(list(compress(words, is_latin)))
        )
        return all_ids.take(np.argsort(np.argsort(is_latin, kind="stable")))

    def _ask_library(self, words: list[str]) -> Ragged:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return Ragged(np.array(encoding.ids, ID_TYPE), offsets)

    def _drops_white_space(self) -> bool:
        expected = b"".join(map(self._ids, _PROBE_WORDS))
        separators = (*WHITE_SPACE, WHITE_SPACE)
        return all(
            self._ids(sep + sep.join(_PROBE_WORDS) + sep) == expected
            for sep in separators
        )


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``ids`` as little-endian uint32 bytes.

    ``end_id`` is appended to every document. Null or empty text produces only the end id.
    """

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "ids": vocabulary.build(DocumentEncoder)
            .encode(chunk["text"], end_id)
            .to_binary()
        }

    return map_chunks(
        documents.select(doc_id(), sanitize_text()), encode_chunk, "ids binary"
    )


def token_count(ids: Column | str = "ids") -> Column:
    return (octet_length(ids) / ID_TYPE.itemsize).cast("bigint")
