"""Byte-level BPE using forced-boundary splitting.

Text is split at boundaries that no token can span (:mod:`tallybrook.llm.tokens.boundaries`). The
fragments are encoded independently and their ids concatenated. Fragments are short and repeat
often, so each distinct one is encoded once and cached. The ids match the ``tokenizers`` library.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybrook.llm.core.documents import sanitize_text
from tallybrook.llm.core.ragged import Ragged, lengths_to_offsets
from tallybrook.llm.core.tasks import Columns, map_chunks
from tallybrook.llm.tokens.boundaries import ForcedBoundaries, pre_token_boundaries
from tallybrook.llm.tokens.merges import Merges, byte_alphabet
from tallybrook.llm.tokens.vocabulary import FragmentCache, Vocabulary

_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Encode each row's full text, returning the ``carry`` columns and token ``ids``.

    Duplicate rows are preserved. Null or empty text produces no ids. Special tokens that appear
    literally in the text are mapped to their ids; none are added automatically.
    """
    _require_byte_level(json.loads(vocabulary.definition))

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"ids": vocabulary.build(Encoder).encode(chunk["text"]).to_lists()}

    return map_chunks(
        documents.select(*carry, sanitize_text()), encode_chunk, "ids array<int>"
    )


def decode_ids(
    encoded: DataFrame, vocabulary: Vocabulary, carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``carry`` columns and ``text``.

    Special tokens are included. Null and unknown ids are skipped, a null list decodes to an empty
    string, and invalid UTF-8 is replaced with U+FFFD.
    """
    _require_byte_level(json.loads(vocabulary.definition))

    def decode_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"text": vocabulary.build(Decoder).decode(chunk["ids"])}

    return map_chunks(
        encoded.select(*carry, "ids"), decode_chunk, "text string", source="ids"
    )


class Encoder:
    """Encodes texts as token ids using the byte-level BPE described by ``definition``."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        alphabet = byte_alphabet()
        tokens = config["model"]["vocab"]
        self._merges = Merges(config["model"])
        self._forced = ForcedBoundaries(
            [_token_bytes(token, alphabet) for token in tokens]
        )
        self._special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        self._fragments = FragmentCache(self._encode_fragments)

    def encode(self, column: pa.Array) -> Ragged:
        texts = Ragged.from_arrow(column)
        fragments = self.split(texts)
        return self._fragments.encode(
            fragments, np.searchsorted(fragments.offsets, texts.offsets)
        )

    def split(self, texts: Ragged) -> Ragged:
        """Split texts into fragments, keeping each special token as a single fragment."""
        special_spans = self._special_spans(texts)
        edges = np.zeros(len(texts.values) + 1, bool)
        edges[texts.offsets] = True
        edges[np.array(special_spans, np.int64)] = True
        boundaries = self._forced.find(texts.values) | pre_token_boundaries(
            texts.values, edges
        )
        for start, end in special_spans:
            boundaries[start + 1 : end] = False
        return Ragged(texts.values, np.flatnonzero(boundaries))

    def _special_spans(self, texts: Ragged) -> list[tuple[int, int]]:
        if not self._special:
            return []
        return [
            match.span()
            for start, end in pairwise(texts.offsets.tolist())
            for match in self._special_pattern.finditer(texts.values.data, start, end)
        ]

    def _encode_fragments(self, fragments: list[bytes]) -> Ragged:
        """Apply BPE merges, treating each special token as one symbol so it is never merged."""
        fragment_bytes = Ragged.from_bytes(
            [b" " if fragment in self._special else fragment for fragment in fragments]
        )
        symbols = self._merges.symbols(fragment_bytes)
        for special_token in self._special.keys() & fragments:
            symbols[fragments.index(special_token)][0] = self._special[special_token]
        return self._merges.apply(symbols)


class Decoder:
    """Decodes token ids back into texts."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        alphabet = byte_alphabet()
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        self._tokens = Ragged.from_bytes(
            [
                _token_bytes(tokens.get(token_id, ""), alphabet)
                for token_id in range(max(tokens) + 1)
            ]
        )

    def decode(self, column: pa.ListArray) -> list[str]:
        lengths = column.value_lengths().fill_null(0).to_numpy()
        ids = Ragged(
            column.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )
        valid_ids = ids.filter((ids.values >= 0) & (ids.values < len(self._tokens)))
        tokens = self._tokens.take(valid_ids.values)
        content = tokens.values.tobytes()
        offsets = tokens.offsets[valid_ids.offsets].tolist()
        return [
            content[start:end].decode(errors="replace")
            for start, end in pairwise(offsets)
        ]


def _token_bytes(token: str, alphabet: dict[str, int]) -> bytes:
    try:
        return bytes(map(alphabet.__getitem__, token))
    except KeyError:
        return token.encode()


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        not Merges.supports(model)
        or model.get("end_of_word_suffix")
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in _TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "only a plain byte-level BPE vocabulary can be split at forced boundaries"
        )
