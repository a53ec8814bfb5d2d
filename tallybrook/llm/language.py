"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1. An n-gram is encoded by rotating each letter
vector by its position and multiplying them (binding). A text's profile is the sum of its n-gram
vectors (bundling), and a language's prototype is the sum of its training profiles. The predicted
language is the one whose prototype has the highest cosine similarity to the text's profile (Joshi,
Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).

An n-gram that occurs c times in a text has weight ceil(sqrt(c)), so that one repeated word does not
dominate the profile. All sums are integers and do not depend on how the rows are partitioned.
"""

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tallybrook.llm.core.documents import sanitize_text
from tallybrook.llm.core.ragged import Ragged, concat_ranges
from tallybrook.llm.core.tasks import Columns, map_chunks, map_partitions

UNDETERMINED = "und"

_SEPARATOR = ord(" ")
_NGRAM_BATCH_SIZE = 512
# A prime above the largest code point, so n-grams of up to three letters encode without collisions.
_RADIX = np.uint64(1_114_117)


@dataclass(frozen=True)
class ProfileSpace:
    """Random letter vectors, derived from the seed so they do not need to be stored."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.gram_length < 1
            or self.dimensions % 8
            or self.dimensions < 8 * self.gram_length
        ):
            raise ValueError(
                "dimensions must be a multiple of 8, and 8 or more per n-gram letter"
            )

    def letter_bits(self, letters: np.ndarray) -> np.ndarray:
        """Return each letter's vector, packed eight dimensions per byte; a set bit represents -1."""
        num_bytes = self.dimensions // 8
        digests = (
            hashlib.shake_128(b"%d:%d" % (self.seed, letter)).digest(num_bytes)
            for letter in letters
        )
        return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, num_bytes)

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bit-packed vector for each row of letters, using XOR to multiply signs."""
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        letter_vectors = self.letter_bits(alphabet)
        ngram_vectors = np.zeros((len(ngrams), letter_vectors.shape[1]), np.uint8)
        for position, ids in enumerate(letter_ids.reshape(ngrams.shape).T):
            ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[ids]
        return ngram_vectors

    def bundle(self, texts: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Sum the text profiles by group. Group IDs start at 0."""
        ngrams, ngram_ids, text_ids, counts = self._count_grams(texts)
        weights = np.ceil(np.sqrt(counts))
        group_ids = groups[text_ids]
        vectors = self.bind(ngrams)
        negative_counts = np.zeros((groups.max() + 1, self.dimensions))
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            bits = np.unpackbits(vectors[start : start + _NGRAM_BATCH_SIZE], axis=1)
            batch = slice(*np.searchsorted(ngram_ids, [start, start + len(bits)]))
            row_ids, batch_groups = pd.factorize(group_ids[batch])
            flat_indices = row_ids * len(bits) + ngram_ids[batch] - start
            weight_matrix = np.bincount(
                flat_indices, weights[batch], len(batch_groups) * len(bits)
            )
            weight_matrix = weight_matrix.reshape(len(batch_groups), len(bits)).astype(
                np.float32
            )
            negative_counts[batch_groups] += weight_matrix @ bits.astype(np.float32)
        return (
            np.bincount(group_ids, weights, len(negative_counts))[:, None]
            - 2 * negative_counts
        )

    def _count_grams(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return distinct n-grams as rows of letters, and (n-gram, text, count) sorted by n-gram."""
        letters = _normalize_letters(texts)
        codes = np.zeros(len(letters.values), np.uint64)
        letter_columns = []
        for position in range(self.gram_length):
            shifted = np.roll(letters.values, -position)
            pad_lengths = np.minimum(letters.lengths, position)
            shifted[concat_ranges(letters.offsets[1:] - pad_lengths, pad_lengths)] = (
                _SEPARATOR
            )
            codes *= _RADIX
            codes += shifted
            letter_columns.append(shifted)
        code_ids, unique_codes = pd.factorize(codes, size_hint=1 << 14)
        ngram_starts = np.empty(len(unique_codes), np.int64)
        ngram_starts[code_ids] = np.arange(len(code_ids))
        pair_keys, counts = np.unique(
            code_ids * len(letters) + letters.owners, return_counts=True
        )
        ngram_ids, text_ids = np.divmod(pair_keys, len(letters))
        counts[letters.lengths[text_ids] == 1] = 0
        return (
            np.stack([column[ngram_starts] for column in letter_columns], axis=1),
            ngram_ids,
            text_ids,
            counts,
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """A trained model with one row of ``prototypes`` for each of the sorted ``languages``."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(
        self, documents: DataFrame, carry: tuple[str, ...] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``carry`` columns, ``lang_pred`` and cosine ``score`` (0 to 1).

        Predictions depend only on the text, so duplicate rows get the same result. Ties are broken
        by ascending language name. The result is ``und`` with score 0 if the text is null or has
        no letters, or if the model has no languages.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        return map_chunks(
            documents.select(*carry, sanitize_text()),
            lambda chunk: broadcast_model.value.closest(chunk["text"]),
            "lang_pred string, score double",
        )

    def closest(self, texts: pa.Array) -> Columns:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = self.space.bundle(texts, np.arange(len(texts)))
            has_letters = profiles.any(axis=1)
            similarities = (
                _l2_normalize(profiles[has_letters]) @ _l2_normalize(self.prototypes).T
            ).round(9)
            predictions[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1)
        return {"lang_pred": predictions, "score": scores}


def train_language_profiles(
    documents: DataFrame,
    space: ProfileSpace = ProfileSpace(),
    max_languages: int = 2048,
) -> LanguageProfiles:
    """Train prototypes on all rows with a non-null ``lang`` and at least one letter in ``text``.

    Each task emits one pre-aggregated vector per language, regardless of skew. The prototypes are
    broadcast for prediction, so more than ``max_languages`` distinct labels raises ``ValueError``.
    """

    def sum_profiles_by_language(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
        for chunk in chunks:
            labels = chunk["lang"].dictionary_encode()
            sums = space.bundle(chunk["text"], labels.indices.to_numpy())
            for language, profile in zip(
                labels.dictionary.to_pylist(), sums, strict=True
            ):
                totals[language] += profile.astype(np.int64)
        for language, total in totals.items():
            if total.any():
                yield {"lang": [language], "profile": [total]}

    labelled_df = documents.select(col("lang").cast("string"), sanitize_text()).dropna(
        subset="lang"
    )
    prototype_table = (
        map_partitions(
            labelled_df, sum_profiles_by_language, "lang string, profile array<bigint>"
        )
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * space.dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(prototype_table) > max_languages * space.dimensions:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = tuple(prototype_table["lang"].unique().to_pylist())
    prototypes = (
        prototype_table["value"].to_numpy().astype(float).reshape(-1, space.dimensions)
    )
    return LanguageProfiles(space, languages, prototypes)


def _normalize_letters(texts: pa.Array) -> Ragged:
    """Return each text's lowercase letter runs, joined and surrounded by single separators."""
    encoded = [f" {text} ".encode("utf-32-le") for text in texts.to_pylist()]
    code_points = Ragged.from_bytes(encoded, "<u4")
    normalized = _letter_table().take(code_points.values)
    keep_mask = normalized != _SEPARATOR
    keep_mask[1:] |= normalized[:-1] != _SEPARATOR
    keep_mask[code_points.offsets[:-1]] = True
    return Ragged(normalized, code_points.offsets).filter(keep_mask)


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and the rest to the separator."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_letter = np.strings.isalpha(characters)
    table = np.where(is_letter, code_points, np.uint32(_SEPARATOR))
    uppercase = np.flatnonzero(is_letter & np.strings.isupper(characters))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
