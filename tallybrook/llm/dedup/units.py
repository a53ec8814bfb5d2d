"""Extract text units for cross-document deduplication and remove duplicate spans.

A unit is a run of normalised words: ASCII letters are lowercased and all whitespace is equivalent.
Each unit has two hashes: ``anchor`` is the grouping key, and units in a group are duplicates if
their ``digest`` also matches. ``start`` and ``length`` are measured in words.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from tallybrook.llm.core.hashing import hash_rows, hash_windows, salt_hashes_by_row
from tallybrook.llm.core.ragged import (
    Ragged,
    span_mask,
    lengths_to_offsets,
    concat_ranges,
    build_struct_lists,
)
from tallybrook.llm.core.tasks import Columns
from tallybrook.llm.core.words import Lines, Words, lower_ascii

UNITS_SCHEMA = "array<struct<anchor: bigint, digest: bigint, start: int, length: int>>"
RUNS_SCHEMA = "array<struct<start: int, length: int>>"


def lines_and_segments(texts: pa.Array, line_words: int, passage_words: int) -> Columns:
    """Return each text's ``units`` and its ``repeats``, the word runs duplicated within that text.

    Units are segments and lines of at least ``line_words`` words. Each sliding window of
    ``passage_words`` words has a content-defined anchor: the minimum hash of its shorter n-grams.
    A segment is a sequence of consecutive windows with the same anchor, so a passage splits into
    the same segments regardless of its position, except at its two ends.
    """
    words = Words(lower_ascii(Ragged.from_arrow(texts)))
    lines = Lines(words)
    is_long_line = lines.words.lengths >= line_words
    line_anchors = Ragged(hash_rows(lines.words), lines.offsets).filter(is_long_line)
    line_starts = lines.words.offsets[:-1][is_long_line]
    line_lengths = lines.words.lengths[is_long_line]

    windows = hash_windows(words.hashes, passage_words)
    window_starts = concat_ranges(words.offsets[:-1], windows.lengths)
    anchors = _compute_anchors(words.hashes, passage_words)
    bounds = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, windows.offsets
    )
    segments = Ragged(windows.values, bounds)

    num_words = len(words.starts)
    is_repeated = _repeated_word_mask(
        line_anchors, line_starts, line_starts + line_lengths, num_words
    )
    is_repeated |= _repeated_word_mask(
        windows, window_starts, window_starts + passage_words, num_words
    )
    units = _group_runs_by_text(
        words,
        np.concatenate([line_starts, window_starts[bounds[:-1]]]),
        np.concatenate([line_lengths, segments.lengths + passage_words - 1]),
        anchor=np.concatenate([line_anchors.values, anchors[bounds[:-1]]]),
        digest=np.concatenate(
            [hash_rows(lines.words, seed=1)[is_long_line], hash_rows(segments)]
        ),
    )
    return {
        "units": units,
        "repeats": _group_runs_by_text(words, *_find_runs(is_repeated, words.offsets)),
    }


def extract_windows(texts: pa.Array, runs: pa.ListArray, passage_words: int) -> Columns:
    """Return every window of ``passage_words`` words in each text's ``runs`` as ``units``."""
    words = Words(lower_ascii(Ragged.from_arrow(texts)))
    starts, lengths = (
        field.to_numpy().astype(np.int64) for field in runs.flatten().flatten()
    )
    starts += np.repeat(words.offsets[:-1], runs.value_lengths().to_numpy())
    word_hashes = Ragged(
        words.hashes.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    anchors, digests = (
        hash_windows(word_hashes, passage_words, seed) for seed in range(2)
    )
    starts = concat_ranges(starts, anchors.lengths)
    lengths = np.full(len(starts), passage_words)
    return {
        "units": _group_runs_by_text(
            words, starts, lengths, anchor=anchors.values, digest=digests.values
        )
    }


def remove_word_runs(
    text: str, starts: np.ndarray, lengths: np.ndarray
) -> dict[str, object]:
    """Remove word runs and return the remaining ``text`` and the ``removed`` code point spans.

    Of the whitespace before and after a run, the side with more line breaks is kept so that lines
    and paragraphs are not merged. Neither is kept for a run at the start or end of the text.
    """
    words = Words(Ragged.from_bytes([text.encode("utf-32-le")], "<u4"))
    is_removed = span_mask(len(words.starts), starts, starts + lengths)
    removed_spans, parts, position = [], [], 0
    for first_word, length in zip(*_find_runs(is_removed, words.offsets), strict=True):
        next_word = first_word + length
        start = int(words.ends[first_word - 1]) if first_word else 0
        end = int(words.starts[next_word]) if next_word < len(is_removed) else len(text)
        if first_word and next_word < len(is_removed):
            before = text[start : words.starts[first_word]]
            after = text[words.ends[next_word - 1] : end]
            if after.count("\n") > before.count("\n"):
                end -= len(after)
            else:
                start += len(before)
        removed_spans.append({"start": start, "end": end})
        parts.append(text[position:start])
        position = end
    return {"text": "".join([*parts, text[position:]]), "removed": removed_spans}


def _compute_anchors(words: Ragged, window_size: int) -> np.ndarray:
    """Return the minimum n-gram hash of each window, where n is two fifths of ``window_size``."""
    ngram_size = max(1, window_size * 2 // 5)
    ngram_hashes = hash_windows(words, ngram_size)
    ngrams_per_window = window_size - ngram_size + 1
    min_hashes, covered = ngram_hashes.values, 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes[
        concat_ranges(
            ngram_hashes.offsets[:-1], np.maximum(words.lengths - window_size + 1, 0)
        )
    ]


def _repeated_word_mask(
    units: Ragged, starts: np.ndarray, ends: np.ndarray, num_words: int
) -> np.ndarray:
    """Flag the words in units repeated within a text, excluding each unit's first occurrence."""
    hashes = salt_hashes_by_row(units)
    duplicate_indices = np.flatnonzero(pd.Index(hashes).duplicated(keep=False))
    _, first_indices, group_ids = np.unique(
        hashes[duplicate_indices], return_index=True, return_inverse=True
    )
    first_ends = ends[duplicate_indices[first_indices[group_ids]]]
    return span_mask(
        num_words,
        np.maximum(starts[duplicate_indices], first_ends),
        ends[duplicate_indices],
    )


def _find_runs(
    mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of flagged words, split at text boundaries."""
    bounds = np.union1d(np.flatnonzero(mask[1:] != mask[:-1]) + 1, text_offsets)
    is_flagged = mask[bounds[:-1]]
    return bounds[:-1][is_flagged], np.diff(bounds)[is_flagged]


def _group_runs_by_text(
    words: Words, starts: np.ndarray, lengths: np.ndarray, **hashes: np.ndarray
) -> pa.Array:
    """Group the batch's word runs by text, making each ``start`` relative to its text."""
    order = np.argsort(starts, kind="stable")
    offsets = np.searchsorted(starts[order], words.offsets)
    return build_struct_lists(
        offsets,
        **{name: values[order].view(np.int64) for name, values in hashes.items()},
        start=starts[order] - np.repeat(words.offsets[:-1], np.diff(offsets)),
        length=lengths[order],
    )
