"""Vectorized 64-bit hashing of byte spans, windows and sequences, deterministic across machines."""

import numpy as np

from tallybrook.llm.core.ragged import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def eight_byte_windows(content: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte integer starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), dtype, padded, strides=(1,))


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span. Spans must be non-empty."""
    windows = eight_byte_windows(content)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], extra_blocks) + 8 * concat_ranges(
        1, extra_blocks
    )
    block_sizes = np.minimum(np.repeat(ends[long_spans], extra_blocks) - offsets, 8)
    hashes[long_spans] += hash_rows(
        Ragged(
            windows[offsets] & _LOW_BYTE_MASKS[block_sizes],
            lengths_to_offsets(extra_blocks),
        )
    )
    return mix64(hashes)


def hash_rows(rows: Ragged, seed: int = 0) -> np.ndarray:
    """Compute an order-sensitive hash of each row's values. Empty rows hash to 0."""
    positions = concat_ranges(seed << 32, rows.lengths).view(np.uint64)
    return Ragged(
        mix64(mix64(rows.values) + positions * _GOLDEN_GAMMA), rows.offsets
    ).sums()


def hash_windows(rows: Ragged, width: int, seed: int = 0) -> Ragged:
    """Hash every sliding window of ``width`` values in each row, ordered by start position."""
    hashes = rows.values + np.uint64(seed)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _MIX_MULTIPLIER_1 + hashes[step:])
        current_width += step
    counts = np.maximum(rows.lengths - width + 1, 0)
    return Ragged(
        hashes[concat_ranges(rows.offsets[:-1], counts)], lengths_to_offsets(counts)
    )


def salt_hashes_by_row(hashes: Ragged) -> np.ndarray:
    """Salt hashes with their row index so that equal hashes match only within the same row."""
    return hashes.values + np.repeat(
        mix64(np.arange(len(hashes), dtype=np.uint64)), hashes.lengths
    )
