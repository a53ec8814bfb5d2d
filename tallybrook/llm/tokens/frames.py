"""Patched frame-of-reference (PFOR) encoding of uint32 values (Zukowski et al., 2006).

Values are encoded in independently decodable blocks of 128::

    uint32   base: the block minimum, subtracted from each value to get its delta
    uint8    width: bit width of the delta at the chosen percentile
    uint8    number of exceptions (deltas that exceed that width)
    uint8    byte width of the largest exception's high bits
    planes   one 16-byte bit plane per low ``width`` bit, holding that bit of all 128 deltas
    uint8[]  positions of the exceptions within the block
    bytes    high bits of the exceptions, little-endian

The last block is padded with its last value. To vectorize across blocks, each block occupies a row
sized for the largest sections, and a mask selects the bytes in use.
"""

import math

import numpy as np

from tallybrook.llm.core.ragged import Ragged, lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128

_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(values: np.ndarray, percentile: float = 90) -> Ragged:
    """Encode ``values`` and return one row of bytes per block."""
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    headers = np.zeros(len(blocks), _HEADER)
    sorted_blocks = np.sort(blocks, axis=1)
    base = sorted_blocks[:, 0]
    cutoff = sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    headers["base"], headers["width"] = base, _bit_length(cutoff - base)
    deltas = blocks - base[:, None]
    high_bits = deltas >> headers["width"][:, None]
    block_idx, positions = np.nonzero(high_bits)
    headers["exceptions"] = counts = np.bincount(block_idx, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    layout.headers[:] = headers.view(np.uint8).reshape(layout.headers.shape)
    for bit in range(layout.width):
        if bit % 8 == 0:
            low_byte = (deltas >> bit).astype(np.uint8)
        plane = np.packbits(low_byte & (1 << bit % 8), bitorder="little")
        layout.plane(bit)[:] = plane.reshape(-1, _BIT_PLANE_BYTES)
    exception_idx = concat_ranges(0, counts)
    layout.places[block_idx, exception_idx] = positions
    layout.high_bits[block_idx, exception_idx] = high_bits[block_idx, positions]
    return Ragged(layout.rows[layout.used], lengths_to_offsets(layout.used.sum(axis=1)))


def decode_blocks(blocks: Ragged) -> np.ndarray:
    """Decode ``blocks`` into a flat array of 128 values per block, including any padding."""
    header_bytes = blocks.values[
        blocks.offsets[:-1, None] + np.arange(_HEADER.itemsize)
    ]
    headers = header_bytes.ravel().view(_HEADER)
    layout = _BlockLayout(headers)
    layout.rows[layout.used] = blocks.values

    values = np.zeros(len(blocks) * BLOCK_SIZE, "<u4")
    for start_bit in range(0, layout.width, 8):
        low_byte = np.zeros(len(values), np.uint8)
        for bit in range(start_bit, min(start_bit + 8, layout.width)):
            plane = np.unpackbits(layout.plane(bit).ravel(), bitorder="little")
            low_byte |= plane * np.uint8(1 << bit % 8)
        values |= low_byte.astype(np.uint32) << start_bit
    counts = headers["exceptions"].astype(np.int64)
    block_idx = np.repeat(np.arange(len(blocks)), counts)
    exception_idx = concat_ranges(0, counts)
    patches = layout.high_bits[block_idx, exception_idx] << headers["width"][block_idx]
    values[block_idx * BLOCK_SIZE + layout.places[block_idx, exception_idx]] |= patches
    return (values.reshape(-1, BLOCK_SIZE) + headers["base"][:, None]).ravel()


class _BlockLayout:
    """A byte buffer with one padded row per block and a view of each section."""

    def __init__(self, headers: np.ndarray) -> None:
        self.width = int(headers["width"].max(initial=0))
        exception_mask = (
            np.arange(headers["exceptions"].max(initial=0))
            < headers["exceptions"][:, None]
        )
        high_byte_mask = np.arange(4) < headers["high_bytes"][:, None]
        sections = [
            np.ones((len(headers), _HEADER.itemsize), bool),
            (np.arange(self.width) < headers["width"][:, None]).repeat(
                _BIT_PLANE_BYTES, axis=1
            ),
            exception_mask,
            exception_mask.repeat(4, axis=1)
            & np.tile(high_byte_mask, exception_mask.shape[1]),
        ]
        self.used = np.hstack(sections)
        self.rows = np.zeros(self.used.shape, np.uint8)
        bounds = np.cumsum([section.shape[1] for section in sections[:-1]])
        self.headers, self._planes, self.places, high_bytes = np.hsplit(
            self.rows, bounds
        )
        self.high_bits = high_bytes.view("<u4")

    def plane(self, bit: int) -> np.ndarray:
        return self._planes[:, bit * _BIT_PLANE_BYTES : (bit + 1) * _BIT_PLANE_BYTES]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
