"""Word shingle sets stored as sorted arrays, and compact sketches that summarize them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallybrook.llm.core.hashing import hash_rows, hash_windows
from tallybrook.llm.core.ragged import Ragged, lengths_to_offsets, concat_ranges
from tallybrook.llm.core.tasks import Columns
from tallybrook.llm.core.words import Words, lower_ascii

PREFIX_SCHEMA = "size bigint, prefix array<bigint>, spare int"
SKETCH_SCHEMA = f"{PREFIX_SCHEMA}, digest binary, bitmap binary"

_LENGTH_BITS = 6
_MIN_BITMAP_BITS = 256


@dataclass(frozen=True)
class Similarity:
    """The shingle width (``words``) and Jaccard threshold (``percent``) used to match texts.

    ASCII letters are lowercased. A text shorter than the shingle width yields a single shingle of
    all its words. A text with no words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be 1 to 100"
            )

    def reached(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return (sizes * self.percent + 99) // 100


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as 64-bit keys in ascending order.

    A key is the shingle's inverted length followed by its hash, so longer shingles sort first.
    Length is a proxy for rarity that, unlike frequency, does not require a pass over the corpus.
    """
    words = Words(lower_ascii(Ragged.from_arrow(texts)))
    word_counts = words.hashes.lengths
    pad_counts = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    pad_positions = np.repeat(words.offsets[1:], pad_counts)
    padded = Ragged(
        np.insert(words.hashes.values, pad_positions, 0),
        lengths_to_offsets(word_counts + pad_counts),
    )
    windows = hash_windows(padded, width)

    byte_offsets = lengths_to_offsets(
        np.insert(words.ends - words.starts, pad_positions, 0)
    )
    window_starts = concat_ranges(padded.offsets[:-1], windows.lengths)
    lengths = byte_offsets[window_starts + width] - byte_offsets[window_starts]
    inverted_lengths = np.maximum((1 << _LENGTH_BITS) - 1 - lengths, 0).view(np.uint64)
    keys = Ragged(
        inverted_lengths << 64 - _LENGTH_BITS | windows.values >> _LENGTH_BITS,
        windows.offsets,
    )
    for row in range(len(keys)):
        keys[row].sort()
    is_first_occurrence = np.ones(len(keys.values) + 1, bool)
    is_first_occurrence[1:-1] = keys.values[1:] != keys.values[:-1]
    is_first_occurrence[keys.offsets] = True
    return keys.filter(is_first_occurrence[:-1])


def compute_sketches(texts: pa.Array, similarity: Similarity) -> Columns:
    """Compute each shingle set's size, 128-bit digest, prefix and bitmap (:data:`SKETCH_SCHEMA`).

    A set of n shingles has at most n - ``least_overlap(n)`` that are absent from a matching set, so
    a prefix k + 1 longer than that contains their first k + 1 shared shingles. k grows with n, and
    ``spare`` is the k of the smallest possible match. Each set can prune the last ``spare`` shingles
    of its prefix under any global ordering, such as frequency: both sets in a matching pair still
    retain the first shingle, in that ordering, that their prefixes share.
    """
    shingle_sets = build_shingle_sets(texts, similarity.words)
    sizes = shingle_sets.lengths
    min_overlap = similarity.least_overlap(sizes)
    prefixes = shingle_sets.heads(
        np.minimum(sizes - min_overlap + _prefix_margin(sizes, similarity) + 1, sizes)
    )
    digests = np.stack([hash_rows(shingle_sets, seed) for seed in range(2)], axis=1)
    return {
        "size": sizes,
        "digest": Ragged(
            digests.ravel(), np.arange(0, digests.size + 1, 2)
        ).to_binary(),
        "prefix": Ragged(prefixes.values.view(np.int64), prefixes.offsets).to_lists(),
        "spare": _prefix_margin(min_overlap, similarity),
        "bitmap": _build_bitmaps(shingle_sets).to_binary(),
    }


def compute_full_prefixes(texts: pa.Array, similarity: Similarity) -> Columns:
    """Compute the :data:`PREFIX_SCHEMA` columns using each full shingle set as the prefix.

    ``spare`` is one less than the minimum overlap, so a shared shingle always survives pruning.
    """
    shingle_sets = build_shingle_sets(texts, similarity.words)
    return {
        "size": shingle_sets.lengths,
        "prefix": Ragged(
            shingle_sets.values.view(np.int64), shingle_sets.offsets
        ).to_lists(),
        "spare": similarity.least_overlap(shingle_sets.lengths) - 1,
    }


def _prefix_margin(sizes: np.ndarray, similarity: Similarity) -> np.ndarray:
    min_overlap = similarity.least_overlap(sizes)
    return np.minimum((sizes - min_overlap) // 4 + 8, np.maximum(min_overlap - 1, 0))


def _build_bitmaps(shingle_sets: Ragged) -> Ragged:
    """Build each set's bitmap by toggling one bit per shingle; width is a power of two above 2n."""
    widths = np.maximum(
        np.int64(2) << np.frexp(shingle_sets.lengths)[1], _MIN_BITMAP_BITS
    )
    bit_offsets = lengths_to_offsets(widths)
    bit_positions = shingle_sets.values.view(np.int64) & np.repeat(
        widths - 1, shingle_sets.lengths
    )
    toggle_counts = np.bincount(
        bit_positions + np.repeat(bit_offsets[:-1], shingle_sets.lengths),
        minlength=bit_offsets[-1],
    )
    return Ragged(np.packbits(toggle_counts.astype(np.uint8) & 1), bit_offsets // 8)
