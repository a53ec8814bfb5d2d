"""Candidate filtering and verification within a tile, a bounded group of similarly sized sets.

The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference,
so the popcount of their XOR gives an upper bound on the overlap (Sandes, Teodoro and Melo, "Bitmap
Filter", 2020). Neither filtering nor verification materializes pairs. Each returns at most one row
per member and skips pairs that are already connected.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallybrook.llm.dedup.shingles import Similarity, build_shingle_sets


def filter_candidates(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return the members that pass the bitmap filter against a member with a different ``label``.

    Potential matches are assigned the same ``cell``, identified by one member's node ID.
    """
    tile = tile.sort_by("size")
    cells = _merge_similar_groups(
        tile, np.arange(len(tile)), similarity, lambda left, right: True
    )
    tile_with_cells = tile.append_column("cell", tile["node"].take(cells))
    return tile_with_cells.filter(np.bincount(cells)[cells] > 1)


def verify_candidates(cell: pa.Table, similarity: Similarity) -> pa.Table:
    """Return (``label``, ``other``) edges connecting members that pass the exact Jaccard check."""
    cell = cell.sort_by("size")
    shingle_sets = build_shingle_sets(cell["text"].combine_chunks(), similarity.words)

    def is_match(left: int, right: int) -> bool:
        smaller = shingle_sets[left]
        larger = shingle_sets[right]
        is_shared = larger.take(larger.searchsorted(smaller), mode="clip") == smaller
        return similarity.reached(
            np.count_nonzero(is_shared), len(smaller) + len(larger)
        )

    labels = cell["label"].to_numpy()
    groups = _merge_similar_groups(cell, labels.copy(), similarity, is_match)
    return pa.table({"label": labels, "other": groups}).filter(labels != groups)


def _merge_similar_groups(
    members: pa.Table,
    groups: np.ndarray,
    similarity: Similarity,
    is_match: Callable[[int, int], bool],
) -> np.ndarray:
    """Merge ``groups`` in place for pairs that pass the size and bitmap filters and ``is_match``.

    ``members`` must be sorted by ascending size.
    """
    sizes = members["size"].to_numpy()
    labels = members["label"].to_numpy()
    bitmaps = _fold_bitmaps(members["bitmap"].to_pylist())
    candidate_starts = np.searchsorted(sizes, similarity.least_overlap(sizes))
    for right, start in enumerate(candidate_starts.tolist()):
        is_disconnected = (groups[start:right] != groups[right]) & (
            labels[start:right] != labels[right]
        )
        candidates = start + np.flatnonzero(is_disconnected)
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[candidates] + sizes[right]
        passes_filter = similarity.reached(
            (size_sums - hamming_distances) // 2, size_sums
        )
        candidates = candidates[passes_filter][
            np.argsort(hamming_distances[passes_filter])
        ]
        while len(candidates):
            left, candidates = candidates[0], candidates[1:]
            if is_match(left, right):
                groups[groups == groups[right]] = groups[left]
                candidates = candidates[groups[candidates] != groups[left]]
    return groups


def _fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold all bitmaps to the width of the narrowest.

    XORing a bitmap's two halves yields the same set's bitmap at half the width.
    """
    n_lanes = min(map(len, bitmaps)) // 8
    reshaped_bitmaps = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_lanes) for bitmap in bitmaps
    )
    return np.stack([np.bitwise_xor.reduce(segments) for segments in reshaped_bitmaps])
