"""Vectorized byte-level BPE merges over batches of text fragments."""

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd

from tallybrook.llm.core.ragged import Ragged, lengths_to_offsets
from tallybrook.llm.tokens.vocabulary import ID_TYPE

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 and up.
_PRINTABLE = frozenset([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
_UNSUPPORTED_MERGE_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
# Vectorized merging takes one pass per rank, which would be quadratic for long fragments.
_MAX_VECTORIZED_LENGTH = 256


def byte_alphabet() -> dict[str, int]:
    """Map each byte-level vocabulary character to the byte it represents, in byte order."""
    code_points = count(0x100)
    return {
        chr(byte if byte in _PRINTABLE else next(code_points)): byte
        for byte in range(0x100)
    }


class Merges:
    """BPE merge rules from the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._byte_ids = np.array([vocab[char] for char in byte_alphabet()])
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in byte_alphabet()]
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

    @staticmethod
    def supports(model: dict) -> bool:
        """Return whether ``model`` is a BPE that always merges by rank and covers every byte."""
        suffixes = ("", model.get("end_of_word_suffix") or "")
        return (
            "merges" in model
            and not any(model.get(option) for option in _UNSUPPORTED_MERGE_OPTIONS)
            and all(
                char + suffix in model["vocab"]
                for char in byte_alphabet()
                for suffix in suffixes
            )
        )

    def symbols(self, fragments: Ragged) -> Ragged:
        """Map each byte to its initial token ID. Fragments must be non-empty."""
        ids = self._byte_ids[fragments.values]
        last_positions = fragments.offsets[1:] - 1
        ids[last_positions] = self._last_byte_ids[fragments.values[last_positions]]
        return Ragged(ids, fragments.offsets)

    def apply(self, fragments: Ragged) -> Ragged:
        """Merge the lowest-ranked symbol pair in each row until no merge rule applies."""
        is_long = fragments.lengths > _MAX_VECTORIZED_LENGTH
        short_rows = fragments.heads(np.where(is_long, 0, fragments.lengths))
        results = [
            (short_rows.values[:0], short_rows.offsets[:0]),
            *self._in_bulk(short_rows),
        ]
        for row_id in np.flatnonzero(is_long):
            merged = self._one_by_one(fragments[row_id].tolist())
            results.append((merged, np.full(len(merged), row_id)))
        symbols, row_ids = map(np.concatenate, zip(*results, strict=True))
        ids = symbols[np.argsort(row_ids, kind="stable")].astype(ID_TYPE)
        return Ragged(
            ids, lengths_to_offsets(np.bincount(row_ids, minlength=len(fragments)))
        )

    def _in_bulk(self, fragments: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the symbols and row indices of fully merged rows on each vectorized pass."""
        symbols = fragments.values
        row_ids = fragments.owners
        no_merge_rank = len(self._merged)
        ranks = self._ranks(symbols, row_ids, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ranks))
            )
            done = min_ranks == no_merge_rank
            yield symbols[done], row_ids[done]
            merge_idx = _select_non_overlapping(
                np.flatnonzero((ranks == min_ranks) & ~done)
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = -1
            done[merge_idx + 1] = True
            active_idx = np.flatnonzero(~done)
            symbols = symbols[active_idx]
            row_ids = row_ids[active_idx]
            ranks = ranks[active_idx]
            changed_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([changed_idx, changed_idx[changed_idx > 0] - 1])
            ranks[stale_idx] = self._ranks(symbols, row_ids, stale_idx)

    def _one_by_one(self, symbols: list[int]) -> list[int]:
        """Merge a single row using a priority queue of pairs, marking removed symbols with -1."""
        symbols = [-1, *symbols, -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_rank(pos: int) -> int | None:
            return self._rank_of_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def find_candidates(*positions: int) -> list[tuple[int, int]]:
            return [
                (rank, pos) for pos in positions if (rank := get_rank(pos)) is not None
            ]

        heap = sorted(find_candidates(*range(len(symbols) - 1)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for candidate in find_candidates(prev_pos[pos], pos):
                    heapq.heappush(heap, candidate)
        return [symbol for symbol in symbols if symbol >= 0]

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _ranks(
        self, symbols: np.ndarray, row_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position. Pairs never span rows."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(symbols[positions] << 32 | symbols[next_pos])
        can_merge = (
            (ranks >= 0)
            & (next_pos > positions)
            & (row_ids[positions] == row_ids[next_pos])
        )
        return np.where(can_merge, ranks, len(self._merged))


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, from the first, so no pairs overlap."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
