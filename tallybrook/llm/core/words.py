"""Vectorized word and line tokenization for batches of UTF-8 texts."""

from functools import cached_property

import numpy as np

from tallybrook.llm.core.hashing import hash_spans
from tallybrook.llm.core.ragged import Ragged, lengths_to_offsets

WHITE_SPACE = " \t\n\v\f\r"


def is_space(byte_values: np.ndarray) -> np.ndarray:
    return (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )


def is_continuation(byte_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return (byte_values & 0xC0) == 0x80


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Ragged(texts.values + is_upper.view(np.uint8) * np.uint8(32), texts.offsets)


class Words:
    """The words of ``texts``, in order. The words of text ``i`` start at index ``offsets[i]``."""

    def __init__(self, texts: Ragged) -> None:
        self.texts = texts
        self._solid = ~is_space(texts.values)
        continues_word = np.zeros(len(self._solid) + 1, bool)
        continues_word[1:-1] = self._solid[1:] & self._solid[:-1]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(self._solid & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._solid & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    @cached_property
    def hashes(self) -> Ragged:
        """Word hashes, grouped by text."""
        return Ragged(
            hash_spans(self.texts.values, self.starts, self.ends), self.offsets
        )

    def spellings(self) -> Ragged:
        """Return the bytes of each word."""
        return Ragged(
            self.texts.values[self._solid], lengths_to_offsets(self.ends - self.starts)
        )


class Lines:
    """The non-blank lines of a batch. The lines of text ``i`` start at index ``offsets[i]``.

    For each line, ``words`` holds its word hashes, ``owners`` the index of its text, ``starts`` and
    ``ends`` its byte range, and ``numbers`` its zero-based line number within that text, counting
    blank lines.
    """

    def __init__(self, words: Words) -> None:
        texts = words.texts
        newlines = np.flatnonzero(texts.values == ord("\n"))
        line_bounds = np.union1d(np.searchsorted(words.starts, newlines), words.offsets)
        self.words = Ragged(words.hashes.values, line_bounds)
        self.offsets = np.searchsorted(line_bounds, words.offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

        text_starts = texts.offsets[self.owners]
        text_ends = texts.offsets[self.owners + 1]
        newlines_before = np.searchsorted(newlines, words.starts[line_bounds[:-1]])
        padded_newlines = np.concatenate([[-1], newlines, [len(texts.values)]])
        self.starts = np.maximum(padded_newlines[newlines_before] + 1, text_starts)
        self.ends = np.minimum(padded_newlines[newlines_before + 1], text_ends)
        self.numbers = newlines_before - np.searchsorted(newlines, text_starts)
