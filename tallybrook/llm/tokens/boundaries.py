"""Find the text boundaries that no byte-level BPE token can span.

There are two kinds. A *forced* boundary lies between two bytes that are never adjacent in any
vocabulary token, so no merge can join them. The others come from the byte-level pre-tokenizer,
which separates letters, digits, other symbols and whitespace, attaches a single space to the
following pre-token, and splits off English contractions.

Both are boolean masks with one entry before each byte of a batch and one after the last.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallybrook.llm.core.hashing import eight_byte_windows
from tallybrook.llm.core.ragged import Ragged

# Contraction suffixes (after the apostrophe) that the pre-tokenizer matches.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _DIGIT, _SIGN, _SPACE = range(4)


class ForcedBoundaries:
    """Lookup table of the byte pairs that never occur within a token."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        token_bytes = Ragged.from_bytes(tokens)
        within_token = np.diff(token_bytes.owners) == 0
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[_pairs(token_bytes.values)[within_token]] = False

    def find(self, content: np.ndarray) -> np.ndarray:
        boundaries = np.ones(len(content) + 1, bool)
        boundaries[1:-1] = self._never_joined.take(_pairs(content))
        return boundaries


def pre_token_boundaries(content: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the pre-tokenizer's boundary mask for UTF-8 texts delimited by the ``edges`` mask."""
    classes, widths = _classify_characters(content)
    boundaries = edges.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]

    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~edges[1:-1]
    )
    boundaries[last_spaces + 1 - widths[last_spaces]] = True
    boundaries[last_spaces + 1] = content[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((content == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~edges[matches + offset]]
            matches = matches[content[matches + offset] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries


def _pairs(content: np.ndarray) -> np.ndarray:
    return content[:-1].astype(np.uint16) << 8 | content[1:]


def _classify_characters(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class and byte width of the character that each byte belongs to."""
    classes = np.frombuffer(
        bytearray(content).translate(_ascii_class_table()), np.uint8
    )
    widths = np.ones(len(content), np.uint8)
    non_ascii = np.flatnonzero(content >= 0x80)
    char_starts = non_ascii[content[non_ascii] >= 0xC0]
    lengths = 2 + (content[char_starts] >= 0xE0) + (content[char_starts] >= 0xF0)
    packed_chars = eight_byte_windows(content, "<i8")[char_starts] & (
        (1 << 8 * lengths) - 1
    )
    distinct, inverse = np.unique(packed_chars, return_inverse=True)
    characters = (
        packed.to_bytes(4, "little").decode()[0] for packed in distinct.tolist()
    )
    classes[non_ascii] = np.fromiter(map(_character_class, characters), np.uint8)[
        inverse
    ].repeat(lengths)
    widths[non_ascii] = lengths.repeat(lengths)
    return classes, widths


@cache
def _ascii_class_table() -> bytes:
    return bytes(_character_class(chr(code_point)) for code_point in range(128)).ljust(
        256
    )


@cache
def _character_class(character: str) -> int:
    """Classify a character with the pre-tokenizer; its Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE
