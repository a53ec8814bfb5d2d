"""Fast path for encoding Latin-1 words with a lowercasing, word-based BPE tokenizer.

Unseen words keep appearing throughout a corpus, and the ``tokenizers`` library spends most of its
time on them tracking offsets through normalization. Latin-1 needs no Unicode composition, and its
case mappings and character classes are the same in every Unicode version. These words can therefore
be split with the tokenizer's own regex and merged in batches, with identical results.
"""

import re
from itertools import chain

import numpy as np
import regex

from tallybrook.llm.core.ragged import Ragged, lengths_to_offsets
from tallybrook.llm.tokens.merges import Merges

_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PRE_TOKENIZER = {"type": "Split", "behavior": "Removed", "invert": True}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}


class LatinWordEncoder:
    """Encoder for words accepted by :meth:`takes`. The config must pass :meth:`supports`."""

    def __init__(self, config: dict) -> None:
        splitter, _ = config["pre_tokenizer"]["pretokenizers"]
        special_tokens = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._pieces = regex.compile(splitter["pattern"]["Regex"])
        self._foreign = re.compile("|".join(["[^!-~¡-ÿ]", *special_tokens]))
        self._merges = Merges(config["model"])

    @staticmethod
    def supports(config: dict) -> bool:
        pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        return (
            (config.get("normalizer") or {}).get("normalizers")
            == _LOWERCASE_NORMALIZERS
            and len(pre_tokenizers) == 2
            and _SPLIT_PRE_TOKENIZER.items() <= pre_tokenizers[0].items()
            and "Regex" in pre_tokenizers[0]["pattern"]
            and _BYTE_LEVEL_PRE_TOKENIZER.items() <= pre_tokenizers[1].items()
            and not any(token["normalized"] for token in config["added_tokens"])
            and Merges.supports(config["model"])
        )

    def takes(self, word: str) -> bool:
        """Return whether ``word`` has only printable Latin-1 characters and no special tokens."""
        return not self._foreign.search(word)

    def encode(self, words: list[str]) -> Ragged:
        fragments = list(map(self._pieces.findall, map(str.lower, words)))
        fragment_bytes = Ragged.from_bytes(
            list(map(str.encode, chain.from_iterable(fragments)))
        )
        ids = self._merges.apply(self._merges.symbols(fragment_bytes))
        return Ragged(
            ids.values,
            ids.offsets[lengths_to_offsets(np.fromiter(map(len, fragments), np.int64))],
        )
