"""Tokenizer file loading and per-worker caching of encoders."""

import hashlib
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from tallybrook.llm.core.ragged import Ragged

ID_TYPE = np.dtype("<u4")

_MAX_FILE_BYTES = 64 << 20
_MAX_CACHED_LENGTH = 64

_instance_cache: dict[Callable, tuple[str, object]] = {}


class Vocabulary:
    """A ``tokenizers`` JSON file, broadcast so that executors do not need a local copy.

    A relative ``path`` is resolved against ``base_dir``, which defaults to ``$TOKENIZER_DIR``.
    """

    def __init__(
        self, spark: SparkSession, path: str, base_dir: str | None = None
    ) -> None:
        file_path = Path(base_dir or os.environ.get("TOKENIZER_DIR", "."), path)
        if file_path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{file_path} is too large for a tokenizer file")
        content = file_path.read_bytes()
        self._digest = hashlib.sha256(content).hexdigest()
        self._definition = spark.sparkContext.broadcast(content.decode())

    @property
    def definition(self) -> str:
        return self._definition.value

    def build[T](self, factory: Callable[[str], T]) -> T:
        """Return ``factory(definition)``, cached across tasks until the vocabulary changes."""
        if (
            factory not in _instance_cache
            or _instance_cache[factory][0] != self._digest
        ):
            _instance_cache[factory] = (self._digest, factory(self.definition))
        return _instance_cache[factory][1]


class FragmentCache:
    """Deduplicates text fragments before encoding and caches up to ``capacity`` short ones."""

    def __init__(
        self, encode: Callable[[list[bytes]], Ragged], capacity: int = 600_000
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, fragments: Ragged, text_offsets: np.ndarray) -> Ragged:
        """Return the token IDs of each text; text ``i`` starts at fragment ``text_offsets[i]``."""
        dict_array = fragments.to_binary().dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        if cache_misses:
            new_ids = self._encode([distinct[idx] for idx in cache_misses]).to_binary()
            for idx, ids in zip(
                cache_misses, new_ids.to_numpy(zero_copy_only=False), strict=True
            ):
                encoded[idx] = ids
                if len(distinct[idx]) <= _MAX_CACHED_LENGTH:
                    self._known[distinct[idx]] = ids
            self._make_room()
        ids = Ragged.from_bytes(encoded, ID_TYPE).take(dict_array.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[text_offsets])

    def _make_room(self) -> None:
        """Evict the newest entries if over capacity, as frequent fragments tend to appear early."""
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
