"""Token shard format: concatenated token IDs in encoded blocks, indexed for random access.

All numbers are little-endian::

    8 bytes   "TBPFOR01"
    int64     number of documents
    int64     number of blocks
    int64[]   document IDs
    uint8[]   null mask: 1 where the document ID is null
    int64[]   token offset of each document, followed by the total token count
    int64[]   byte offset of each block in the block section, followed by the section size
    blocks    see :mod:`tallybrook.llm.tokens.frames`
"""

import struct

import numpy as np
import pyarrow as pa

from tallybrook.llm.core.ragged import Ragged, lengths_to_offsets
from tallybrook.llm.tokens.frames import BLOCK_SIZE, decode_blocks, encode_blocks
from tallybrook.llm.tokens.vocabulary import ID_TYPE

_MAGIC = b"TBPFOR01"
_HEADER = struct.Struct("<8sqq")


class ShardWriter:
    """Encodes documents incrementally and buffers the blocks in memory until they are written."""

    def __init__(self, percentile: float) -> None:
        self.n_documents = self.n_tokens = 0
        self._percentile = percentile
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self._blocks: list[Ragged] = []
        self._unfinished = np.zeros(0, ID_TYPE)

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(token_ids.lengths)
        self.n_documents += len(token_ids)
        self.n_tokens += len(token_ids.values)
        buffer = np.concatenate([self._unfinished, token_ids.values])
        full_blocks, self._unfinished = np.split(
            buffer, [len(buffer) - len(buffer) % BLOCK_SIZE]
        )
        self._blocks.append(encode_blocks(full_blocks, self._percentile))

    def write(self, file: pa.NativeFile) -> None:
        batches = [*self._blocks, encode_blocks(self._unfinished, self._percentile)]
        block_starts = lengths_to_offsets(
            np.concatenate([batch.lengths for batch in batches])
        )
        doc_ids = pa.concat_arrays(self._doc_ids)
        file.write(_HEADER.pack(_MAGIC, self.n_documents, len(block_starts) - 1))
        file.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
        file.write(doc_ids.is_null().to_numpy(zero_copy_only=False).view(np.uint8))
        file.write(lengths_to_offsets(np.concatenate(self._lengths)).astype("<i8"))
        file.write(block_starts.astype("<i8"))
        for batch in batches:
            file.write(batch.values)


class ShardReader:
    """Loads the indexes of an open shard file and reads blocks on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        magic, n_documents, n_blocks = _HEADER.unpack(file.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError("this is not a token file")
        doc_ids = self._numbers("<i8", n_documents)
        self.doc_ids = pa.array(doc_ids, mask=self._numbers("?", n_documents))
        self.starts = self._numbers("<i8", n_documents + 1)
        self._block_starts = self._numbers("<i8", n_blocks + 1) + file.tell()
        if self._block_starts[-1] != file.size():
            raise ValueError(
                "the token file does not have the size that its index gives"
            )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs at positions ``[start, end)``."""
        bounds = self._block_starts[
            start // BLOCK_SIZE : (end + BLOCK_SIZE - 1) // BLOCK_SIZE + 1
        ]
        content = np.frombuffer(
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return decode_blocks(Ragged(content, bounds - bounds[0]))[start % BLOCK_SIZE :][
            : end - start
        ]

    def documents(self, start: int, end: int) -> Ragged:
        """Read the token IDs of the documents at positions ``[start, end)``."""
        offsets = self.starts[start : end + 1]
        return Ragged(self.tokens(offsets[0], offsets[-1]), offsets - offsets[0])

    def _numbers(self, dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read(count * np.dtype(dtype).itemsize), dtype, count
        )
