"""A random-access file format for bit-packed token IDs.

All integers are little-endian. A file contains these sections, in order:

1. Data blocks of ``block_ids`` token IDs each (the last may be shorter), at ``width`` bits per ID.
2. The byte offset of each block, plus the end offset of the last block, as int64.
3. The token offset of each document, plus the end offset of the last document, as int64.
4. Document IDs as int64, followed by a null mask with one byte per document (1 means null).
5. A footer: the magic bytes ``RWTOKEN1``, width, block_ids, block count and document count.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from rimewatch.llm.arrays.bit_packing import GROUP_SIZE, pack, unpack
from rimewatch.llm.arrays.ragged import Ragged, sizes_to_offsets

BLOCK_IDS = 2**16

_MAGIC_BYTES = b"RWTOKEN1"
_FOOTER = struct.Struct("<8s4q")
_INT64_DTYPE = np.dtype("<i8")


class TokenWriter:
    """Appends documents to a stream, buffering the index and at most one block."""

    def __init__(
        self, stream: BinaryIO, width: int, block_ids: int = BLOCK_IDS
    ) -> None:
        if block_ids < 1 or block_ids % GROUP_SIZE:
            raise ValueError(f"a block holds a multiple of {GROUP_SIZE} ids")
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.int32)
        self._block_sizes: list[int] = []
        self._doc_ids: list[pa.Array] = []
        self._doc_sizes = [np.empty(0, np.int64)]
        self.n_documents = self.n_tokens = 0

    def append(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        """Append documents and their token IDs."""
        # Copy the IDs, since a slice would keep the whole batch's text in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._doc_sizes.append(token_ids.sizes)
        self.n_documents += len(token_ids)
        self.n_tokens += len(token_ids.values)
        self._waiting = np.concatenate([self._waiting, token_ids.values])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the index and footer."""
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        starts = sizes_to_offsets(np.concatenate(self._doc_sizes))
        for section in (
            sizes_to_offsets(self._block_sizes),
            starts,
            doc_ids.fill_null(0).to_numpy(),
        ):
            self._stream.write(section.astype(_INT64_DTYPE).tobytes())
        self._stream.write(doc_ids.is_null().to_numpy().tobytes())
        counts = len(self._block_sizes), self.n_documents
        self._stream.write(
            _FOOTER.pack(_MAGIC_BYTES, self._width, self._block_ids, *counts)
        )

    def _write_block(self) -> None:
        block = pack(self._waiting[: self._block_ids], self._width)
        self._stream.write(block)
        self._block_sizes.append(len(block))
        self._waiting = self._waiting[self._block_ids :]


class TokenReader:
    """Reads ``doc_ids``, their offsets (``starts``) and any token range from a seekable file."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        index_end = stream.seek(0, 2) - _FOOTER.size
        footer = self._read(max(index_end, 0), _FOOTER.size)
        if len(footer) < _FOOTER.size or not footer.startswith(_MAGIC_BYTES):
            raise ValueError("this is not a complete token file")
        _, self.width, self._block_ids, n_blocks, n_documents = _FOOTER.unpack(footer)
        n_values = n_blocks + 2 * n_documents + 2
        index_size = n_values * _INT64_DTYPE.itemsize + n_documents
        index = self._read(index_end - index_size, index_size)
        self._block_offsets, self.starts, doc_ids = np.split(
            np.frombuffer(index, _INT64_DTYPE, n_values),
            [n_blocks + 1, n_blocks + n_documents + 2],
        )
        null_mask = np.frombuffer(index[n_values * _INT64_DTYPE.itemsize :], bool)
        self.doc_ids = pa.array(doc_ids, mask=null_mask)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``, reading only the blocks needed."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the file holds {self.starts[-1]} ids")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        begin, end = self._block_offsets[[start_block, stop_block]].tolist()
        offset = start_block * self._block_ids
        return unpack(self._read(begin, end - begin), self.width)[
            start - offset : stop - offset
        ]

    def documents(self, start: int, stop: int) -> Ragged:
        """Return the token IDs of the documents at indices ``[start, stop)`` in the file."""
        offsets = self.starts[start : stop + 1]
        return Ragged(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
