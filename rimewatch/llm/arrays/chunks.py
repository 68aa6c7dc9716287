"""Per-task cache that avoids tokenizing the same text chunk repeatedly.

A chunk is a substring, usually one word, whose boundaries no token can cross. A text's tokens are
therefore the concatenation of its chunks' tokens, and most chunks are cache hits.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rimewatch.llm.arrays.ragged import Ragged, split_by_size

MAX_CACHE_BYTES = 48 * 2**20
_BYTES_PER_CALL = 2**16


class ChunkCache:
    """Encode texts as integer sequences, calling ``compute`` only for uncached chunks.

    ``find_boundaries`` maps an array of UTF-8 bytes to a mask of valid chunk starts. Once the
    cache is full, new chunks are still computed but no longer cached.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[list[str]], Ragged],
        max_cache_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._may_cut = find_boundaries
        self._compute = compute
        self._memory_bytes = max_cache_bytes
        self._chunks = pa.array([], pa.binary())
        self._results = Ragged.of_rows([], np.int32)

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return the concatenated chunk results for each text."""
        text_bytes = Ragged.of_bytes(texts)
        is_boundary = np.append(self._may_cut(text_bytes.values), True)
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        results = self._look_up(encoded.dictionary).take(encoded.indices.to_numpy())
        return Ragged(
            results.values,
            results.offsets[np.searchsorted(boundaries, text_bytes.offsets)],
        )

    def _look_up(self, chunks: pa.Array) -> Ragged:
        input_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        result_indices = np.full(len(chunks), -1)
        result_indices[input_indices[hit_indices]] = hit_indices
        is_miss = result_indices < 0
        new_chunks = chunks.filter(is_miss)
        result_indices[is_miss] = len(self._chunks) + np.arange(len(new_chunks))

        parts = [self._results]
        for batch_slice in split_by_size(
            pc.binary_length(new_chunks).to_numpy(), _BYTES_PER_CALL
        ):
            texts = (
                new_chunks[batch_slice].cast(pa.string()).to_numpy(zero_copy_only=False)
            )
            parts.append(self._compute(texts.tolist()))
        results = Ragged.of_sizes(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )
        cache_arrays = (self._chunks, new_chunks, results.values, results.offsets)
        if sum(array.nbytes for array in cache_arrays) <= self._memory_bytes:
            self._chunks, self._results = (
                pa.concat_arrays([self._chunks, new_chunks]),
                results,
            )
        return results.take(result_indices)


def lookup_byte_pair_flags(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the flag for each adjacent byte pair from a 256 x 256 lookup table."""
    pairs = data[:-1].astype(np.uint16)
    pairs <<= 8
    pairs |= data[1:]
    return table.ravel()[pairs]
