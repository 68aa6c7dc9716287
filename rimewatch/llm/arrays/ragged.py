"""Ragged arrays: variable-length rows stored as flat values and offsets."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split flat values into consecutive rows of the given sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        """Copy Python sequences into a ragged array."""
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls.of_sizes(
            np.fromiter(chain.from_iterable(rows), dtype, sizes.sum()), sizes
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray | pa.ChunkedArray) -> "Ragged":
        """Create a view of an Arrow list array, which must not contain nulls."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a byte view of an Arrow string array, which must not contain nulls."""
        binary = texts.cast(pa.large_binary())
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Return per-row sums of an integer or boolean array aligned with ``values``."""
        return np.diff(sizes_to_offsets(addends)[self.offsets])

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        offsets = sizes_to_offsets(sizes)
        value_indices = np.repeat(starts - offsets[:-1], sizes)
        value_indices += np.arange(len(value_indices))
        return Ragged(self.values[value_indices], offsets)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged.of_sizes(self.values[mask], self.sums(mask))

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array without copying the row bytes."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        ).cast(pa.binary())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.cumsum(offsets, out=offsets)


def group_equal_runs(values: np.ndarray) -> Ragged:
    """Group consecutive equal values into one row per run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return Ragged(values, np.flatnonzero(is_boundary))


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices; only a slice's last item may push it over ``limit``."""
    boundaries = group_equal_runs(sizes_to_offsets(sizes)[:-1] // limit).offsets
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]
