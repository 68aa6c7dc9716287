"""Fixed-width integer bit packing, least significant bit first.

Eight ``bit_width``-bit integers occupy exactly ``bit_width`` bytes, so every group of eight has
the same layout and operations can be vectorized across groups.
"""

from collections.abc import Iterator

import numpy as np

GROUP_SIZE = 8


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every token ID in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack integers, zero-padding the last group. Raise ValueError if any is out of range."""
    if len(values) and not 0 <= int(values.min()) <= int(values.max()) < 2**bit_width:
        raise ValueError(f"numbers must lie between 0 and {2**bit_width - 1}")
    groups = np.pad(values, (0, -len(values) % GROUP_SIZE)).reshape(-1, GROUP_SIZE)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for lane, shift, byte_indices in _iter_group_layout(bit_width):
        bits = groups[:, lane].astype(np.int64) << shift
        for byte_index in byte_indices:
            packed[:, byte_index] |= bits.astype(np.uint8)
            bits >>= 8
    return packed.tobytes()


def unpack(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack complete groups of integers, including the zero padding in the last group."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bit_width)
    groups = np.empty((len(packed), GROUP_SIZE), np.int32)
    for lane, shift, byte_indices in _iter_group_layout(bit_width):
        bits = np.zeros(len(packed), np.int64)
        for byte_index in reversed(byte_indices):
            bits <<= 8
            bits |= packed[:, byte_index]
        groups[:, lane] = (bits >> shift) & (2**bit_width - 1)
    return groups.ravel()


def _iter_group_layout(bit_width: int) -> Iterator[tuple[int, int, range]]:
    """Yield (lane, bit offset within the first byte, byte indices) for each value in a group."""
    for lane in range(GROUP_SIZE):
        first_bit = lane * bit_width
        yield lane, first_bit % 8, range(
            first_bit // 8, (first_bit + bit_width + 7) // 8
        )
