"""Word tokenization and n-gram hashing for text batches. Words are split on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rimewatch.llm.arrays.ragged import Ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: each row of ``codes`` indexes into the batch's ``vocabulary``."""

    codes: Ragged
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into dictionary-encoded words. The input must not contain nulls."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        word_counts = word_lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            Ragged.of_sizes(encoded.indices.to_numpy(), word_counts), encoded.dictionary
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def sums(self, word_values: pa.Array) -> np.ndarray:
        """Return per-text sums, given an integer or boolean value for each vocabulary word."""
        return self.codes.sums(
            word_values.to_numpy(zero_copy_only=False)[self.codes.values]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(
    word_hashes: Ragged, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and whether it ends within its text."""
    hashes = word_hashes.values.copy()
    in_bounds = np.ones(len(hashes), bool)
    starts = word_hashes.offsets[:-1]
    ends = word_hashes.offsets[1:]
    for step in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += word_hashes.values[step:]
        in_bounds[(ends - step)[ends - step >= starts]] = False
    return hashes, in_bounds


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's sorted, distinct 64-bit word shingle hashes after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words forms a single shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = Ragged(
        words.vocabulary_hashes()[words.codes.values], words.codes.offsets
    )
    hashes, is_shingle = window_hashes(word_hashes, shingle_size)
    word_counts = word_hashes.sizes
    for row in np.flatnonzero((word_counts > 0) & (word_counts < shingle_size)):
        start = word_hashes.offsets[row]
        hashes[start], is_shingle[start] = (
            xxhash.xxh3_64_intdigest(word_hashes[row]),
            True,
        )

    shingles = Ragged(mix64(hashes).view(np.int64), word_hashes.offsets).keep(
        is_shingle
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.keep(is_first_occurrence[:-1])
