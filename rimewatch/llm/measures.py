"""Vectorized text metrics, computed one batch at a time."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rimewatch.llm.arrays.ragged import Ragged
from rimewatch.llm.arrays.words import Words, mix64, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

Measure = Callable[["TextBatch"], np.ndarray]


class TextBatch:
    """A batch of texts with lazily computed, cached words and measures, e.g. ``batch[n_words]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self._words: Words | None = None
        self._measured: dict[Measure, np.ndarray] = {}

    def __getitem__(self, measure: Measure) -> np.ndarray:
        if measure not in self._measured:
            self._measured[measure] = measure(self).astype(np.int64)
        return self._measured[measure]

    @property
    def words(self) -> Words:
        """The words of each text, split on ASCII whitespace."""
        if self._words is None:
            self._words = Words.of(self.texts)
        return self._words

    def take(self, rows: np.ndarray) -> "TextBatch":
        """Return a batch of the selected rows, preserving their cached words and measures."""
        subset = TextBatch(self.texts.take(rows))
        subset._measured = {
            measure: values[rows] for measure, values in self._measured.items()
        }
        if self._words is not None:
            subset._words = Words(self._words.codes.take(rows), self._words.vocabulary)
        return subset


def n_chars(batch: TextBatch) -> np.ndarray:
    """Count the Unicode code points in each text."""
    return pc.utf8_length(batch.texts).to_numpy()


def n_words(batch: TextBatch) -> np.ndarray:
    """Count the words in each text."""
    return batch.words.codes.sizes


def word_chars(batch: TextBatch) -> np.ndarray:
    """Sum the word lengths of each text, in code points."""
    return batch.words.sums(pc.utf8_length(batch.words.vocabulary))


def n_upper_words(batch: TextBatch) -> np.ndarray:
    """Count words with at least one uppercase letter and no lowercase letters."""
    return batch.words.sums(pc.utf8_is_upper(batch.words.vocabulary))


def n_letterless_words(batch: TextBatch) -> np.ndarray:
    """Count words that contain no Unicode letters."""
    return batch.words.sums(
        pc.invert(pc.match_substring_regex(batch.words.vocabulary, r"\pL"))
    )


def n_symbols(batch: TextBatch) -> np.ndarray:
    """Count occurrences of the characters in ``SYMBOLS``."""
    text_bytes = Ragged.of_bytes(batch.texts)
    is_symbol = np.zeros(len(text_bytes.values), bool)
    for symbol in SYMBOLS:
        is_symbol |= text_bytes.values == symbol
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol), text_bytes.offsets))


def n_lines(batch: TextBatch) -> np.ndarray:
    """Count non-blank lines. Only a line feed is treated as a line separator."""
    rows, _ = _non_blank_lines(batch.texts)
    return np.bincount(rows, minlength=len(batch.texts))


def n_dup_lines(batch: TextBatch) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    rows, lines = _non_blank_lines(batch.texts)
    keys = np.sort(rows << 32 | lines.dictionary_encode().indices.to_numpy())
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(batch.texts)
    )


def n_repeat_words(batch: TextBatch) -> np.ndarray:
    """Count words covered by a 5-gram repeated within the text, including its first occurrence."""
    codes = batch.words.codes
    # Salt word codes with the row number so n-grams only match within the same text.
    salted_codes = ((codes.row_numbers() + 1) << 32 | codes.values).view(np.uint64)
    hashes, in_bounds = window_hashes(
        Ragged(mix64(salted_codes), codes.offsets), REPEAT_WINDOW
    )
    sorted_hashes = np.sort(hashes[in_bounds])
    repeated = pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    starts_repeat = in_bounds & pc.is_in(hashes, value_set=repeated).to_numpy(
        zero_copy_only=False
    )
    is_covered = starts_repeat.copy()
    for offset in range(1, REPEAT_WINDOW):
        is_covered[offset:] |= starts_repeat[:-offset]
    return codes.sums(is_covered)


def _non_blank_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the parent row indices and contents of all non-blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines))
    rows = pc.list_parent_indices(line_lists).filter(is_non_blank)
    return rows.to_numpy().astype(np.int64), lines.filter(is_non_blank)
