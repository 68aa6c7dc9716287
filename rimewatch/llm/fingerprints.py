"""Weighted MinHash document fingerprints using consistent weighted sampling.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Each document
is a bag of lowercased words weighted by term frequency. For every sample, a term's hash seeds two
Gamma(2, 1) draws and one uniform draw, which determine its quantized log weight and priority. The
sample is the term with the lowest priority, together with its quantized log weight. The probability
that two documents match on a sample equals their weighted Jaccard similarity: the sum of per-term
minimum weights divided by the sum of per-term maximum weights.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.llm.arrays.ragged import Ragged, group_equal_runs
from rimewatch.llm.arrays.words import GOLDEN_GAMMA, Words, mix64
from rimewatch.llm.corpus import sanitize_text
from rimewatch.llm.tasks import with_batch_columns

DEFAULT_NUM_HASHES = 64

_LOW_32_BITS_MASK = 2**32 - 1
_UNIFORM_BITS = 21
_TERMS_IN_CACHE = 2**14


def with_fingerprints(
    docs: DataFrame,
    samples: int = DEFAULT_NUM_HASHES,
    seed: int = 0,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each full text as an array of ``samples`` 32-bit integers.

    Fingerprints depend only on the text and seed, so they are stable across duplicates and reruns.
    Null, empty and whitespace-only texts get an all-zero fingerprint. No shuffle is required.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")

    def fingerprint_batch(texts: pa.Array) -> dict[str, pa.Array]:
        signatures = compute_signatures(texts, samples, seed)
        return {
            output_col: Ragged(
                signatures.ravel(), np.arange(len(texts) + 1) * samples
            ).to_lists()
        }

    return with_batch_columns(
        docs,
        sanitize_text(text_col),
        f"`{output_col}` array<int>",
        lambda: fingerprint_batch,
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching fingerprint samples.

    The estimate is unbiased, with a standard error of at most 0.5 / sqrt(samples).
    """
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per sample."""
    hex_samples = F.transform(
        fingerprint,
        lambda sample: F.lpad(
            F.hex(sample.cast("long").bitwiseAND(_LOW_32_BITS_MASK)), 8, "0"
        ),
    )
    return F.lower(F.array_join(hex_samples, ""))


def compute_signatures(texts: pa.Array, samples: int, seed: int) -> np.ndarray:
    """Compute weighted MinHash signatures for a batch, one row per text."""
    words = Words.of(pc.utf8_lower(texts))
    occurrences = group_equal_runs(
        np.sort(words.codes.row_numbers() << 32 | words.codes.values)
    )
    doc_term_keys = occurrences.values[occurrences.offsets[:-1]]
    doc_groups = group_equal_runs(doc_term_keys >> 32)
    doc_starts = doc_groups.offsets[:-1]
    # Deduplicate (frequency, term) pairs so their random draws are shared across documents.
    weighted_terms, inverse_indices = np.unique(
        occurrences.sizes << 32 | doc_term_keys & _LOW_32_BITS_MASK, return_inverse=True
    )
    term_hashes = words.vocabulary_hashes()[weighted_terms & _LOW_32_BITS_MASK]
    log_weights = np.log(weighted_terms >> 32)

    signatures = np.zeros((len(texts), samples), np.int32)
    sample_keys = np.empty(len(term_hashes), np.int64)
    salts = np.random.SeedSequence(seed).generate_state(samples, np.uint64)
    for sample_index, salt in enumerate(salts):
        for start in range(0, len(term_hashes), _TERMS_IN_CACHE):
            block = slice(start, start + _TERMS_IN_CACHE)
            sample_keys[block] = _compute_sample_keys(
                term_hashes[block] + salt, log_weights[block]
            )
        min_keys = np.minimum.reduceat(sample_keys[inverse_indices], doc_starts)
        signatures[doc_groups.values[doc_starts], sample_index] = min_keys.astype(
            np.int32
        )
    return signatures


def _compute_sample_keys(seeds: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Pack each term's priority (high 32 bits) with a hash of the term and its quantized weight."""
    first_bits = mix64(seeds)
    second_bits = mix64(first_bits + GOLDEN_GAMMA)
    step_size = -np.log(
        _uniform_from_bits(first_bits, 0) * _uniform_from_bits(first_bits, 1)
    )
    scale = -np.log(
        _uniform_from_bits(second_bits, 0) * _uniform_from_bits(second_bits, 1)
    )
    offset = _uniform_from_bits(first_bits, 2)
    quantized_weight = np.floor(log_weights / step_size + offset)
    log_priority = np.log(scale) - step_size * (quantized_weight - offset + 1)
    sample_hash = (
        second_bits + quantized_weight.astype(np.int64).view(np.uint64)
    ) * GOLDEN_GAMMA >> np.uint64(32)
    return (log_priority * 2**23).astype(np.int64) << 32 | sample_hash.view(np.int64)


def _uniform_from_bits(bits: np.ndarray, field_index: int) -> np.ndarray:
    """Convert one of three 21-bit fields of a random 64-bit value to a uniform draw in (0, 1)."""
    field_value = bits.view(np.int64) >> (field_index * _UNIFORM_BITS) & (
        2**_UNIFORM_BITS - 1
    )
    return (field_value + 0.5) * 2.0**-_UNIFORM_BITS
