"""Tests comparing fingerprint collision rates with exact weighted Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rimewatch.llm.fingerprints import (
    fingerprint_to_hex,
    estimate_similarity,
    compute_signatures,
    with_fingerprints,
)
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support.comparison import to_records

TEXT = generate_text(200)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a", "a a"),
        ("a " * 7, "a " * 10),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a a a b c", "a b b d"),
        ("Größe und ÄRGER", "ärger UND größe"),
        ("left only", "right side"),
        (TEXT, replace_words(TEXT, 40, seed=1)),
        (TEXT, f"{TEXT} {TEXT} {TEXT}"),
    ],
    ids=range(8),
)
def test_collision_rate_approximates_weighted_jaccard(one, other):
    n_samples = 2000
    signature_a, signature_b = compute_signatures(
        pa.array([one, other]), n_samples, seed=0
    )
    expected = brute_force.weighted_jaccard(one, other)
    four_std_errors = 4 * np.sqrt(expected * (1 - expected) / n_samples)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        expected, abs=four_std_errors
    )


def test_fingerprint_depends_only_on_text_and_seed(clashing_docs):
    rows = to_records(with_fingerprints(clashing_docs, samples=8))
    assert preserves_conflicting_columns(rows)
    for row in rows:
        expected = compute_signatures(pa.array([row["text"] or ""]), 8, seed=0)[0]
        assert row["fingerprint"] == expected.tolist()
        assert any(row["fingerprint"]) == bool(brute_force.words(row["text"]))
    signature_a, signature_b = (
        compute_signatures(pa.array([TEXT]), 8, seed) for seed in (0, 1)
    )
    assert (signature_a != signature_b).all()


def test_similarity_estimate_and_hex_encoding(spark):
    left = F.lit([1, -1, 3, 255])
    right = F.lit([1, -1, 3, 4])
    row = (
        spark.range(1)
        .select(estimate_similarity(left, right), fingerprint_to_hex(left))
        .first()
    )
    assert tuple(row) == (0.75, "00000001ffffffff00000003000000ff")


def test_empty_input_returns_no_rows(spark):
    assert to_records(with_fingerprints(documents(spark, []))) == []
