"""Tests for source mix targets and the pivotal sampling used to meet them."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from rimewatch.llm.mixing import mix_sources, pivotal_sample, plan_mix, with_targets
from rimewatch.llm.queries import source_mix
from tests.llm import brute_force
from tests.llm.support import documents, preserves_conflicting_columns
from tests.support.comparison import assert_same_rows, by_key, to_records


def make_weights_df(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def assert_near_targets(plan: list[dict]) -> None:
    """Assert that each source deviates from its target by at most its largest document size."""
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_size - rows[0]["target"]) <= max(row["size"] for row in rows)


def test_mix_meets_exact_reference_targets(spark, corpus, corpus_rows):
    sizes = Counter()
    for row in corpus_rows:
        row["size"] = len(brute_force.words(row["text"]))
        sizes[row["source"]] += row["size"]
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(sources, cycle((3, 1, 2)))), Fraction(3, 2), 2
    )

    plan = to_records(source_mix(spark, corpus))
    assert_near_targets(plan)
    assert all(
        row["taken"] == row["copies"] * row["size"] <= 2 * row["size"] for row in plan
    )
    columns = ("doc_id", "size", "source_size", "target")
    expected = [
        row
        | {"source_size": sizes[row["source"]], "target": float(targets[row["source"]])}
        for row in corpus_rows
    ]
    assert_same_rows(
        *([{k: row[k] for k in columns} for row in rows] for rows in (plan, expected))
    )


@pytest.mark.parametrize(
    ("volume", "expected"),
    [
        (0.0, [0, 0, 0, 0]),
        (0.03, [10, 10, 10, 0]),
        (0.3, [20, 120, 160, 0]),
        (5.0, [20, 120, 1660, 0]),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, volume, expected):
    rows = [("a", 10, 1.0), ("b", 60, 1.0), ("c", 830, 1.0), ("d", 100, 0.0)]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    targets = by_key(
        with_targets(sources_df.coalesce(1), volume, max_epochs=2), "source", "target"
    )
    assert list(targets.values()) == pytest.approx(expected)


def test_pivotal_sample_preserves_total_and_inclusion_probabilities():
    limits = np.array([1, 5, 20, 3, 100, 7, 9])
    probabilities = np.array([0.5, 0.1, 0.9, 0.3, 0.25, 0.0, 1.0])
    rng = np.random.default_rng(0)
    samples = np.array(
        [pivotal_sample(probabilities * limits, limits, rng) for _ in range(3000)]
    )
    assert samples.sum(axis=1) == pytest.approx(probabilities @ limits)
    assert ((samples > 0) & (samples < limits)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) / limits == pytest.approx(probabilities, abs=0.03)


def test_deep_sampling_tree_meets_skewed_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 9), "hot" if n % 4 else None) for n in range(1200)
    ]
    weights_df = make_weights_df(spark, {"hot": 3, None: 2})
    baseline, repartitioned, reseeded = (
        to_records(
            plan_mix(
                documents(spark, data, n_parts), weights_df, 0.9, 2, seed, fan_in=16
            )
        )
        for data, n_parts, seed in ((rows, 1, 0), (rows[::-1], 5, 0), (rows, 1, 1))
    )
    assert_near_targets(baseline)
    assert_same_rows(baseline, repartitioned)
    assert {(row["source"], row["copies"]) for row in baseline} == {
        ("hot", 0),
        ("hot", 1),
        (None, 1),
        (None, 2),
    }
    sampled_ids = [
        {row["doc_id"] for row in plan if row["copies"]}
        for plan in (baseline, reseeded)
    ]
    assert sampled_ids[0] != sampled_ids[1]


@pytest.mark.parametrize("volume", [0.5, 1.5])
def test_heavily_duplicated_row_is_partially_sampled(spark, volume):
    rows = [(n if n % 3 else None, "one two three four", "web") for n in range(600)]
    df = documents(spark, rows, 4)
    weights_df = make_weights_df(spark, {"web": 1})
    plan = to_records(plan_mix(df, weights_df, volume, 2))
    assert_near_targets(plan)
    copies_histogram = Counter(row["copies"] for row in plan if row["doc_id"] is None)
    assert copies_histogram == {volume - 0.5: 100, volume + 0.5: 100}
    id_counts = Counter(
        row["doc_id"] for row in to_records(mix_sources(df, weights_df, volume, 2))
    )
    assert (id_counts[None], id_counts.total()) == (200 * volume, 600 * volume)


def test_mix_matches_planned_copy_counts_and_preserves_columns(spark, clashing_docs):
    weights_df = make_weights_df(spark, {"web": 1, None: 1, "unknown": 5})
    planned_copies = Counter()
    for row in to_records(plan_mix(clashing_docs, weights_df, 3, 2.5)):
        planned_copies[row["doc_id"], row["source"]] += row["copies"]
    mixed = to_records(mix_sources(clashing_docs, weights_df, 3, 2.5))
    assert Counter((row["doc_id"], row["source"]) for row in mixed) == planned_copies
    assert {row["source"] for row in mixed} == {"web", None}
    assert list(mixed[0]) == clashing_docs.columns and preserves_conflicting_columns(
        mixed
    )
