"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rimewatch.llm.arrays.ragged import Ragged
from rimewatch.llm.jaccard import regions, space
from rimewatch.llm.jaccard.join import drop_near_duplicates, jaccard_groups
from rimewatch.llm.jaccard.space import JoinSettings
from rimewatch.llm.queries import near_duplicate_groups
from rimewatch.llm.tasks import configure_executors
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    replace_words,
    preserves_conflicting_columns,
    make_edge_case_rows,
    property_test,
    generate_text,
)
from tests.support.comparison import assert_same_rows, to_records, values


def make_sliding_sets(count: int, size: int) -> list[list[int]]:
    """Build sliding-window sets where adjacent sets are similar and distant ones are disjoint."""
    return [list(range(start, start + size + start % 3)) for start in range(count)]


def brute_force_adjacency(sets: list[list[int]]) -> np.ndarray:
    as_sets = list(map(set, sets))
    return np.array(
        [
            [a is not b and 4 * len(a & b) >= 3 * len(a | b) for b in as_sets]
            for a in as_sets
        ]
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build exact and near duplicates, a long chain, shared passages, and unique and long texts."""
    base = generate_text(150, seed=1)
    passage = generate_text(70, seed=2)
    words = generate_text(300, seed=3).split()
    texts = [
        *[base] * 30,
        *(replace_words(base, 1 + seed % 5, seed) for seed in range(70)),
        *(" ".join(words[start : start + 60]) for start in range(0, 240, 3)),
        *(f"{passage} {generate_text(4 + seed, seed + 10)}" for seed in range(30)),
        *(generate_text(50, seed + 100) for seed in range(30)),
        *(replace_words(generate_text(4000, seed=4), 20, seed) for seed in range(4)),
    ]
    return list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )


def test_groups_match_brute_force(spark, corpus, corpus_rows):
    expected = brute_force.jaccard_groups(
        [(row["doc_id"], row["text"]) for row in corpus_rows]
    )
    assert_same_rows(near_duplicate_groups(spark, corpus), expected)


@pytest.mark.parametrize(
    ("settings", "count_links"),
    [
        (JoinSettings(region_shingles=2400, region_sets=24, common_shingles=400), True),
        (
            JoinSettings(
                0.9, 2, region_shingles=3000, region_sets=30, common_shingles=1
            ),
            False,
        ),
    ],
)
def test_oversized_regions_do_not_drop_or_double_count_edges(
    spark, settings, count_links
):
    rows = make_near_duplicate_rows()
    groups_df = jaccard_groups(documents(spark, rows, 3), settings, count_links)
    expected = brute_force.jaccard_groups(
        rows, settings.threshold, settings.shingle_words
    )
    assert_same_rows(
        groups_df, [{col: row[col] for col in groups_df.columns} for row in expected]
    )


def test_large_fully_connected_or_edgeless_groups_skip_tiling(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = regions._tiles

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(regions, "_tiles", tiles_spy)
    base_text = generate_text(100, seed=1)
    passage = generate_text(84, seed=2)
    texts = [replace_words(base_text, 1, seed) for seed in range(200)]
    texts += [f"{passage} {generate_text(20, seed + 10)}" for seed in range(200)]
    groups_df = jaccard_groups(
        documents(spark, enumerate(texts)), JoinSettings(region_sets=40)
    )
    assert values(groups_df, "doc_id", "component_id", "n_links") == [
        (doc_id, 0, 199) if doc_id < 200 else (doc_id, doc_id, 0)
        for doc_id in range(400)
    ]
    assert tile_row_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    short_words = generate_text(12, seed=1).split()
    long_words = generate_text(104, seed=2).split()
    word_lists = [short_words, short_words[:10], long_words, long_words[:78]]
    groups_df = jaccard_groups(documents(spark, enumerate(map(" ".join, word_lists))))
    assert sorted(tuple(row.values()) for row in to_records(groups_df)) == [
        (0, 8, 0, 1),
        (1, 6, 0, 1),
        (2, 100, 2, 0),
        (3, 74, 3, 0),
    ]


def test_oversized_region_is_partitioned_recursively_across_tasks(spark, monkeypatch):
    configure_executors(spark)
    sets = make_sliding_sets(160, 16)
    defaults = {"region": "all", "copies": 1}
    novelty = np.arange(160) * 21 % 160 / 10_000
    table = pa.Table.from_pylist(
        [
            defaults
            | {"doc_id": n, "digest": bytes([n]), "novelty": novelty[n], "shingles": s}
            for n, s in enumerate(sets)
        ]
    )
    members_df = spark.createDataFrame(table).withColumn(
        "marks", F.array().cast("array<long>")
    )
    stored_names, original_stored = [], regions.stored
    monkeypatch.setattr(
        regions,
        "stored",
        lambda df, name: stored_names.append(name) or original_stored(df, name),
    )

    settings = JoinSettings(pivots=3, region_shingles=1000, region_sets=50)
    edges_df = regions.find_region_edges(members_df, settings, count_links=True)
    degrees = dict(edges_df.groupBy("doc_id").sum("links").collect())
    assert degrees == dict(enumerate(brute_force_adjacency(sets).sum(axis=1).tolist()))
    assert stored_names.count("cells") >= 2


def test_similar_pairs_are_colocated_in_one_of_their_home_cells():
    sets = make_sliding_sets(120, 20)
    ragged = Ragged.of_rows(sets, np.int64)
    distances = space.pivot_distances(ragged, ragged.take(np.arange(5, 120, 12)))
    home_cells, membership = space.assign_voronoi_cells(distances, radius=0.25)
    src, dst = np.nonzero(brute_force_adjacency(sets))
    shared_cells = np.minimum(home_cells[src], home_cells[dst])
    assert (home_cells[src] != home_cells[dst]).any()
    assert membership[src, shared_cells].all() and membership[dst, shared_cells].all()
    assert membership.sum(axis=0).max() < len(sets) / 3


@pytest.mark.parametrize("count", [1, 5, 300])
def test_adjacency_matrix_matches_brute_force(count):
    sets = make_sliding_sets(count, 30)
    adjacency = space.build_adjacency_matrix(
        Ragged.of_rows(sets, np.int64), JoinSettings()
    )
    assert (adjacency == brute_force_adjacency(sets)).all()
    assert not space.label_connected_components(adjacency).any()


@property_test
@given(
    st.lists(
        st.sets(st.integers(0, 8), min_size=1).map(sorted), min_size=1, max_size=60
    )
)
def test_pivot_bounds_handle_threshold_ties(sets):
    adjacency = space.build_adjacency_matrix(
        Ragged.of_rows(sets, np.int64), JoinSettings()
    )
    assert (adjacency == brute_force_adjacency(sets)).all()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(clashing_docs):
    deduped = to_records(drop_near_duplicates(clashing_docs))
    root_ids = {
        row["component_id"] for row in brute_force.jaccard_groups(make_edge_case_rows())
    } - {None}
    assert sorted(
        row["doc_id"] for row in deduped if row["doc_id"] is not None
    ) == sorted(root_ids)
    assert sum(row["doc_id"] is None for row in deduped) == 2
    assert list(deduped[0]) == clashing_docs.columns and preserves_conflicting_columns(
        deduped
    )


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        JoinSettings(**wrong)
