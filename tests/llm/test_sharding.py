"""Tests for consistent hashing with bounded loads: balance, resharding and slot assignment."""

import zlib
from bisect import bisect_left
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rimewatch.llm.queries import document_shards
from rimewatch.llm.sharding import Ring, with_shards, write_shards
from tests.llm.support import preserves_conflicting_columns, with_conflicting_columns
from tests.support.comparison import assert_same_rows, by_key, to_records


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1


def keys(spark, count: int):
    return spark.range(count, numPartitions=3).toDF("doc_id")


def test_assigns_all_documents_to_balanced_shards(spark, corpus, corpus_rows):
    actual = to_records(document_shards(spark, corpus))
    assert_balanced_and_contiguous(actual, 40)
    masked_columns = {"shard": 0, "slot": 0}
    expected = [
        {
            "doc_id": row["doc_id"],
            "size": len(content) + 16,
            "text_crc32": zlib.crc32(content),
        }
        for row in corpus_rows
        for content in [row["text"].encode()]
    ]
    assert_same_rows(
        [row | masked_columns for row in actual],
        [
            row | masked_columns | {"law": "rows", "grown_shard": None}
            for row in expected
        ],
    )


def test_shard_assignments_match_sequential_ring_traversal(spark):
    ring = Ring.of(5, virtual_nodes=4)
    keys_df = keys(spark, 500)
    hashed_keys = sorted(keys_df.select(F.xxhash64("doc_id"), "doc_id").collect())
    probe_queue = [
        (bisect_left(ring.points, key_hash), key) for key_hash, key in hashed_keys
    ]
    remaining_capacity, expected = [100] * 5, {}
    for node, key in probe_queue:
        shard = ring.owners[node % 20]
        if remaining_capacity[shard]:
            remaining_capacity[shard], expected[key] = (
                remaining_capacity[shard] - 1,
                shard,
            )
        else:
            probe_queue.append((node + 1, key))
    assert len(probe_queue) > 550
    assert (
        by_key(with_shards(keys_df, 5, virtual_nodes=4), "doc_id", "shard") == expected
    )


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.12), (0.25, 0.06)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        by_key(
            with_shards(keys(spark, 20_000), num_shards, slack=slack), "doc_id", "shard"
        )
        for num_shards in (20, 21)
    )
    assert sum(before[key] != after[key] for key in before) < most_moved * 20_000
    assert max(map(list(before.values()).count, range(20))) <= (1 + slack) * 1000


def test_single_hot_key_is_balanced_across_all_shards(spark):
    skewed_df = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), "id")
    assert_balanced_and_contiguous(
        to_records(with_shards(skewed_df, 7, tie_break=["id"])), 7
    )


def test_written_shards_preserve_columns_and_are_sorted_by_slot(clashing_docs, folder):
    sharded_df = with_shards(
        with_conflicting_columns(clashing_docs, "shard"), 3, tie_break=["text"]
    )
    written_rows = to_records(write_shards(sharded_df, folder / "shards"))
    assert_balanced_and_contiguous(written_rows, 3)
    assert len(written_rows) == 21 and preserves_conflicting_columns(written_rows)
    files = sorted(Path(folder.path, "shards", "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(7))


@pytest.mark.parametrize("wrong", [{"shards": 0}, {"shards": 2, "slack": -0.1}])
def test_rejects_invalid_sharding_parameters(spark, wrong):
    with pytest.raises(ValueError):
        with_shards(keys(spark, 1), **wrong)
