"""Test quantiles, interval unions, connected components, joins and data quality checks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimewatch.operators import data_tests, joins, repeats
from rimewatch.operators.components import connected_components
from rimewatch.operators.intervals import union_boundaries
from rimewatch.operators.quantiles import exact_quantiles
from tests.support.builders import timestamp_at, table
from tests.support.comparison import assert_same_rows, by_key, values


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(6)
    groups = {
        "wide": [round(rng.gauss(0, 10) ** 3, 4) for _ in range(1_001)],
        "repeats": rng.choices([-1.5, 0.0, 0.1, 0.3], k=200),
        "huge": [1e300, -1e300, 5.0, 1e15],
        None: [7.25],
    }
    rows = [
        {"key": key, "value": value} for key in groups for value in [*groups[key], None]
    ]
    histogram_df = (
        table(spark, "key string, value double", rows).groupBy("key", "value").count()
    )
    quantiles = {"low": 0.0, "q1": 0.25, "median": 0.5, "p95": 0.95, "high": 1.0}
    expected = [
        {"key": key}
        | {name: float(np.quantile(numbers, q)) for name, q in quantiles.items()}
        for key, numbers in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(histogram_df, ["key"], "value", "count", quantiles), expected
    )


def test_merges_overlapping_nested_and_adjacent_intervals(spark):
    intervals = [
        (0, 1_000),
        (100, 200),
        (100, 200),
        (900, 2_000),
        (2_000, 2_500),
        (2_501, 2_502),
    ]
    intervals_df = table(
        spark,
        "a timestamp, b timestamp",
        [{"a": timestamp_at(a), "b": timestamp_at(b)} for a, b in intervals],
    )
    assert values(union_boundaries(intervals_df, [], "a", "b"), "at", "opens") == [
        (timestamp_at(0), True),
        (timestamp_at(2_500), False),
        (timestamp_at(2_501), True),
        (timestamp_at(2_502), False),
    ]


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = random.Random(7).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, leaf) for leaf in range(200, 230)),
    ]
    edges += [(400, 401), (401, 400), (500, 500)]
    edges_df = table(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges])
    assert by_key(connected_components(edges_df, "a", "b"), "node", "root") == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(201, 230), 300], 200),
        401: 400,
    }


@pytest.mark.parametrize("row_bound", [None, 4, joins.BROADCAST_FINGERPRINTS + 1])
def test_anti_join_returns_same_rows_with_or_without_prefilter(spark, row_bound):
    incoming_df = spark.range(8, 12)
    existing_keys_df = joins.keys_to_check(
        spark.range(10), incoming_df, ["id"], row_bound
    )
    assert existing_keys_df.count() == (2 if row_bound == 4 else 10)
    assert values(joins.anti_join(incoming_df, existing_keys_df), "id") == [
        (10,),
        (11,),
    ]


def test_diff_by_key_treats_null_keys_as_equal(spark):
    def make_snapshot(rows: dict):
        return table(
            spark,
            "key int, value int",
            [{"key": k, "value": v} for k, v in rows.items()],
        )

    diff_df = joins.diff_by_key(
        make_snapshot({None: 1, 1: None, 2: 2, 3: 3}),
        make_snapshot({None: 1, 1: 1, 2: 2, 4: 4}),
        ["key"],
    )
    assert values(diff_df, "key", F.col("old.value").alias("old"), "new.value") == [
        (1, None, 1),
        (3, 3, None),
        (4, None, 4),
    ]


def test_only_small_inputs_get_broadcast_hint(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert joins.broadcast_if_small(small_df) is not small_df
    assert joins.broadcast_if_small(large_df) is large_df


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (10_000, False)])
def test_derived_df_is_broadcast_only_if_measured_size_is_small(
    spark, capsys, width, is_broadcast
):
    df = spark.range(4_000).withColumn("text", F.repeat(F.lit("x"), width))
    joins.broadcast_if_measured_small(df).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) is is_broadcast


@pytest.mark.parametrize("direct_bytes", [0, repeats.DIRECT_COUNT_BYTES])
def test_duplicate_detection_is_exact_despite_hash_collisions(
    spark, monkeypatch, direct_bytes
):
    monkeypatch.setattr(repeats, "DIRECT_COUNT_BYTES", direct_bytes)
    monkeypatch.setattr(F, "xxhash64", F.length)
    df = table(
        spark,
        "code string",
        [{"code": code} for code in ("a", "a", "b", "cc", None, None)],
    )
    assert values(repeats.find_duplicate_values(df, "code"), "code", "count") == [
        ("a", 2)
    ]


def test_data_tests_count_failures_and_only_not_null_rejects_nulls(spark):
    def make_model(*codes: str | None):
        return table(spark, "code string", [{"code": code} for code in codes])

    models = {
        "child": make_model("a", "a", "a", "b", "b", "c", None, None),
        "parent": make_model("a", None),
    }
    tests = [
        data_tests.NotNull("child", "code"),
        data_tests.Unique("child", "code"),
        data_tests.AcceptedValues("child", "code", ["a", "c"]),
        data_tests.Relationship("child", "code", "parent"),
        data_tests.Unique("parent", "code"),
    ]
    assert values(
        data_tests.run_tests(models, tests),
        "model_name",
        "test_name",
        "failure_count",
        "status",
    ) == [
        ("child", "accepted_values", 1, "fail"),
        ("child", "not_null", 2, "fail"),
        ("child", "relationships", 3, "fail"),
        ("child", "unique", 2, "fail"),
        ("parent", "unique", 0, "pass"),
    ]
    failure_counts_df = (
        data_tests.all_failing_rows(models, tests).groupBy("test_name").count()
    )
    assert by_key(failure_counts_df, "test_name", "count") == {
        "accepted_values": 2,
        "not_null": 2,
        "relationships": 3,
        "unique": 5,
    }
