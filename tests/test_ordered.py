"""Test that sliced window operators match native Spark windows regardless of slice boundaries."""

import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimewatch.functions.times import period_number, seconds_between
from rimewatch.operators import ordered, slicing
from rimewatch.operators.asof import with_latest_observation
from rimewatch.operators.runs import flagged_runs
from rimewatch.operators.slicing import Ordering
from tests.support.builders import timestamp_at, table
from tests.support.comparison import assert_same_rows, by_key, to_records

SCHEMA = "id int, key string, time timestamp, flag boolean, value int"
# Narrow time buckets put a slice boundary between most rows of the sparser keys.
ORDERING = Ordering(
    ("key",), ("time", "id"), band=lambda time: period_number(time, 300)
)


@pytest.fixture(scope="module")
def events(spark) -> DataFrame:
    """Build events with skewed keys, time gaps, ties, a frozen clock and large clock jumps."""
    rng = random.Random(5)
    rows = []
    for key, row_count, time_steps in (
        ("busy", 700, [0, 1, 1, 20, 20, 20, 150, 300, 300.001, 5_000]),
        ("stuck", 300, [0]),
        ("wild", 250, [1_000_000]),
        ("sparse", 80, [299, 300, 301]),
        (None, 60, [100]),
        ("lone", 1, [0]),
    ):
        seconds, flag = -400.0, True
        for _ in range(row_count):
            seconds += rng.choice(time_steps)
            flag = rng.choice([flag] * 5 + [True, False, None])
            value = rng.choice([None, *range(9)])
            rows.append(
                {
                    "id": -len(rows),
                    "key": key,
                    "time": timestamp_at(seconds),
                    "flag": flag,
                    "value": value,
                }
            )
    return table(spark, SCHEMA, rng.sample(rows, len(rows)))


@pytest.fixture(params=["bands", "cuts"])
def either_slicing(spark, request) -> Iterator[None]:
    """Run a test with time buckets, then with a row limit too low for time buckets alone."""
    if request.param == "cuts":
        spark.conf.set(slicing.UNCHECKED_BYTES_SETTING, "0")
        spark.conf.set(slicing.MAX_ROWS_SETTING, "100")
    yield
    spark.conf.unset(slicing.UNCHECKED_BYTES_SETTING)
    spark.conf.unset(slicing.MAX_ROWS_SETTING)


def unbanded_window(ordering: Ordering):
    return Window.partitionBy(*ordering.keys).orderBy(*ordering.sort_columns())


@pytest.mark.usefixtures("either_slicing")
@pytest.mark.parametrize(
    "ordering", [ORDERING, Ordering((), ("time", "id"), descending=True)]
)
def test_with_row_number_matches_native_window(events, ordering):
    expected_df = events.withColumn("n", F.row_number().over(unbanded_window(ordering)))
    assert_same_rows(ordered.with_row_number(events, ordering, "n"), expected_df)


@pytest.mark.usefixtures("either_slicing")
@pytest.mark.parametrize("aggregate", [F.sum, F.min])
def test_running_aggregates_skip_nulls(events, aggregate):
    expected_df = events.withColumn(
        "so_far", aggregate("value").over(unbanded_window(ORDERING))
    )
    assert_same_rows(
        ordered.with_running_aggregate(
            events, ORDERING, "so_far", F.col("value"), aggregate
        ),
        expected_df,
    )


@pytest.mark.usefixtures("either_slicing")
@pytest.mark.parametrize("descending", [False, True])
def test_with_lag_matches_native_window(events, descending):
    ordering = Ordering(("key",), ("time", "id"), descending)
    expected_df = events.withColumn(
        "before", F.lag("value").over(unbanded_window(ordering))
    )
    assert_same_rows(
        ordered.with_lag(events, ordering, "before", F.col("value")), expected_df
    )


@pytest.mark.usefixtures("either_slicing")
@pytest.mark.parametrize("max_gap", [None, 300])
def test_flagged_runs_match_gaps_and_islands(events, max_gap):
    window = unbanded_window(ORDERING)
    within_gap = seconds_between(F.lag("time").over(window), "time") <= (
        max_gap or float("inf")
    )
    continues_run = F.coalesce(F.lag("flag").over(window) & within_gap, F.lit(False))
    expected_df = (
        events.withColumn("previous_time", F.lag("time").over(window))
        .withColumn("next_time", F.lead("time").over(window))
        .withColumn("starts_run", ~continues_run)
        .where("flag")
        .withColumn("run_number", F.count_if("starts_run").over(window))
        .withColumn(
            "run_started_at",
            F.min("time").over(Window.partitionBy("key", "run_number")),
        )
    )
    assert_same_rows(
        flagged_runs(events, ORDERING, F.col("flag"), max_gap), expected_df
    )


@pytest.mark.parametrize("either_slicing", ["cuts"], indirect=True)
def test_slice_size_and_count_are_bounded_with_faulty_clocks(events, either_slicing):
    sizes_df = (
        slicing.assign_slices(events, ORDERING).groupBy("key", slicing.SLICE).count()
    )
    load_df = sizes_df.groupBy("key").agg(
        F.greatest(F.max("count"), F.count("*")).alias("load")
    )
    assert max(by_key(load_df, "key", "load").values()) <= 100


def test_trailing_sums_span_slice_boundaries(events):
    time_window = Window.partitionBy("key").orderBy(F.unix_micros("time"))
    durations = {"minute": 60, "five_minutes": 300}
    expected_df = events.withColumns(
        {
            name: F.sum("value").over(time_window.rangeBetween(1 - seconds * 10**6, 0))
            for name, seconds in durations.items()
        }
    )
    assert_same_rows(
        ordered.with_trailing_sums(events, ["key"], "time", "value", durations),
        expected_df,
    )


@pytest.mark.usefixtures("either_slicing")
def test_asof_join_matches_latest_observation_at_or_before_row_time(events):
    rows = to_records(events)
    observations = [row for row in rows if row["value"] == 0 and row["key"] is not None]

    def get_latest_id(row: dict) -> int | None:
        candidates = [
            (obs["time"], obs["id"])
            for obs in observations
            if obs["key"] == row["key"] and obs["time"] <= row["time"]
        ]
        return max(candidates)[1] if candidates else None

    joined_df = with_latest_observation(
        events, events.where("value = 0"), ["key"], "time", ("time", "id"), "seen"
    )
    assert_same_rows(
        joined_df.withColumn("seen", F.col("seen.id")),
        [row | {"seen": get_latest_id(row)} for row in rows],
    )
