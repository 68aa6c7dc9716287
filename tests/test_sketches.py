"""Test approximate quantiles and distinct counts against exact values."""

from collections import defaultdict
from datetime import timedelta

import pytest

from rimewatch.plans.readings import qualify_readings
from rimewatch.plans.sketches import monitored_counts
from rimewatch.queries import indicators
from tests.support import brute_force
from tests.support.builders import make_reading, read_rows, table
from tests.support.comparison import to_records, values


def assert_is_near_quantile(estimate, numbers: list, quantile: float) -> None:
    assert estimate in numbers
    assert (
        sum(number < estimate for number in numbers) / len(numbers) <= quantile + 0.01
    )
    assert (
        sum(number <= estimate for number in numbers) / len(numbers) >= quantile - 0.01
    )


def get_week_start(row: dict):
    return row["event_time"].date() - timedelta(days=row["event_time"].weekday())


def test_delay_quantile_rank_error_is_within_one_percent(spark, tables_dir):
    delays = defaultdict(list)
    for row in read_rows(tables_dir, "sensor_readings"):
        for scope in (("all", None), ("site", row["site_id"])):
            delays[scope].append(
                (row["received_at"] - row["event_time"]).total_seconds()
            )
    for row in to_records(
        indicators.approx_ingestion_delay_quantiles(spark, tables_dir)
    ):
        group = delays.pop((row["scope"], row["site_id"]))
        assert row["reading_count"] == len(group)
        for percentile in (50, 95, 99):
            assert_is_near_quantile(
                row[f"p{percentile}_seconds"], group, percentile / 100
            )
    assert not delays


def test_temperature_quantile_rank_error_is_within_one_percent(spark, tables_dir):
    weekly_temperatures = defaultdict(list)
    for row in read_rows(tables_dir, "sensor_readings"):
        if row["temperature_c"] is not None:
            weekly_temperatures[row["machine_id"], get_week_start(row)].append(
                row["temperature_c"]
            )
    for row in to_records(indicators.approx_temperature_quantiles(spark, tables_dir)):
        group = weekly_temperatures.pop((row["machine_id"], row["week_start"]))
        assert (row["reading_count"], row["minimum_c"], row["maximum_c"]) == (
            len(group),
            min(group),
            max(group),
        )
        for col_name, quantile in (("p05_c", 0.05), ("median_c", 0.5), ("p95_c", 0.95)):
            assert_is_near_quantile(row[col_name], group, quantile)
    assert not weekly_temperatures


def test_distinct_counts_are_within_five_percent(spark, tables_dir):
    readings_by_period = defaultdict(list)
    for row in brute_force.evaluate_readings(
        read_rows(tables_dir, "sensor_readings"),
        read_rows(tables_dir, "measurement_rules"),
    ):
        for period in (
            ("day", row["event_time"].date()),
            ("week", get_week_start(row)),
            ("all", None),
        ):
            readings_by_period[period].append(row)
    for row in to_records(indicators.approx_monitored_counts(spark, tables_dir)):
        group = readings_by_period.pop((row["period_kind"], row["period_start"]))
        assert row["reading_count"] == len(group)
        for entity in ("machine", "batch"):
            exact_count = len({reading[f"{entity}_id"] for reading in group} - {None})
            assert row[f"{entity}_estimate"] == pytest.approx(exact_count, rel=0.05)
    assert not readings_by_period


def test_distinct_counts_include_empty_ids_and_exclude_nulls(spark, rules):
    raw_df = table(
        spark,
        "sensor_readings",
        [make_reading(0, 5, batch_id=None), make_reading(86_400, 5, batch_id="")],
    )
    counts_df = monitored_counts(qualify_readings(raw_df, rules))
    assert values(counts_df, "period_kind", "batch_estimate") == [
        ("all", 1),
        ("day", 0),
        ("day", 1),
        ("week", 1),
    ]
