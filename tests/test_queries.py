"""Test the named queries against their SQL and brute-force reference implementations."""

import json

import pytest

from rimewatch.queries.registry import has_sql, get_named_queries
from tests.support import brute_force, odd_messages
from tests.support.builders import read_rows
from tests.support.comparison import (
    assert_matches_brute_force,
    assert_matches_sql,
    to_records,
    values,
)
from tests.support.results import running

SQL_QUERY_NAMES = [name for name in get_named_queries() if has_sql(name)]


def get_selected_queries(request: pytest.FixtureRequest) -> list[str]:
    """Return the query names of the selected tests that use the requesting fixture."""
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return [item.callspec.params["name"] for item in items]


@pytest.fixture(scope="module")
def sample_results(spark, data_dir, request):
    with running(spark, data_dir, get_selected_queries(request)) as results:
        yield results


@pytest.fixture(scope="module")
def rough_results(spark, rough_dir, request):
    with running(spark, rough_dir, get_selected_queries(request)) as results:
        yield results


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd_messages")
    odd_messages.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir, request):
    with running(spark, odd_dir, get_selected_queries(request)) as results:
        yield results


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql(sample_results, data_dir, name):
    result = sample_results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, name, data_dir)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_on_edge_case_rows(rough_results, rough_dir, name):
    assert_matches_sql(rough_results[name].result(), name, rough_dir)


@pytest.mark.parametrize("name", brute_force.QUERIES)
def test_query_matches_brute_force(sample_results, data_dir, name):
    assert_matches_brute_force(sample_results[name].result(), name, data_dir)


@pytest.mark.parametrize("name", brute_force.QUERIES)
def test_query_matches_brute_force_on_edge_case_messages(odd_results, odd_dir, name):
    assert_matches_brute_force(odd_results[name].result(), name, odd_dir)


@pytest.mark.parametrize("name", ["dead_letter_replay"])
def test_replay_accounts_for_every_dead_letter_and_inserts_only_new_hashes(
    odd_results, odd_dir, name
):
    outcomes = to_records(odd_results[name].result())
    dead_letters = brute_force.ingest_dead_letters(odd_dir)
    assert sorted(row["source_offset"] for row in outcomes) == sorted(
        row["source_offset"] for row in dead_letters
    )
    existing_rows = read_rows(
        odd_dir, "sensor_readings"
    ) + brute_force.ingest_envelope_stream(odd_dir)
    repaired_hashes = {row["raw_hash"] for row in outcomes if row["repairs"]}
    inserted_hashes = [
        row["raw_hash"] for row in outcomes if row["outcome"] == "inserted"
    ]
    assert inserted_hashes
    assert sorted(inserted_hashes) == sorted(
        repaired_hashes - {row["raw_hash"] for row in existing_rows}
    )


@pytest.mark.parametrize("name", ["warehouse_failing_rows"])
def test_failing_rows_match_readings_with_unknown_state_or_type(
    rough_results, rough_dir, name
):
    known_types = {
        rule["machine_type"] for rule in read_rows(rough_dir, "measurement_rules")
    }
    expected = []
    for row in read_rows(rough_dir, "sensor_readings"):
        if row["state"] is not None and row["state"].upper() not in (
            "RUNNING",
            "IDLE",
            "ALARM",
        ):
            expected.append(("state", row["raw_hash"]))
        if row["machine_type"] not in known_types:
            expected += [
                ("machine_type", row["raw_hash"]),
                ("measurement_context", row["raw_hash"]),
            ]
    failures = to_records(rough_results[name].result())
    actual = [
        (row["column_name"], json.loads(row["failing_row"])["raw_hash"])
        for row in failures
    ]
    assert actual
    assert sorted(actual) == sorted(expected)


def test_reconciliation_lake_counts_match_daily_metrics_job(spark, odd_dir):
    key_cols = ("observation_date", "zone", "room_id")
    queries = get_named_queries()
    metrics_df = queries["daily_metrics_job"](spark, odd_dir)
    lake_df = queries["daily_paths_reconciliation"](spark, odd_dir).where(
        "lake_eligible > 0"
    )
    totals = values(
        metrics_df.groupBy(*key_cols).sum(
            "eligible_reading_count", "compliant_reading_count"
        ),
        "*",
    )
    assert "broken line" in [row[2] for row in totals]
    assert values(lake_df, *key_cols, "lake_eligible", "lake_compliant") == totals
