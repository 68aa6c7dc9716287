"""Test queries on the small fixture tables against hand-calculated results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.support.builders import timestamp_at, make_payload
from tests.support.comparison import assert_same_rows
from tests.support.results import running
from tests.support.small_tables import (
    FREEZER,
    LAST_MONDAY,
    MONDAY,
    ROOM,
    SUNDAY,
    TUESDAY,
)


def mean_kinetic_temperature(*temperatures: float) -> float:
    rates = [math.exp(-10_000 / (celsius + 273.15)) for celsius in temperatures]
    return -10_000 / math.log(sum(rates) / len(rates)) - 273.15


EXPECTED = {
    "excursion_audit_trail": [
        (
            "a2",
            1,
            "M1",
            ROOM,
            "B1",
            "P1",
            timestamp_at(30),
            timestamp_at(0),
            timestamp_at(60),
            True,
            1,
            1,
            0.5,
        ),
        (
            "a3",
            1,
            "M1",
            ROOM,
            "B1",
            "P1",
            timestamp_at(60),
            timestamp_at(30),
            timestamp_at(60),
            False,
            1,
            2.5,
            0,
        ),
        (
            "a4",
            1,
            "M1",
            ROOM,
            "B2",
            "P2",
            timestamp_at(60),
            timestamp_at(60),
            timestamp_at(361),
            False,
            1,
            1,
            0.5,
        ),
        (
            "a5",
            1,
            "M1",
            ROOM,
            "B2",
            "P2",
            timestamp_at(361),
            timestamp_at(60),
            timestamp_at(376),
            True,
            2,
            1,
            0.25,
        ),
        (
            "b1",
            1,
            "M2",
            None,
            None,
            None,
            timestamp_at(-120),
            None,
            timestamp_at(120),
            True,
            1,
            4,
            0.5,
        ),
        (
            "b2",
            1,
            "M2",
            None,
            None,
            None,
            timestamp_at(120),
            timestamp_at(-120),
            timestamp_at(150),
            False,
            1,
            3,
            0.5,
        ),
    ],
    "excursion_counts_daily": [(SUNDAY, None, 1, 1, 1), (MONDAY, "Store", 3, 2, 1)],
    "excursion_duration_weekly": [
        (LAST_MONDAY, None, 1, 4, 4, 4),
        (MONDAY, "Store", 3, 0, 0.5 / 3, 0.5),
    ],
    "exposed_batch_rate": [(MONDAY, "Vaccines", 2, 1, 50), (MONDAY, None, 1, 1, 100)],
    "alert_levels": [
        ("M1", MONDAY, "investigate", 2),
        ("M1", MONDAY, "watch", 1),
        ("M1", MONDAY, "data_quality", 1),
        ("M2", SUNDAY, "investigate", 1),
    ],
    "sensor_supervision": [
        ("M1", 6, 1, 1, 3, 2, 0.5 / 3),
        ("M2", 3, 0, 1, 1, 0, 4),
        ("M3", 2, 1, 1, 0, 0, None),
        ("M4", 1, 1, 1, 0, 0, None),
    ],
    "conformity_by_grain": [
        ("batch", "B1", 3, 1, 33.33, 2.5),
        ("batch", "B2", 2, 0, 0, 1),
        *(("batch", batch_id, 1, 1, 100, 0) for batch_id in ("unknown", "B3", "")),
        ("room", ROOM, 6, 2, 33.33, 2.5),
        ("room", FREEZER, 2, 2, 100, 0),
        ("site", "001", 8, 4, 50, 2.5),
        *((grain, None, 3, 1, 33.33, 4) for grain in ("batch", "room", "site")),
    ],
    "daily_status_breakdown": [
        (MONDAY, "Store", ROOM, f"24/03/2025 | {ROOM}", 16.67, 50, 33.33),
        (MONDAY, "Store", FREEZER, f"24/03/2025 | {FREEZER}", 0, 0, 100),
        (SUNDAY, None, None, None, 0, 100, 0),
        (MONDAY, None, None, None, 0, 50, 50),
    ],
    "daily_paths_reconciliation": [
        (MONDAY, "Store", ROOM, 6, 2, 6, 2, "equal"),
        (MONDAY, "Store", FREEZER, None, None, 2, 2, "mart_only"),
        (SUNDAY, None, None, 1, 0, 1, 0, "equal"),
        (MONDAY, None, None, 1, 0, 2, 1, "different"),
    ],
    "room_threshold_series": [
        (ROOM, 1, "a1", timestamp_at(0), 8, 2, 8),
        (ROOM, 2, "a2", timestamp_at(30), 9, 2, 8),
        (ROOM, 3, "a3", timestamp_at(60), 10.5, 2, 8),
        (ROOM, 4, "a4", timestamp_at(60), 1, 2, 8),
        (ROOM, 5, "a5", timestamp_at(361), 9, 2, 8),
        (ROOM, 6, "a6", timestamp_at(376), 2, 2, 8),
        (FREEZER, 1, "c1", timestamp_at(17), -70, None, -60),
        (FREEZER, 2, "c2", timestamp_at(77), -60, None, -60),
    ],
    "out_of_range_readings": [
        (
            "a5",
            1,
            timestamp_at(361),
            ROOM,
            "M1",
            "B2",
            9,
            "TOO_HOT",
            1,
            "TEMP_EXCURSION",
        ),
        ("b2", 2, timestamp_at(120), None, "M2", None, 11, "TOO_HOT", 3, None),
        ("a4", 3, timestamp_at(60), ROOM, "M1", "B2", 1, "TOO_COLD", 1, None),
        ("a3", 4, timestamp_at(60), ROOM, "M1", "B1", 10.5, "TOO_HOT", 2.5, None),
        ("a2", 5, timestamp_at(30), ROOM, "M1", "B1", 9, "TOO_HOT", 1, None),
        ("b1", 6, timestamp_at(-120), None, "M2", None, 12, "TOO_HOT", 4, None),
    ],
    "room_range_state": [
        (ROOM, 1, 2, 10.5, 2, 8, "Dans la plage"),
        (FREEZER, -70, -60, -60, 18, 24, "Alerte"),
        ("cr-2", 24, 24, 24, 18, 24, "Dans la plage"),
    ],
    "room_mosaic": [("001", 2, None, -60, None, None, None), ("2", *[None] * 6)],
    "threshold_reference_coverage": [
        ("001", 8, 0, 8, 6, 75, False),
        (None, 3, 0, 3, 3, 100, True),
        ("2", 1, 1, 0, 0, None, None),
    ],
    "batch_join_coverage": [
        ("001", MONDAY, 8, 6, 1, 1, 75, False),
        (None, SUNDAY, 1, 0, 1, 0, 0, False),
        (None, MONDAY, 2, 0, 2, 0, 0, False),
    ],
    "availability_delay_daily": [
        ("001", MONDAY, timestamp_at(377), timestamp_at(1_277), 15, True, 0),
        (None, SUNDAY, timestamp_at(-119), timestamp_at(9_000), 9_119 / 60, False, 1),
        (None, MONDAY, timestamp_at(148), timestamp_at(152), 4 / 60, True, 0),
        ("2", MONDAY, timestamp_at(77), timestamp_at(78), 1 / 60, True, 0),
    ],
    "silent_sensors": [
        ("M4", False, None, timestamp_at(76), 301),
        ("never", True, "unused", None, None),
    ],
    "product_threshold_status": [
        ("a1", timestamp_at(0), "M1", "B1", "P1", 8, 2, 9, "OK"),
        ("a2", timestamp_at(30), "M1", "B1", "P1", 9, 2, 9, "OK"),
        ("a3", timestamp_at(60), "M1", "B1", "P1", 10.5, 2, 9, "TOO_HOT"),
        ("a4", timestamp_at(60), "M1", "B2", "P2", 1, 8, 2, "TOO_COLD"),
        ("a5", timestamp_at(361), "M1", "B2", "P2", 9, 8, 2, "TOO_HOT"),
        ("c1", timestamp_at(17), "M3", "B3", "P1", -70, 2, 9, "TOO_COLD"),
        ("d1", timestamp_at(76), "M4", "B1", "P1", 24, 2, 9, "TOO_HOT"),
    ],
    "in_transit_batches": [
        ("B1", "P1", "Serum", 2, 9, date(2026, 1, 1)),
        ("B2", "P2", "Serum", 8, 2, date(2026, 1, 1)),
    ],
    # B1 is covered from 0 to 140 and from 740 to 800 seconds, and out of range from 60 to 140.
    "batch_thermal_dossier": [
        (
            "B1",
            "P1",
            3,
            2,
            200 / 60,
            80 / 60,
            timestamp_at(60),
            10,
            mean_kinetic_temperature(8, 9, 10.5, 9.01, 5),
        ),
        (
            "B2",
            "P2",
            2,
            0,
            1,
            1,
            timestamp_at(60),
            271 / 60,
            mean_kinetic_temperature(1, 9),
        ),
        ("B3", "P1", 1, 0, 1, 1, timestamp_at(17), 0, -70),
        ("B5", "P1", 0, 0, 0, 0, None, None, None),
    ],
    # The as-of time is 12,600 seconds, one hour after the delayed load of b1.
    "load_outage_watch": [
        (
            "platform",
            None,
            timestamp_at(1_277),
            timestamp_at(9_000),
            7_723,
            "error",
            1,
            "loading_delayed",
        ),
        (
            "platform",
            None,
            timestamp_at(9_000),
            None,
            3_600,
            "warn",
            0,
            "collection_stopped",
        ),
        (
            "site",
            None,
            timestamp_at(152),
            timestamp_at(9_000),
            8_848,
            "error",
            1,
            "loading_delayed",
        ),
        (
            "site",
            None,
            timestamp_at(9_000),
            None,
            3_600,
            "warn",
            0,
            "collection_stopped",
        ),
        (
            "site",
            "001",
            timestamp_at(1_277),
            None,
            11_323,
            "error",
            0,
            "collection_stopped",
        ),
        ("site", "2", timestamp_at(78), None, 12_522, "error", 0, "collection_stopped"),
    ],
    "room_contingency": [("A", 55, 2, 200 / 57), ("unused", 0, 0, None)],
    "fisher_room_pairs": [
        ("001", "A", "B", 2, 55, 0, 62, 200 / 57, None, 1596 / 7021, False)
    ],
    "machine_summary": [
        ("M1", "sensor", "storage", 57, 2, 5, 8.5, timestamp_at(0), timestamp_at(56)),
        ("M2", "sensor", "storage", 62, 5, 5, 5, timestamp_at(100), timestamp_at(161)),
        (
            None,
            None,
            None,
            2,
            None,
            None,
            None,
            timestamp_at(3_599),
            timestamp_at(3_600),
        ),
    ],
    "machine_event_gaps": [
        (0, "M1", timestamp_at(0), None),
        *((n, "M1", timestamp_at(0), 0) for n in range(1, 55)),
        (55, "M1", timestamp_at(10), 10),
        (56, "M1", timestamp_at(40), 30),
        (100, "M2", timestamp_at(0), None),
        *((n, "M2", timestamp_at(0), 0) for n in range(101, 162)),
    ],
    "journal_events_per_hour": [(timestamp_at(0), 120), (timestamp_at(3_600), 1)],
    "live_map_snapshot": [
        (
            "M1",
            56,
            timestamp_at(56),
            "A",
            48.5,
            2.25,
            None,
            "alarm",
            121,
            1,
            "last named",
        ),
        (
            "M2",
            161,
            timestamp_at(161),
            "B",
            None,
            None,
            5,
            "normal",
            121,
            1,
            "last named",
        ),
        (
            "noted",
            3_599,
            timestamp_at(3_599),
            None,
            None,
            None,
            None,
            "normal",
            121,
            1,
            "last named",
        ),
    ],
    "stale_capture_runs": [
        (2, "edge", timestamp_at(0), None, 60, "finished", True, False),
        (3, "edge", timestamp_at(0), timestamp_at(60), 60, "Running", False, True),
    ],
    "duplicate_event_rate": [
        ("edge", MONDAY, 8, 1, 12.5, False),
        ("other", TUESDAY, 1, 1, 100, False),
    ],
    "ingest_service_metrics": [
        ("bridge", "mqtt_messages_received_total", "", 5),
        ("bridge", "kafka_messages_published_total", "", 4),
        ("bridge", "bridge_messages_rejected_total", 'reason="invalid_json"', 0),
        (
            "bridge",
            "bridge_messages_rejected_total",
            'reason="missing_required_field"',
            1,
        ),
        ("bridge", "kafka_delivery_errors_total", "", 0),
        ("consumer", "kafka_messages_consumed_total", "", 4),
        ("consumer", "rows_inserted_total", "", 2),
        ("consumer", "duplicates_total", "", 1),
        ("consumer", "dlq_messages_total", 'reason="validation"', 0),
        ("consumer", "dlq_messages_total", 'reason="type_violation"', 1),
        ("consumer", "consumer_errors_total", 'stage="poll"', 0),
        ("consumer", "consumer_errors_total", 'stage="store"', 0),
        ("consumer", "message_processing_seconds_bucket", 'le="+Inf"', 4),
    ],
    "weather_latest_document": [
        (
            "001",
            "weather_c.json",
            timestamp_at(3_661),
            "hash-a",
            True,
            timestamp_at(60),
            timestamp_at(0),
            4.5,
        ),
        ("002", "weather_d.json", timestamp_at(61), None, False, None, None, None),
    ],
    "weather_snapshot_history": [
        ("001", timestamp_at(3_660), "hash-b", timestamp_at(3_600), 6, None, 1),
        ("001", timestamp_at(60), "hash-a", timestamp_at(0), 4.5, None, 2),
    ],
    "component_freshness": [
        ("001", "bridge", 120, 90, False),
        ("001", None, 120.001, -679.999, True),
    ],
    # The lag alert fires exactly when the outage alert resolves, so they merge into one incident.
    "incident_report": [
        ("001", timestamp_at(32), timestamp_at(361), 2, "component_down", "consumer")
        + (["component_down", "consumer_lag_high"], "critical", timestamp_at(19), 4, 3),
        ("001", timestamp_at(400), None, 1, "dead_letter_activity", "consumer")
        + (["dead_letter_activity"], "warning", timestamp_at(363), 0, 0),
    ],
    "door_excursion_overlap": [
        ("a2", "M1", ROOM, timestamp_at(30), 5.5, 0.25),
        ("a4", "M1", ROOM, timestamp_at(60), 5.75, 0),
        ("a5", "M1", ROOM, timestamp_at(361), 284 / 60, 0),
        ("b1", "M2", None, timestamp_at(-120), None, None),
    ],
    "door_open_minutes": [
        ("001", None, timestamp_at(-3_600), 1, 0, 5),
        ("001", None, timestamp_at(0), 3, 0, 11.75),
        ("001", None, timestamp_at(3_600), 0, 1, 60),
        ("001", None, timestamp_at(7_200), 0, 0, 60),
        ("001", None, timestamp_at(14_400), 0, 1, 0),
    ],
}


def normalize_numbers(column_names: list[str], row) -> dict:
    """Return the row as a dict, with integers and decimals cast to float for comparison."""
    normalized_values = (
        float(value) if type(value) in (int, Decimal) else value for value in row
    )
    return dict(zip(column_names, normalized_values, strict=True))


@pytest.fixture(scope="module")
def results(spark, small_dir):
    with running(spark, small_dir, [*EXPECTED, "journal_recent_events"]) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    actual = results[name].result()
    assert_same_rows(
        [
            normalize_numbers(actual.column_names, row.values())
            for row in actual.to_pylist()
        ],
        [normalize_numbers(actual.column_names, row) for row in EXPECTED[name]],
    )


def test_recent_events_returns_latest_eight_messages_with_payload_sizes(results):
    actual = results["journal_recent_events"].result().to_pylist()
    payload_size = len(make_payload(0, 5, machine_id="M2", room_id="B"))
    assert [(row["id"], row["payload_bytes"]) for row in actual] == [
        (3_600, None),
        (3_599, 7),
        *((row_id, payload_size) for row_id in range(161, 155, -1)),
    ]
    assert "room_id: B | temperature_c: 5°C" in actual[2]["summary"]
