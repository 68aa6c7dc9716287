"""Synthetic test tables small enough to compute the expected results by hand.

Sensors must stay within 2 to 8 degrees and report every 30 seconds. The data has four episodes:

- M1, run 1: a2 and a3 in batch B1, confirmed, lasting 30 seconds; then a4 alone in batch B2.
- M1, run 2: a5 alone in batch B2, after a 301-second gap, confirmed by its alarm.
- M2, run 1: b1 and b2, from Sunday into Monday, four minutes, with null site, zone, room and batch.
"""

from datetime import date
from pathlib import Path

from rimewatch.plans.service_metrics import CONSUMER_LAG, FLOW_COUNTERS, LAST_EVENT
from tests.support import builders
from tests.support.builders import (
    timestamp_at,
    make_frame,
    make_journal_row,
    make_logger_payload,
    make_payload,
    sample,
)

LAST_MONDAY, SUNDAY, MONDAY, TUESDAY = (date(2025, 3, day) for day in (17, 23, 24, 25))
ROOM, FREEZER = "CR-001-1", "FZ-001-1"
NULL_LOCATION_FIELDS = dict.fromkeys(("site_id", "zone", "room_id", "batch_id"))
FREEZER_FIELDS = {"machine_id": "M3", "machine_type": "cryo", "room_id": FREEZER}
TRANSPORT_TOPIC = "plant/transport/1"


def reading(
    raw_hash: str, seconds: float, temperature: float | None, **overrides
) -> dict:
    payload_fields = {
        name: value for name, value in overrides.items() if not name.endswith("_at")
    }
    payload = make_payload(seconds, temperature, **payload_fields)
    return builders.make_reading(
        seconds, temperature, raw_hash=raw_hash, payload_json=payload, **overrides
    )


def run(run_id: int, status: str, end_seconds: float | None) -> dict:
    time_fields = {
        "started_at_utc": timestamp_at(0),
        "ended_at_utc": end_seconds and timestamp_at(end_seconds),
        "duration_seconds": 60,
    }
    return {
        "id": run_id,
        "broker": "edge",
        "topics": "[]",
        "status": status,
        **time_fields,
    }


def make_door_opening(
    opening_id: int,
    room_id: str | None,
    opened_seconds: float,
    closed_seconds: float | None,
) -> dict:
    time_fields = {
        "opened_at": timestamp_at(opened_seconds),
        "closed_at": closed_seconds and timestamp_at(closed_seconds),
    }
    return {
        "opening_id": opening_id,
        "site_id": "001",
        "zone": None,
        "room_id": room_id,
        **time_fields,
    }


TABLES = {
    "measurement_rules": builders.RULES,
    "sensor_readings": [
        reading("a1", 0, 8),
        reading("a2", 30, 9),
        reading("a3", 60, 10.5, alarm_code=""),
        reading("a4", 60, 1, batch_id="B2"),
        reading("a5", 361, 9, batch_id="B2", alarm_code="temp_excursion"),
        reading("a6", 376, 2, batch_id="unknown", loaded_at=timestamp_at(1_277)),
        reading(
            "b1",
            -120,
            12,
            machine_id="M2",
            loaded_at=timestamp_at(9_000),
            **NULL_LOCATION_FIELDS,
        ),
        reading("b2", 120, 11, machine_id="M2", **NULL_LOCATION_FIELDS),
        reading(
            "b3",
            150,
            None,
            machine_id="M2",
            received_at=timestamp_at(148),
            **NULL_LOCATION_FIELDS,
        ),
        reading("c1", 17, -70, batch_id="B3", **FREEZER_FIELDS),
        reading("c2", 77, -60, batch_id="", **FREEZER_FIELDS),
        reading(
            "d1",
            76,
            24,
            machine_id="M4",
            machine_type="oven",
            site_id="2",
            room_id="cr-2",
        ),
    ],
    "batches": [
        builders.make_batch("B1"),
        builders.make_batch("B2", "P2"),
        builders.make_batch("B3", "P1", status="in_transit"),
        builders.make_batch("B4", "unknown"),
        builders.make_batch("B5", status="STORED"),
    ],
    "products": [
        builders.make_product("P1", 2, 9) | {"product_family": "Vaccines"},
        builders.make_product("P2", 8, 2),
    ],
    "machine_locations": [
        {"machine_id": "M1", "room_id": "A", "latitude": 48.5, "longitude": 2.25},
        {"machine_id": "M3", "room_id": "A"},
        {"machine_id": "never", "room_id": "unused"},
    ],
    "capture_journal": [
        *(
            make_journal_row(n, make_payload(0, 2 if n < 28 else 8, room_id="A"))
            for n in range(55)
        ),
        make_journal_row(55, make_payload(10, 8.5, room_id="A")),
        make_journal_row(56, make_payload(40, "5", room_id="A", state="ALARM")),
        *(
            make_journal_row(n, make_payload(0, 5, machine_id="M2", room_id="B"))
            for n in range(100, 162)
        ),
        make_journal_row(3_599, "cut off", broker="last named", machine_id="noted"),
        make_journal_row(3_600, None, broker=""),
    ],
    "capture_runs": [
        run(1, "finished", 60),
        run(2, "finished", None),
        run(3, "Running", 60),
        run(4, "running ", 60),
    ],
    "signal_profile": [
        {"term_order": 1, "term_kind": "topic_prefix", "term": "plant/production/"}
    ],
    "mqtt_frames": [
        make_frame(1, make_payload(0)),
        make_frame(
            2, make_payload(0), broker_alias="other", received_at=timestamp_at(86_400)
        ),
        make_frame(3, make_payload(0), "plant/production/2"),
        make_frame(4, make_payload(1, "ERR")),
        make_frame(5, "{}"),
        make_frame(6, make_logger_payload(80, 9.01), TRANSPORT_TOPIC),
        make_frame(7, make_logger_payload(80, 9.01), TRANSPORT_TOPIC),
        make_frame(8, make_logger_payload(740, 5), TRANSPORT_TOPIC),
        make_frame(9, make_logger_payload(900, -273.15), TRANSPORT_TOPIC),
    ],
    "weather_documents": [
        builders.make_weather_document("a", 0, 4.5),
        builders.make_weather_document("b", 3_600, 6),
        builders.make_weather_document("c", 3_600, 7, payload_hash="hash-a"),
        builders.make_weather_document("d", 0, 1, site_id="002", payload_hash=None),
    ],
    "metric_samples": [
        sample(100, LAST_EVENT, timestamp_at(10).timestamp(), 'component="bridge"'),
        sample(200, LAST_EVENT, timestamp_at(880).timestamp(), 'component="bridge"'),
        sample(200, LAST_EVENT, timestamp_at(879.999).timestamp()),
        sample(1_000, LAST_EVENT, None, 'component="stopped"'),
        *(sample(seconds, "up", float(seconds == 77)) for seconds in (-28, 32, 77)),
        *(sample(seconds, CONSUMER_LAG, 101) for seconds in (-43, 77)),
        sample(361, CONSUMER_LAG, 100),
        *(
            sample(seconds, FLOW_COUNTERS["dead_letters"], seconds)
            for seconds in (0, 400)
        ),
    ],
    "door_openings": [
        make_door_opening(1, ROOM, 3_000, 3_300),
        make_door_opening(2, ROOM, 3_000, 3_300),
        make_door_opening(3, ROOM, 3_240, 10_800),
        make_door_opening(4, None, 3_540, 3_600),
        make_door_opening(5, ROOM, 3_600, None),
        make_door_opening(6, ROOM, 14_400, 14_400),
        make_door_opening(7, ROOM, -300, 45),
    ],
}


def write_tables(data_dir: Path) -> None:
    """Write the input tables defined in TABLES."""
    for table_name, rows in TABLES.items():
        builders.append_rows(data_dir, table_name, rows)
