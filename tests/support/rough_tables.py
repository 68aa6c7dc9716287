"""Randomly generated test tables with many ties, nulls, empty strings and boundary values."""

import json
import random
from pathlib import Path

from rimewatch.plans.service_metrics import (
    CONSUMER_LAG,
    FLOW_COUNTERS,
    JOBS,
    LAST_EVENT,
    PROCESSING_BUCKETS,
)
from tests.support import builders
from tests.support.builders import timestamp_at

YEAR = 365 * 86_400
SITES = ["001", "001", "01", "", None]
ZONES = ["Store", "Store", "Store", "", None]
ROOMS = ["CR-1", "CR-1", "CR-1", "DK-é", "cr-2", "FZ-😀", "FZ-￮", "", None]
BATCHES = ["B1", "B1", "B1", "B2", "B3", "B4", "b1", "", None]
STATES = ["RUNNING", "running", "IDLE", "ALARM", "alarm", "", None]
ALARMS = [None, None, None, "", "temp_excursion", "DOOR_AJAR", " "]
TEMPERATURES = [
    None,
    2,
    8,
    5.125,
    4.5,
    8.001,
    1.995,
    9,
    9,
    -9999.999,
    9999.999,
    -273.15,
    58,
    0,
]
RULES = [
    *builders.RULES,
    builders.rule("hvac_cold_room", 8, 2, True, 0),
    builders.rule("open", None, None, True, 2**31 - 1),
    builders.rule("", 3, None, True, -30),
]
TYPES = ["sensor"] * 6 + [rule["machine_type"] for rule in RULES] + ["unruled"]


def write_tables(data_dir: Path, seed: int) -> None:
    """Generate and write all input tables using the given random seed."""
    rng = random.Random(seed)
    profile = [{"term_order": 1, "term_kind": "topic_prefix", "term": "plant/"}]
    tables = {
        "sensor_readings": _generate_readings(rng),
        "capture_journal": _generate_journal_rows(rng),
        "metric_samples": _generate_metric_samples(rng),
        "weather_documents": _generate_weather_documents(rng),
        "capture_runs": _generate_runs(rng),
        "mqtt_frames": _generate_frames(rng),
        "kafka_records": [],
        "door_openings": _generate_door_openings(random.Random(seed)),
        "signal_profile": profile,
        "measurement_rules": RULES,
        "machine_locations": [
            {"machine_id": machine_id, "room_id": rng.choice(ROOMS), "latitude": 0.0}
            for machine_id in ("M0", "M1", "M2", "", "never")
        ],
        "batches": [builders.make_batch(f"B{i}", f"P{i}") for i in (1, 2, 3)]
        + [builders.make_batch("")],
        "products": [
            builders.make_product("P1") | {"product_family": "Vaccines"},
            builders.make_product("P2", 8, 2),
        ],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            builders.append_rows(data_dir, table_name, file_rows)


def _generate_payload(rng: random.Random, seconds: float) -> str:
    choice = rng.choice
    fields = json.loads(
        builders.make_payload(
            seconds,
            choice([*TEMPERATURES, "9.5", round(rng.gauss(5, 2), 2)]),
            machine_id=choice(["M0", "M0", "M1", "M7", "", None]),
            machine_type=choice([*TYPES, None]),
            site_id=choice(SITES),
            zone=choice(ZONES),
            room_id=choice(ROOMS),
            batch_id=choice(BATCHES),
            lot_id=choice(BATCHES),
            state=choice(STATES),
            alarm_code=choice(ALARMS),
            supplier=choice([None, "", "n/a", *"ABCDEFGHIJ"]),
            latitude=choice([0, -0.0, "48.5", "no fix", 48.25, None]),
            vibration_mm_s=choice([4, 3.99, "5", None]),
        )
    )
    return json.dumps(
        {key: value for key, value in fields.items() if rng.random() > 0.05}
    )


def _generate_readings(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    for machine_id in ("M0", "M0", "M0", "M1", "M2", "M3", ""):
        seconds = choice([-900, 0, 80_000])
        dimensions = {}
        for _ in range(120):
            seconds += choice([0, 0, 0.000001, 15, 30, 30, 45, 300, 300.000001, 9_000])
            if not dimensions or rng.random() < 0.15:
                dimensions = {
                    "site_id": choice(SITES),
                    "zone": choice(ZONES),
                    "room_id": choice(ROOMS),
                }
                dimensions |= {
                    "batch_id": choice(BATCHES),
                    "machine_type": choice(TYPES),
                }
            received_seconds = seconds + choice([-7.0005, 0, 0.0005, 1, 899])
            clock_skew = choice([0] * 60 + [-60 * YEAR, 90 * YEAR])
            rows.append(
                builders.make_reading(
                    seconds + clock_skew,
                    choice([*TEMPERATURES, *[round(rng.uniform(2, 8), 3)] * 6]),
                    raw_hash=f"{choice('aZé')}{rng.getrandbits(40):x}",
                    source_event_id=-choice([0, 1, 1, 3]) * 10**12 - rng.randrange(250),
                    received_at=timestamp_at(received_seconds),
                    loaded_at=timestamp_at(
                        received_seconds + choice([-5, 0, 1, 900, 901])
                    ),
                    machine_id=machine_id,
                    state=choice(STATES),
                    alarm_code=choice(ALARMS),
                    humidity_pct=choice([None, *range(40, 60)]),
                    vibration_mm_s=choice([None, -1, 0.5, 2, 4, 999_999.999]),
                    motor_current_a=6,
                    payload_json=_generate_payload(rng, seconds),
                    **dimensions,
                )
            )
    return rows


def _generate_journal_rows(rng: random.Random) -> list[dict]:
    choice = rng.choice
    return [
        builders.make_journal_row(
            17 * i,
            choice(
                [
                    None,
                    "{}",
                    "[1]",
                    '{"cut',
                    *[_generate_payload(rng, 50 * rng.randrange(200))] * 30,
                ]
            ),
            broker=choice(["edge", "other", ""]),
            classification=choice("abc"),
            machine_id=choice(["M2", "", None]),
            supplier=choice(["Noted", "", None]),
        )
        for i in range(400)
    ]


def _generate_metric_samples(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    buckets = ("0.1", "1", "1.0", "5e0", "+Inf", "slow")
    counters = [
        (metric, labels)
        for metric in FLOW_COUNTERS.values()
        for labels in ("", 'a="b"')
    ]
    counters += [(PROCESSING_BUCKETS, f'le="{bound}"') for bound in buckets]
    gauges = {
        ("up", ""): [0, 1, 1],
        (CONSUMER_LAG, 'partition="0"'): [0, 100, 101],
        (CONSUMER_LAG, 'partition="1"'): [0, 99, 500],
        (LAST_EVENT, 'component="bridge"'): [-3, 120, 120.001, 400],
        (LAST_EVENT, ""): [0, 0, 500],
    }
    for site, job in ((site, job) for site in ("001", "") for job in JOBS):
        for metric, labels in rng.sample([*counters, *gauges], 22):
            seconds, base_value = 3_000, 0
            for _ in range(40):
                seconds += choice([15, 15, 15, 15, 30, 60, 300])
                if (metric, labels) not in gauges:
                    base_value = choice(
                        [base_value] * 12
                        + [base_value + 1, base_value + 20, base_value + 0.5, 0, 2]
                    )
                elif rng.random() < 0.25:
                    base_value = choice(gauges[metric, labels])
                value = (
                    timestamp_at(seconds).timestamp() - base_value
                    if metric == LAST_EVENT
                    else base_value
                )
                value = choice([value] * 30 + [None, float("nan"), float("inf")])
                sample = builders.sample(
                    seconds, metric, value, labels, site_id=site, job_name=job
                )
                rows += [sample] * choice([1, 1, 1, 2])
    return rows


def _generate_weather_documents(rng: random.Random) -> list[dict]:
    choice = rng.choice
    return [
        builders.make_weather_document(
            str(i),
            3_600 * rng.randrange(40),
            choice([None, 5_000, *range(-5, 20)]),
            site_id=choice(SITES),
            payload_hash=choice([None, *map(str, range(90))]),
            fetched_at=timestamp_at(choice([0, 60])).isoformat(),
        )
        for i in range(120)
    ]


def _generate_runs(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    for run_id in range(40):
        start = 21_600 * rng.randrange(-20, 20)
        duration = choice([None, -1, 0, 0.000001, 21_600, 21_600, 200_000])
        rows.append(
            {
                "id": run_id,
                "started_at_utc": timestamp_at(start),
                "ended_at_utc": (
                    None if duration is None else timestamp_at(start + duration)
                ),
                "broker": choice(["edge", ""]),
                "topics": "[]",
                "duration_seconds": 60,
                "status": choice(["finished", "finished", "Running", "running "]),
            }
        )
    return rows


def _generate_door_openings(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    for _ in range(150):
        start = 600 * rng.randrange(-12, 12)
        duration = choice([None, -1, 0, 0.000001, 600, 600, 900, 3_600, 100_000])
        rows.append(
            {
                "site_id": choice(SITES),
                "zone": choice(ZONES),
                "room_id": choice(ROOMS[:5] + [None]),
                "opened_at": timestamp_at(start),
                "closed_at": (
                    None if duration is None else timestamp_at(start + duration)
                ),
            }
        )
    return [row | {"opening_id": i} for i, row in enumerate(rows + rows[:20])]


def _generate_frames(rng: random.Random) -> list[dict]:
    choice = rng.choice
    return [
        builders.make_frame(
            frame_id,
            choice(
                [
                    b"",
                    b"\xff",
                    "null",
                    *(_generate_payload(random.Random(seed), 0) for seed in range(12)),
                ]
            ),
            choice(["plant/production/1", "plant/production/2", "office"]),
            run_id=choice([0, 1, 2, 99]),
            received_at=timestamp_at(1_800 * rng.randrange(-3, 3)),
            broker_alias=choice(["edge", ""]),
        )
        for frame_id in range(150)
    ]
