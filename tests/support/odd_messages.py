"""Synthetic malformed and edge-case messages for tests."""

import json
from pathlib import Path

from tests.support import builders
from tests.support.builders import make_envelope, make_logger_payload, make_payload


def with_members(document: str, members: str) -> str:
    """Append `members` verbatim to a serialized JSON object."""
    return f"{document[:-1]}, {members}}}"


NOT_JSON = [
    "",
    " ",
    "alive 17",
    make_payload()[:60],
    make_payload()[:-1],
    make_payload() + " EOT",
    make_payload() + make_payload(),
    make_payload() + "," + make_payload(),
    make_payload() + ',{"end":"1"}]}',
    make_payload() + '],"items":[' + make_payload(),
    make_payload().replace('"', "'"),
    "\ufeff" + make_payload(),
    with_members(make_payload(), ""),
    with_members(make_payload(), '"rpm": NaN'),
    with_members(make_payload(), '"unread": -Infinity'),
    with_members(make_payload(), '"rpm": 012'),
    with_members(make_payload(), '"rpm": 1.'),
    with_members(make_payload(), '"rpm": +1'),
    with_members(make_payload(), "7: 1"),
    with_members(make_payload(), '"zone": "a\\q,"state": "IDLE"'),
    with_members(make_payload(), '"unread": "a\\q"'),
    with_members(make_payload(), '"unread": "line\nbreak"'),
    with_members(make_payload(), '"rpm": 1 /* note */'),
]
NOT_OBJECTS = [
    "null",
    "17",
    '""',
    '"text"',
    "true",
    "[]",
    f"[{make_payload()}]",
    json.dumps(make_payload()),
]
EDGE_CASE_OBJECTS = [
    "{}",
    " {\n} ",
    '{"on": true}',
    '{"asset_id": "A7", "machine_type": "sensor", "lot_id": "B1", "batch_id": ""}',
    '{"Timestamp": "2025-03-24T00:00:00Z", "machine_id": "M1", "machine_type": "sensor"}',
    f'{{"device": {make_payload()}}}',
    f"\r\n{json.dumps(json.loads(make_payload(1)), indent=2)}\t\n",
    *(
        make_payload(timestamp=text)
        for text in (None, "", "now", "2025-03-24", "2025-02-30T00:00:00Z")
    ),
    *(
        make_payload(timestamp=f"2025-03-24T{text}")
        for text in ("23:30", "23:30Z", "25:00:00", "1:2:3")
    ),
    *(
        make_payload(timestamp=f"2025-03-24T23:30:00{suffix}")
        for suffix in ("", ".5-03:30", "+0530", "+02")
    ),
    *(
        make_payload(machine_id=value)
        for value in (None, "", 7, True, " M1", {"id": 1}, ["M1"])
    ),
    *(make_payload(machine_type=value) for value in (None, "", "Sensor", "dryer")),
    *(
        make_payload(2, value)
        for value in (None, "9.5", "4,5", "ERR", "", "NaN", True, [9], {"c": 9})
    ),
    *(
        make_payload(3, value)
        for value in (2, 8, 8.0005, -0.0005, 9999.9994, 9999.9995, 1e-7, 1e25)
    ),
    *(make_payload(4, rpm=value) for value in (12.5, -12.5, "7", 2**31 - 1, 2**31)),
    *(make_payload(5, cycle_count=value) for value in (2**63 - 1, 2**63, 1e3)),
    make_payload(
        6, zone='say "hi" \\" ', supplier="Élodax 😀", state="\u0000", alarm_code=""
    ),
    make_payload(
        7,
        note="x" * 40_000 + '"' * 4_000,
        device={"machine_type": "dryer", "zone": None},
    ),
    with_members(
        make_payload(8), '"temperature_c": 9.50, "site_id": 1.50, "batch_id": 1E3'
    ),
    with_members(
        make_payload(9),
        '"temperature_c": 1.25e1, "machine_id": null, "machine_id": "M2"',
    ),
    with_members(
        make_payload(10), '"zone": "a\\u0022 b", "st\\u0061te": "IDLE", "room_id": "}{"'
    ),
    with_members(
        make_payload(11),
        '"payload": {"rpm": 3}, "nested": {"empty": {}, "a.b": [{"c": 1}]}',
    ),
    with_members(
        make_payload(12), '"uptime": 123456789012345678901234567890.1234567890'
    ),
    *(
        make_payload(timestamp=text)
        for text in ("20250324T100000Z", "2025-03-24T10:00:00,5Z")
    ),
    *(
        make_payload(timestamp=text)
        for text in ("2025-03-24T10Z", "20250324T0030+0100", "2025-0324T10")
    ),
    *(
        with_members(
            make_payload(13, room_id=f"long {literal}"), f'"temperature_c": {literal}'
        )
        for digits in ("8.00049999999999999", "8.0000000000000001", "4e0001", "1e-2000")
        for literal in (digits, f'"{digits}"')
    ),
    with_members(make_payload(14), '"cycle_count": 9007199254740993.0'),
    *(make_payload(15, value, room_id="cancelling") for value in (1e17, 4.5, -1e17)),
    with_members(make_payload(16, room_id="broken line"), '"note": "a\nb"'),
]
TEXTS = [
    make_payload(),
    make_payload(20, 9.0),
    make_payload(50, 9.5),
    *NOT_JSON,
    *NOT_OBJECTS,
    *EDGE_CASE_OBJECTS,
]
NOT_UTF8 = [
    b"\xff\xfe\x00boot",
    make_payload(13, zone="#").encode().replace(b"#", b"d\xe9g\xed\xa0\x80"),
]

LOGGER_TEXTS = [
    make_logger_payload(),
    json.dumps(
        dict(reversed(json.loads(make_logger_payload()).items())), separators=(",", ":")
    ),
    *(
        make_logger_payload(1, value)
        for value in (8.004, 8.005, 1.994, "9.1", None, 999.995, "warm")
    ),
    *(make_logger_payload(2, batch_id=value) for value in ("B2", "B3", "b1", "", None)),
    make_logger_payload(3, timestamp="clock not set"),
    make_logger_payload(4, battery_pct=1000),
    make_logger_payload(
        5,
        humidity_pct=None,
        carrier={"name": "Côte 😀\x7f", "legs": [2, {"b": 1, "a": 0}]},
    ),
    with_members(make_logger_payload(6), '"humidity_pct": 40.50, "battery_pct": 9E1'),
    *(
        make_logger_payload(7, None, temperature=41.0009, unit=unit)
        for unit in ("f", "K", "c", "raw", None)
    ),
    *(
        make_logger_payload(8, None, temperature=value, unit="F")
        for value in (31.9991, "-40", 18032, "x")
    ),
    make_logger_payload(9, 4, temperature=100, unit="F"),
    with_members(make_logger_payload(10), '"temperature_c": 8.00499999999999999'),
    make_logger_payload()[:-1],
    "[]",
]


def write_tables(data_dir: Path) -> None:
    """Write input tables with the test messages as MQTT frames, Kafka records and journal rows."""
    payloads = [*TEXTS, *NOT_UTF8]
    messages = [(payload, "plant/production/1") for payload in payloads + payloads[:3]]
    messages += [(text, "plant/transport/1") for text in LOGGER_TEXTS]
    messages += [
        (make_logger_payload(), "plant/transport/2"),
        (make_payload(), "Plant/production/1"),
    ]
    frames = [builders.make_frame(i, *message) for i, message in enumerate(messages)]

    record_values = [make_envelope(f"hash-{i}", text) for i, text in enumerate(TEXTS)]
    envelope_fields = json.loads(make_envelope("", "0"))
    record_values += [
        make_envelope(f"without-{key}", make_payload(), without=[key])
        for key in envelope_fields
    ]
    record_values += [
        make_envelope(
            **{"raw_hash": f"null-{key}", key: None}, payload_text=make_payload()
        )
        for key in envelope_fields
    ]
    record_values += [
        make_envelope("stored", make_payload()),
        make_envelope("hash-0", make_payload(99)),
        make_envelope("odd-qos", make_payload(), mqtt_qos=40_000),
        make_envelope("odd-flag", make_payload(), mqtt_retained="yes"),
        make_envelope("numeric-broker", make_payload(), broker_alias=4.5),
        with_members(
            make_envelope("payload-first", make_payload()), '"x\\"payload": {"a": 1}'
        ),
        '{"raw_hash": "no-payload", "received_at": null, "mqtt_topic": null}',
        *NOT_OBJECTS,
        *NOT_UTF8,
        None,
    ]
    kafka_records = [
        builders.make_kafka_record(i, value, partition=i % 3)
        for i, value in enumerate(record_values)
    ]
    kafka_records += [
        builders.make_kafka_record(
            offset, make_envelope(f"at-{offset}", make_payload())
        )
        for offset in (-1, 2**63 - 1)
    ]
    kafka_records += kafka_records[:6]

    journal_rows = [
        builders.make_journal_row(
            2 * i + has_metadata,
            text,
            machine_id="N1" * has_metadata,
            supplier="Noted" * has_metadata,
        )
        for i, text in enumerate([*TEXTS, None])
        for has_metadata in (0, 1)
    ]
    terms = {
        "topic_prefix": ["plant/production/", "plant/transport/"],
        "keyword": ["Sensor", "alive"],
        "signal_field": ["temperature_c", "lot_id"],
        "supplier": ["Boot", "Store", "Tor"],
    }
    profile = [
        {"term_kind": kind, "term": term} for kind in terms for term in terms[kind]
    ]
    tables = {
        "mqtt_frames": frames,
        "kafka_records": kafka_records,
        "capture_journal": [
            *journal_rows,
            builders.make_journal_row(9_999, make_payload(), raw_hash="stored"),
        ],
        "sensor_readings": [
            builders.make_reading(0, 5, raw_hash="stored"),
            *(
                builders.make_reading(i // 2, 5, raw_hash=f"é{-i}", payload_json=text)
                for i, text in enumerate(TEXTS)
            ),
        ],
        "signal_profile": [{"term_order": i} | term for i, term in enumerate(profile)],
        "batches": [
            builders.make_batch("B1"),
            builders.make_batch("B2", status="STORED"),
            builders.make_batch("B3", "P9"),
        ],
        "products": [builders.make_product("P1")],
        "measurement_rules": builders.RULES,
        "weather_documents": [
            {
                "file_name": f"weather_{i}.json",
                "modified_at": builders.timestamp_at(i),
                "document_text": f'{{"payload": {text}, "site_id": 1.50}}',
            }
            for i, text in enumerate(TEXTS + LOGGER_TEXTS)
        ],
    }
    for table_name, rows in tables.items():
        builders.append_rows(data_dir, table_name, rows)
