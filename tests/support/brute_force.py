"""Row-by-row Python reference implementations of queries that cannot be expressed in SQL.

They share no code with the Spark implementations. Each function in QUERIES is named after its
query, takes the directory of input tables and returns a list of rows.
"""

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import pairwise
from operator import itemgetter

from tests.support.builders import read_rows

NOT_JSON = object()


class Number(str):
    """A JSON number that preserves its original text."""


class Rejected(Exception):
    """Raised when a message fails validation. The argument is the rejection reason."""


def parse(data: bytes | str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        source = data.decode() if isinstance(data, bytes) else data
        return json.loads(
            source, parse_int=Number, parse_float=Number, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return NOT_JSON


def parse_object(data: bytes | str | None) -> dict | None:
    value = parse(data)
    return value if isinstance(value, dict) else None


def canonical(
    value: object, separators: tuple[str, str] = (",", ":"), ascii_only: bool = False
) -> str:
    encode = partial(canonical, separators=separators, ascii_only=ascii_only)
    comma, colon = separators
    if isinstance(value, dict):
        return "{%s}" % comma.join(
            encode(k) + colon + encode(v) for k, v in sorted(value.items())
        )
    if isinstance(value, list):
        return "[%s]" % comma.join(encode(item) for item in value)
    return (
        str(value)
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=ascii_only)
    )


def round_half_up(value: Fraction | Decimal | int, scale: int) -> Decimal:
    unscaled = int(abs(Fraction(value)) * 10**scale + Fraction(1, 2))
    return Decimal(f"{unscaled if value >= 0 else -unscaled}E-{scale}")


def text(value: object) -> str | None:
    if isinstance(value, dict | list):
        raise Rejected("unfit_value")
    return json.dumps(value) if isinstance(value, bool) else value and str(value)


def instant(value: object) -> datetime | None:
    if value is None:
        return None
    try:
        timestamp = datetime.fromisoformat(
            value if re.match(r"[\d-]+T\d\d", text(value)) else ""
        )
    except ValueError:
        raise Rejected("unfit_value") from None
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)


def to_fraction(value: object) -> Fraction:
    if not re.fullmatch(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", text(value) or ""):
        raise Rejected("unfit_value")
    return Fraction(value)


def decimal(value: object, precision: int, scale: int) -> Decimal | None:
    if value is None:
        return None
    result = round_half_up(
        value if isinstance(value, Fraction) else to_fraction(value), scale
    )
    if abs(result) >= 10 ** (precision - scale):
        raise Rejected("unfit_value")
    return result


def parse_integer(value: object, bits: int) -> int | None:
    if value is None:
        return None
    result = int(round_half_up(to_fraction(value), 0))
    if not -(2 ** (bits - 1)) <= result < 2 ** (bits - 1):
        raise Rejected("unfit_value")
    return result


def required(value):
    if value is None:
        raise Rejected("unfit_value")
    return value


def try_convert(converter, *args):
    try:
        return converter(*args)
    except Rejected:
        return None


def deduplicate_by_key(rows: list[dict], key: str = "raw_hash") -> list[dict]:
    return list({row[key]: row for row in reversed(rows)}.values())


def payload_columns(fields: dict) -> dict:
    string_columns = (
        "supplier",
        "site_id",
        "zone",
        "room_id",
        "batch_id",
        "state",
        "alarm_code",
    )
    wide_decimal_columns = ("pressure_bar", "vibration_mm_s", "motor_current_a")
    return {
        "event_time": required(instant(fields["timestamp"])),
        "machine_id": required(text(fields["machine_id"])),
        "machine_type": required(text(fields["machine_type"])),
        **{name: text(fields.get(name)) for name in string_columns},
        **{
            name: decimal(fields.get(name), 7, 3)
            for name in ("temperature_c", "humidity_pct")
        },
        **{name: decimal(fields.get(name), 9, 3) for name in wide_decimal_columns},
        "rpm": parse_integer(fields.get("rpm"), 32),
        "cycle_count": parse_integer(fields.get("cycle_count"), 64),
    }


def read_frames_by_topic_prefix(data_dir: str, *prefixes: str) -> list[dict]:
    frames = sorted(read_rows(data_dir, "mqtt_frames"), key=itemgetter("frame_id"))
    for frame in frames:
        frame["raw_hash"] = hashlib.sha256(
            b"\0".join([frame["topic"].encode(), frame["payload"]])
        ).hexdigest()
    return [frame for frame in frames if frame["topic"].startswith(prefixes)]


def bridge_publish_envelopes(data_dir: str) -> list[dict]:
    envelopes = []
    for frame in read_frames_by_topic_prefix(data_dir, "plant/production/"):
        fields = parse_object(frame["payload"]) or {}
        if all(key in fields for key in ("timestamp", "machine_id", "machine_type")):
            header = {
                name: frame[name]
                for name in ("raw_hash", "received_at", "broker_alias")
            }
            header |= {
                f"mqtt_{name}": frame[name] for name in ("topic", "qos", "retained")
            }
            header["schema_version"] = 1
            received_at = frame["received_at"].isoformat(timespec="microseconds")
            key = fields["machine_id"]
            envelopes.append(
                header
                | {
                    "frame_id": frame["frame_id"],
                    "record_key": (
                        str(key) if isinstance(key, str | None) else canonical(key)
                    ),
                    "envelope_json": canonical(
                        header | {"received_at": received_at, "payload": fields}
                    ),
                }
            )
    return envelopes


def parse_log_record(record: dict) -> dict:
    envelope = parse(record["record_value"])
    if envelope is NOT_JSON:
        raise Rejected("invalid_json")
    match envelope:
        case {
            "raw_hash": raw_hash,
            "received_at": received_at,
            "mqtt_topic": topic,
            "payload": fields,
        }:
            pass
        case _:
            raise Rejected("incomplete_envelope")
    match fields:
        case {"timestamp": _, "machine_id": _, "machine_type": _}:
            pass
        case _:
            raise Rejected(
                "missing_business_field"
                if isinstance(fields, dict)
                else "payload_not_object"
            )
    partition = record["kafka_partition"]
    offset = record["kafka_offset"]
    event_id = (
        ~((partition + 1) * 10**12 + offset) if min(partition, offset) >= 0 else None
    )
    retained = text(envelope.get("mqtt_retained", False))
    return payload_columns(fields) | {
        "raw_hash": required(text(raw_hash)),
        "source_event_id": parse_integer(str(required(event_id)), 64),
        "received_at": required(instant(received_at)),
        "broker_alias": required(text(envelope.get("broker_alias", "mqtt-edge-042"))),
        "topic": required(text(topic)),
        "qos": required(parse_integer(envelope.get("mqtt_qos", "0"), 16)),
        "retained": required({"true": True, "false": False}.get(retained)),
        "classification": "production_machine_signal",
        "payload_json": canonical(fields),
    }


def classify_log_records(data_dir: str) -> list[tuple[dict, str, object]]:
    """Return (record, outcome, reading or rejection reason) for each Kafka record in log order."""
    seen_hashes = {row["raw_hash"] for row in read_rows(data_dir, "sensor_readings")}
    sort_key = itemgetter(
        "appended_at", "kafka_topic", "kafka_partition", "kafka_offset"
    )
    classified = []
    for record in sorted(read_rows(data_dir, "kafka_records"), key=sort_key):
        try:
            reading = parse_log_record(record)
        except Rejected as error:
            classified.append((record, "dead_letter", str(error)))
        else:
            classified.append(
                (
                    record,
                    "duplicate" if reading["raw_hash"] in seen_hashes else "inserted",
                    reading,
                )
            )
            seen_hashes.add(reading["raw_hash"])
    return classified


def ingest_envelope_stream(data_dir: str) -> list[dict]:
    return [
        reading
        for _, outcome, reading in classify_log_records(data_dir)
        if outcome == "inserted"
    ]


def ingest_dead_letters(data_dir: str) -> list[dict]:
    dead_letters = [
        {
            **{
                f"source_{name}": record[f"kafka_{name}"]
                for name in ("topic", "partition", "offset")
            },
            "appended_at": record["appended_at"],
            "reason": "type_violation" if detail == "unfit_value" else "validation",
            "detail": detail,
            "value_text": (
                None
                if (value := record["record_value"]) is None
                else value.decode(errors="replace")
            ),
        }
        for record, outcome, detail in classify_log_records(data_dir)
        if outcome == "dead_letter"
    ]
    return list({tuple(row.values()): row for row in dead_letters}.values())


def ingest_load_counters(data_dir: str) -> list[dict]:
    entries_by_partition = defaultdict(list)
    for record, outcome, _ in classify_log_records(data_dir):
        entries_by_partition[record["kafka_topic"], record["kafka_partition"]].append(
            (record["appended_at"], outcome)
        )
    rows = []
    for (topic, partition), entries in entries_by_partition.items():
        outcome_counts = Counter(outcome for _, outcome in entries)
        rows.append(
            {
                "kafka_topic": topic,
                "kafka_partition": partition,
                "consumed_count": len(entries),
                **{
                    f"{outcome}_count": outcome_counts[outcome]
                    for outcome in ("inserted", "duplicate", "dead_letter")
                },
                "last_appended_at": max(entries)[0],
            }
        )
    return rows


def capture_raw_journal(data_dir: str) -> list[dict]:
    terms = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "signal_profile"), key=itemgetter("term_order")
    ):
        terms[row["term_kind"]].append(row["term"])
    entries = []
    for frame in deduplicate_by_key(
        read_frames_by_topic_prefix(data_dir, *terms["topic_prefix"])
    ):
        payload_text = frame.pop("payload").decode(errors="replace")
        del frame["run_id"]
        fields = parse_object(payload_text) or {}
        search_text = (frame["topic"] + " " + payload_text).lower()
        matches = {
            kind: [term for term in terms[kind] if term.lower() in search_text]
            for kind in terms
        }
        keywords = sorted(
            {*matches["keyword"], *matches["signal_field"], *matches["supplier"][:1]}
        )
        confidence = (
            2 if fields.keys() & set(terms["signal_field"]) else int(bool(keywords))
        )
        machine_id = fields.get(
            "asset_id" if fields.get("machine_id") in (None, "") else "machine_id"
        )
        classifications = (
            "unclassified",
            "possible_production_signal",
            "production_machine_signal",
        )
        entries.append(
            frame
            | {
                "payload_text": payload_text,
                "is_object": bool(fields),
                "classification": classifications[confidence],
                "matched_keywords": keywords,
                "machine_id": (
                    machine_id
                    if isinstance(machine_id, str | None)
                    else canonical(machine_id)
                ),
                "supplier": next(iter(matches["supplier"]), None),
            }
        )
    return entries


def load_journal_to_raw(data_dir: str) -> list[dict]:
    existing_hashes = {
        row["raw_hash"] for row in read_rows(data_dir, "sensor_readings")
    }
    readings = []
    for row in read_rows(data_dir, "capture_journal"):
        fields = parse_object(row["payload_json"]) or {}
        defaults = {
            "machine_id": row["machine_id"] or None,
            "machine_type": None,
            "supplier": row["supplier"],
            "timestamp": row["received_at_utc"].isoformat(),
        }
        fill_values = {
            key: value
            for key, value in defaults.items()
            if fields.get(key) in (None, "")
        }
        columns = try_convert(payload_columns, fields | fill_values)
        if columns and row["raw_hash"] not in existing_hashes:
            readings.append(
                columns
                | {
                    name: row[name]
                    for name in ("raw_hash", "topic", "qos", "classification")
                }
                | {
                    "source_event_id": row["id"],
                    "received_at": row["received_at_utc"],
                    "broker_alias": row["broker"],
                    "retained": row["retained"] != 0,
                    "payload_json": canonical(fields),
                }
            )
    return readings


def logger_event_ingest(data_dir: str) -> list[dict]:
    def parse_event(frame: dict) -> dict:
        fields = required(parse_object(frame["payload"]))
        return {
            "raw_hash": hashlib.sha256(
                canonical(fields, (", ", ": "), True).encode()
            ).hexdigest(),
            "frame_id": frame["frame_id"],
            "topic": frame["topic"],
            "sensor_id": required(text(fields.get("sensor_id"))),
            "batch_id": required(text(fields.get("batch_id"))),
            "event_time": required(instant(fields.get("timestamp"))),
            "temperature_c": required(decimal(fields.get("temperature_c"), 5, 2)),
            "humidity_pct": decimal(fields.get("humidity_pct"), 5, 2),
            "battery_pct": decimal(fields.get("battery_pct"), 5, 2),
        }

    known_batch_ids = {row["batch_id"] for row in read_rows(data_dir, "batches")}
    events = (
        try_convert(parse_event, frame)
        for frame in read_frames_by_topic_prefix(data_dir, "plant/transport/")
    )
    return deduplicate_by_key(
        [event for event in events if event and event["batch_id"] in known_batch_ids]
    )


def logger_unit_normalize(data_dir: str) -> list[dict]:
    unit_conversions = {
        "C": (0, 1),
        "F": (32, Fraction(5, 9)),
        "K": (Fraction("273.15"), 1),
    }

    def to_celsius(value: object, unit: str | None) -> Decimal:
        offset, factor = required(unit_conversions.get(unit))
        return decimal((to_fraction(value) - offset) * factor, 7, 3)

    rows = []
    for frame in read_frames_by_topic_prefix(data_dir, "plant/transport/"):
        if (fields := parse_object(frame["payload"])) is None:
            continue
        value, unit = fields.get("temperature_c"), "C"
        if value is None:
            value, unit = (
                fields.get("temperature"),
                fields.get("unit") and fields["unit"].upper(),
            )
        rows.append(
            {
                "frame_id": frame["frame_id"],
                "sensor_id": fields.get("sensor_id"),
                "event_time": try_convert(instant, fields.get("timestamp")),
                "source_unit": unit,
                "temperature_c": try_convert(to_celsius, value, unit),
            }
        )
    return rows


def stream_transit_exposure(data_dir: str) -> list[dict]:
    products = {row["product_code"]: row for row in read_rows(data_dir, "products")}
    events = sorted(
        logger_event_ingest(data_dir), key=itemgetter("event_time", "raw_hash")
    )
    rows = []
    for batch in read_rows(data_dir, "batches"):
        batch_events = [
            event for event in events if event["batch_id"] == batch["batch_id"]
        ]
        product = products.get(batch["product_code"])
        if batch_events and product and batch["status"] == "IN_TRANSIT":
            low, high = product["temp_min_c"], product["temp_max_c"]
            breaches = [
                event
                for event in batch_events
                if not low <= event["temperature_c"] <= high
            ]
            too_cold_count = sum(event["temperature_c"] < low for event in batch_events)
            rows.append(
                {
                    "batch_id": batch["batch_id"],
                    "product_code": batch["product_code"],
                    "event_count": len(batch_events),
                    "too_cold_count": too_cold_count,
                    "too_hot_count": len(breaches) - too_cold_count,
                    "first_breach_at": breaches[0]["event_time"] if breaches else None,
                    "last_event_time": batch_events[-1]["event_time"],
                    "last_temperature_c": batch_events[-1]["temperature_c"],
                }
            )
    return rows


def evaluate_readings(readings: list[dict], rules: list[dict]) -> list[dict]:
    """Return eligible readings with their signed range deviation, sorted by machine and time."""
    rules_by_type = {
        rule["machine_type"]: rule
        for rule in rules
        if rule["temperature_rule_eligible"]
    }
    result = []
    for reading in readings:
        if rule := rules_by_type.get(reading["machine_type"]):
            value = reading["temperature_c"]
            low = rule["threshold_min_c"]
            high = rule["threshold_max_c"]
            deviation_below = min(value - low, 0) if None not in (value, low) else 0
            deviation_above = max(value - high, 0) if None not in (value, high) else 0
            result.append(reading | {"distance": deviation_below or deviation_above})
    return sorted(result, key=itemgetter("machine_id", "event_time", "raw_hash"))


def stream_frames_to_quality_alerts(data_dir: str) -> list[dict]:
    readings = [
        columns | {"raw_hash": envelope["raw_hash"]}
        for envelope in deduplicate_by_key(bridge_publish_envelopes(data_dir))
        if (
            columns := try_convert(
                payload_columns, parse(envelope["envelope_json"])["payload"]
            )
        )
    ]
    episodes, session_id = defaultdict(list), 0
    for previous, reading in pairwise(
        [None, *evaluate_readings(readings, read_rows(data_dir, "measurement_rules"))]
    ):
        session_id += not (
            previous
            and previous["distance"]
            and previous["machine_id"] == reading["machine_id"]
            and reading["event_time"] - previous["event_time"] <= timedelta(seconds=300)
        )
        if reading["distance"]:
            episodes[
                session_id, reading["zone"], reading["room_id"], reading["batch_id"]
            ].append(reading)
    return [
        {
            "first_raw_hash": episode[0]["raw_hash"],
            **{
                name: episode[0][name]
                for name in ("machine_id", "zone", "room_id", "batch_id")
            },
            "started_at": episode[0]["event_time"],
            "ended_at": episode[-1]["event_time"],
            "reading_count": len(episode),
            "maximum_deviation_c": max(abs(row["distance"]) for row in episode),
        }
        for episode in episodes.values()
        if len(episode) > 1
        or (episode[0]["alarm_code"] or "").upper() == "TEMP_EXCURSION"
    ]


def compliance_columns(deviations: list) -> dict:
    compliant_count = deviations.count(0)
    return {
        "eligible_reading_count": len(deviations),
        "compliant_reading_count": compliant_count,
        "too_cold_reading_count": sum(deviation < 0 for deviation in deviations),
        "too_hot_reading_count": sum(deviation > 0 for deviation in deviations),
        "temperature_compliance_rate_pct": float(
            round_half_up(Fraction(100 * compliant_count, len(deviations)), 2)
        ),
    }


def rounded_mean(values: list, scale: int) -> float | None:
    non_null = [Fraction(value) for value in values if value is not None]
    return (
        float(round_half_up(sum(non_null) / len(non_null), scale)) if non_null else None
    )


def journal_to_marts_rebuild(data_dir: str) -> list[dict]:
    readings = read_rows(data_dir, "sensor_readings") + load_journal_to_raw(data_dir)
    daily_groups = defaultdict(list)
    for reading in evaluate_readings(
        readings, read_rows(data_dir, "measurement_rules")
    ):
        daily_groups[
            reading["event_time"].date(), reading["zone"], reading["room_id"]
        ].append(reading)
    microsecond = timedelta(microseconds=1)
    return [
        {
            **dict(zip(("observation_date", "zone", "room_id"), key, strict=True)),
            **compliance_columns([row["distance"] for row in rows]),
            "average_temperature_c": rounded_mean(
                [row["temperature_c"] for row in rows], 2
            ),
            "maximum_deviation_c": float(
                round_half_up(max(abs(row["distance"]) for row in rows), 2)
            ),
            "average_ingestion_delay_seconds": rounded_mean(
                [
                    Fraction(
                        (row["received_at"] - row["event_time"]) // microsecond, 10**6
                    )
                    for row in rows
                ],
                3,
            ),
            "added_reading_count": sum("loaded_at" not in row for row in rows),
        }
        for key, rows in daily_groups.items()
    ]


def daily_metrics_job(data_dir: str) -> list[dict]:
    daily_groups = defaultdict(list)
    for row in read_rows(data_dir, "sensor_readings"):
        fields = parse_object(re.sub("[\r\n]", " ", row["payload_json"])) or {}
        temperature = fields.get("temperature_c")
        if fields.get("machine_type") in ("hvac_cold_room", "sensor") and isinstance(
            temperature, Number
        ):
            event_time = try_convert(instant, fields.get("timestamp"))
            location = (
                text(fields.get(name)) for name in ("site_id", "zone", "room_id")
            )
            daily_groups[(event_time and event_time.date(), *location)].append(
                Fraction(temperature)
            )
    rows = []
    for key, temperatures in daily_groups.items():
        deviations = [min(value - 2, 0) or max(value - 8, 0) for value in temperatures]
        rows.append(
            {
                **dict(
                    zip(
                        ("observation_date", "site_id", "zone", "room_id"),
                        key,
                        strict=True,
                    )
                ),
                **compliance_columns(deviations),
                "average_temperature_c": rounded_mean(temperatures, 3),
                "maximum_deviation_c": float(
                    round_half_up(max(map(abs, deviations)), 3)
                ),
            }
        )
    return rows


def export_raw_jsonl(data_dir: str) -> list[dict]:
    readings = sorted(
        read_rows(data_dir, "sensor_readings"), key=itemgetter("event_time", "raw_hash")
    )
    return [
        {
            "line_number": line_number,
            "raw_hash": row["raw_hash"],
            "event_time": row["event_time"],
            "line": re.sub("[\r\n]", " ", row["payload_json"]),
        }
        for line_number, row in enumerate(readings, start=1)
    ]


def weather_hash_audit(data_dir: str) -> list[dict]:
    rows = []
    for row in read_rows(data_dir, "weather_documents"):
        document = parse_object(row["document_text"]) or {}
        if re.fullmatch(r"weather_.*\.json", row["file_name"]) and isinstance(
            document.get("payload"), dict
        ):
            rows.append(
                {
                    "file_name": row["file_name"],
                    "site_id": text(document.get("site_id")),
                    "stored_hash": document.get("payload_hash"),
                    "computed_hash": hashlib.sha256(
                        canonical(document["payload"]).encode()
                    ).hexdigest(),
                }
            )
    return [row for row in rows if row["stored_hash"] != row["computed_hash"]]


QUERIES = {
    query.__name__: query
    for query in (
        bridge_publish_envelopes,
        ingest_envelope_stream,
        ingest_dead_letters,
        ingest_load_counters,
        capture_raw_journal,
        load_journal_to_raw,
        logger_event_ingest,
        logger_unit_normalize,
        stream_transit_exposure,
        stream_frames_to_quality_alerts,
        journal_to_marts_rebuild,
        daily_metrics_job,
        export_raw_jsonl,
        weather_hash_audit,
    )
}


def with_canonical_json(rows: list[dict]) -> list[dict]:
    """Canonicalize JSON columns so rows compare by value, since formatting is not guaranteed."""

    def normalize(name: str, value: object) -> object:
        is_json = (
            name in ("payload_json", "envelope_json", "line")
            and parse(value) is not NOT_JSON
        )
        return canonical(parse(value)) if is_json else value

    return [
        {name: normalize(name, value) for name, value in row.items()} for row in rows
    ]
