"""Builders for small, synthetic test input rows."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimewatch.sources.catalog import SCHEMAS

START = datetime(2025, 3, 24, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after START (a Monday at midnight UTC)."""
    return START + timedelta(seconds=seconds)


def rule(
    machine_type: str, min_c, max_c, eligible: bool, interval_seconds: int | None
) -> dict:
    return {
        "machine_type": machine_type,
        "measurement_context": "storage" if eligible else "process",
        "threshold_min_c": min_c,
        "threshold_max_c": max_c,
        "temperature_rule_eligible": eligible,
        "expected_interval_seconds": interval_seconds,
    }


RULES = [
    rule("sensor", 2, 8, True, 30),
    rule("cabinet", 15, 25, True, None),
    rule("cryo", None, -60, True, 60),
    rule("dryer", 10, 22, False, 60),
]


def make_reading(seconds: float, temperature: float | None, **overrides) -> dict:
    """Build a raw reading, received one second and loaded two seconds after its event time."""
    machine_id = overrides.get("machine_id", "M1")
    return {
        "raw_hash": f"{machine_id}@{seconds:012.3f}",
        "source_event_id": 1,
        "event_time": timestamp_at(seconds),
        "received_at": timestamp_at(seconds + 1),
        "loaded_at": timestamp_at(seconds + 2),
        "broker_alias": "edge",
        "topic": "plant/production/1",
        "qos": 1,
        "retained": False,
        "classification": "production_machine_signal",
        "machine_id": machine_id,
        "machine_type": "sensor",
        "site_id": "001",
        "zone": "Store",
        "room_id": "CR-001-1",
        "batch_id": "B1",
        "temperature_c": temperature,
        "state": "RUNNING",
        "payload_json": make_payload(seconds, temperature),
        **overrides,
    }


def make_payload(seconds: float = 0, temperature: object = 5.0, **fields) -> str:
    """Build the JSON payload of a machine message."""
    defaults = {
        "timestamp": timestamp_at(seconds).isoformat(),
        "site_id": "001",
        "machine_id": "M1",
        "machine_type": "sensor",
        "zone": "Store",
        "room_id": "CR-001-1",
        "batch_id": "B1",
        "temperature_c": temperature,
        "state": "RUNNING",
    }
    return json.dumps(defaults | fields)


def make_logger_payload(seconds: float = 0, celsius: object = 5.0, **fields) -> str:
    """Build the JSON payload of a transport logger message."""
    defaults = {
        "sensor_id": "L1",
        "batch_id": "B1",
        "timestamp": timestamp_at(seconds).isoformat(),
    }
    return json.dumps(defaults | {"temperature_c": celsius} | fields)


def make_frame(
    frame_id: int, content: str | bytes, topic: str = "plant/production/1", **overrides
) -> dict:
    return {
        "frame_id": frame_id,
        "run_id": 1,
        "received_at": timestamp_at(frame_id),
        "broker_alias": "edge",
        "topic": topic,
        "qos": 1,
        "retained": False,
        "payload": content.encode() if isinstance(content, str) else content,
        **overrides,
    }


def make_envelope(
    raw_hash: str, payload_text: str, without: Iterable[str] = (), **overrides
) -> str:
    """Build a JSON envelope that embeds `payload_text` verbatim."""
    header = {
        "received_at": timestamp_at(1).isoformat(),
        "broker_alias": "edge",
        "mqtt_topic": "plant/production/1",
        "mqtt_qos": 1,
        "mqtt_retained": True,
        "raw_hash": raw_hash,
    } | overrides
    filtered_header = {
        key: value for key, value in header.items() if key not in without
    }
    return f'{json.dumps(filtered_header)[:-1]}, "payload": {payload_text}}}'


def make_kafka_record(
    offset: int, value: str | bytes | None, partition: int = 0, **overrides
) -> dict:
    return {
        "kafka_topic": "telemetry",
        "kafka_partition": partition,
        "kafka_offset": offset,
        "appended_at": timestamp_at(abs(offset) % 100_000),
        "record_key": b"M1",
        "record_value": value.encode() if isinstance(value, str) else value,
        **overrides,
    }


def make_journal_row(row_id: int, payload_text: str | None, **overrides) -> dict:
    return {
        "id": row_id,
        "received_at_utc": timestamp_at(row_id),
        "broker": "edge",
        "topic": "plant/production/1",
        "qos": 1,
        "retained": 0,
        "payload_json": payload_text,
        "raw_hash": f"journal-{row_id}",
        "classification": "production_machine_signal",
        **overrides,
    }


def make_batch(
    batch_id: str, product_code: str = "P1", status: str = "IN_TRANSIT"
) -> dict:
    return {
        "batch_id": batch_id,
        "product_code": product_code,
        "expiry_date": date(2026, 1, 1),
        "status": status,
    }


def make_product(product_code: str, min_c: float = 2, max_c: float = 8) -> dict:
    return {
        "product_code": product_code,
        "product_name": "Serum",
        "temp_min_c": min_c,
        "temp_max_c": max_c,
    }


def sample(
    seconds: float, metric: str, value: float | None, labels: str = "", **overrides
) -> dict:
    return {
        "scraped_at": timestamp_at(seconds),
        "site_id": "001",
        "job_name": "consumer",
        "metric_name": metric,
        "label_text": labels,
        "sample_value": value,
        **overrides,
    }


def make_weather_document(
    name: str, observed_seconds: float, temperature: object, **overrides
) -> dict:
    document = {
        "source": "feed",
        "source_url": "https://weather.invalid/now",
        "site_id": "001",
        "requested_location": {"latitude": 48.5, "longitude": 2.25},
        "fetched_at": timestamp_at(observed_seconds + 60).isoformat(),
        "payload_hash": f"hash-{name}",
        "payload": {
            "current": {
                "time": f"{timestamp_at(observed_seconds):%Y-%m-%dT%H:%M}",
                "temperature_2m": temperature,
            }
        },
    } | overrides
    return {
        "file_name": f"weather_{name}.json",
        "modified_at": timestamp_at(observed_seconds + 61),
        "document_text": json.dumps(document, indent=2),
    }


def to_arrow_table(name_or_schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema or a DDL schema; missing columns are null."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(name_or_schema, name_or_schema))
    )
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, schema)


def table(spark: SparkSession, name_or_schema: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name_or_schema, rows))


def append_rows(data_dir: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
