"""Parse, validate and aggregate temperature logger events for batches in transit."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.json_trees import canonical_hash
from rimewatch.functions.numbers import parse_number, rounded_ratio
from rimewatch.functions.strict_json import JsonFields
from rimewatch.functions.text import all_of, decode_utf8_strict
from rimewatch.functions.thermal import OK, TOO_COLD, TOO_HOT
from rimewatch.functions.times import parse_timestamp
from rimewatch.operators.joins import broadcast_if_small
from rimewatch.operators.rows import first_per_key, with_column_evaluated_once
from rimewatch.operators.typed_fields import TypedField, with_typed_fields
from rimewatch.plans.messages import INVALID_JSON, MISSING_FIELD, UNFIT_VALUE, accepted
from rimewatch.plans.products import product_status

TRANSPORT_TOPICS = "plant/transport/"
ZERO_CELSIUS_IN_KELVIN = Decimal("273.15")

_EVENT = JsonFields(
    "payload_json",
    texts=("sensor_id", "batch_id", "timestamp", "unit"),
    values=("temperature_c", "temperature", "humidity_pct", "battery_pct"),
)
_EVENT_FIELDS = {
    "sensor_id": TypedField(_EVENT, "sensor_id", required=True),
    "batch_id": TypedField(_EVENT, "batch_id", required=True),
    "event_time": TypedField(_EVENT, "timestamp", "timestamp", required=True),
    "temperature_c": TypedField(_EVENT, "temperature_c", "decimal(5,2)", required=True),
    "humidity_pct": TypedField(_EVENT, "humidity_pct", "decimal(5,2)"),
    "battery_pct": TypedField(_EVENT, "battery_pct", "decimal(5,2)"),
}
EVENT_COLUMNS = ("raw_hash", "frame_id", "topic", *_EVENT_FIELDS)


def validate_logger_frames(frames: DataFrame, batches: DataFrame) -> DataFrame:
    """Parse logger frames into typed events with a ``reject_reason`` (null if valid).

    Loggers resend through any nearby gateway, so the deduplication key is a hash of the event's
    canonical content rather than its topic or raw bytes.
    """
    registered_batches = batches.select("batch_id", F.lit(True).alias("is_registered"))
    has_required_fields = all_of(
        _EVENT.is_set(f.key) for f in _EVENT_FIELDS.values() if f.required
    )
    content = F.when(~F.col("has_unfit_value"), F.col("payload_json"))
    reject_reason = (
        F.when(~_EVENT.is_object(), INVALID_JSON)
        .when(~has_required_fields, MISSING_FIELD)
        .when(F.col("raw_hash").isNull(), UNFIT_VALUE)
        .when(F.col("is_registered").isNull(), "unknown_batch")
    )
    typed = with_typed_fields(_parse(frames), _EVENT_FIELDS)
    return (
        with_column_evaluated_once(
            typed, "raw_hash", canonical_hash(content, spaced=True, ascii_only=True)
        )
        .join(broadcast_if_small(registered_batches), "batch_id", "left")
        .select(
            *EVENT_COLUMNS,
            "received_at",
            "payload",
            reject_reason.alias("reject_reason")
        )
    )


def logger_events(frames: DataFrame, batches: DataFrame) -> DataFrame:
    """Validate and deduplicate frames in batch mode, matching the streaming subscriber's output."""
    valid_events = accepted(validate_logger_frames(frames, batches)).select(
        *EVENT_COLUMNS
    )
    return first_per_key(valid_events, ["raw_hash"], ["frame_id"])


def normalized_measurements(frames: DataFrame) -> DataFrame:
    """Normalize each logger frame's temperature to Celsius and its timestamp to UTC."""
    has_celsius = _EVENT.is_set("temperature_c")
    value = F.when(has_celsius, _EVENT.text("temperature_c")).otherwise(
        _EVENT.text("temperature")
    )
    return (
        _parse(frames)
        .where(_EVENT.is_object())
        .select(
            "frame_id",
            _EVENT.text("sensor_id").alias("sensor_id"),
            parse_timestamp(_EVENT.text("timestamp")).alias("event_time"),
            F.when(has_celsius, "C")
            .otherwise(F.upper(_EVENT.text("unit")))
            .alias("source_unit"),
            parse_number(value, "decimal(30,24)").alias("value"),
        )
        .withColumn("temperature_c", to_celsius(F.col("value"), F.col("source_unit")))
        .drop("value")
    )


def to_celsius(value: Column, unit: Column) -> Column:
    """Convert a decimal in C, F or K to Celsius with three decimal places; null for other units."""
    from_fahrenheit = rounded_ratio((value - 32) * 5, F.lit(9), 3)
    return (
        F.when(unit == "C", value.try_cast("decimal(7,3)"))
        .when(unit == "F", from_fahrenheit.try_cast("decimal(7,3)"))
        .when(unit == "K", (value - ZERO_CELSIUS_IN_KELVIN).try_cast("decimal(7,3)"))
    )


def transit_exposure(events: DataFrame, in_transit_batches: DataFrame) -> DataFrame:
    """Summarize product temperature range breaches and the latest event per in-transit batch.

    Events are pre-aggregated by temperature, which bounds the number of rows per batch in the join
    regardless of event volume.
    """
    status = product_status()
    count = F.col("count")
    last_event = F.max("last")
    histogram = events.groupBy("batch_id", "temperature_c").agg(
        F.count("*").alias("count"),
        F.min("event_time").alias("first_time"),
        F.max(F.struct("event_time", "raw_hash", "temperature_c")).alias("last"),
    )
    return (
        histogram.join(in_transit_batches, "batch_id")
        .groupBy("batch_id", "product_code")
        .agg(
            F.sum(count).alias("event_count"),
            F.sum(F.when(status == TOO_COLD, count).otherwise(0)).alias(
                "too_cold_count"
            ),
            F.sum(F.when(status == TOO_HOT, count).otherwise(0)).alias("too_hot_count"),
            F.min(F.when(status != OK, F.col("first_time"))).alias("first_breach_at"),
            last_event["event_time"].alias("last_event_time"),
            last_event["temperature_c"].alias("last_temperature_c"),
            last_event["raw_hash"].alias("last_raw_hash"),
        )
    )


def _parse(frames: DataFrame) -> DataFrame:
    logger_frames = frames.where(F.col("topic").startswith(TRANSPORT_TOPICS))
    return _EVENT.parse(
        logger_frames.withColumn("payload_json", decode_utf8_strict(F.col("payload")))
    )
