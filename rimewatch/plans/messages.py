"""Ingest machine messages into the raw table: from frame to envelope to typed reading.

Validation steps keep invalid rows and flag them with a ``reject_reason``, so that jobs can
store, quarantine and count rows in a single pass.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.hashing import log_event_id, message_hash
from rimewatch.functions.numbers import percent
from rimewatch.functions.strict_json import JsonFields, replace_line_breaks
from rimewatch.functions.text import (
    is_non_empty,
    decode_utf8_lenient,
    null_if_empty,
    decode_utf8_strict,
)
from rimewatch.functions.times import JSON_TIME_OPTIONS, utc_hour
from rimewatch.operators.rows import repartition_if_small
from rimewatch.operators.typed_fields import TypedField, with_typed_fields

PRODUCTION_TOPICS = "plant/production/"
SCHEMA_VERSION = 1
MACHINE_SIGNAL = "production_machine_signal"

# Message schema: required keys, and defaults for missing optional keys.
PAYLOAD_KEYS = ("timestamp", "machine_id", "machine_type")
ENVELOPE_KEYS = ("raw_hash", "received_at", "mqtt_topic")
ENVELOPE_DEFAULTS = {"broker_alias": "mqtt-edge-042", "qos": 0, "retained": False}

# Payload fields that map to raw table columns of the same name.
TEXT_FIELDS = (
    "supplier",
    "site_id",
    "zone",
    "room_id",
    "batch_id",
    "state",
    "alarm_code",
)
MEASURE_TYPES = {
    "temperature_c": "decimal(7,3)",
    "humidity_pct": "decimal(7,3)",
    "pressure_bar": "decimal(9,3)",
    "vibration_mm_s": "decimal(9,3)",
    "motor_current_a": "decimal(9,3)",
    "rpm": "int",
    "cycle_count": "bigint",
}

READING_COLUMNS = (
    "raw_hash",
    "source_event_id",
    "event_time",
    "received_at",
    "broker_alias",
    "topic",
    "qos",
    "retained",
    "classification",
    "machine_id",
    "machine_type",
    "supplier",
    "site_id",
    "zone",
    "room_id",
    "batch_id",
    *MEASURE_TYPES,
    "state",
    "alarm_code",
    "payload_json",
)

# Offsets reset when a topic is recreated, so a record's unique key includes its timestamp.
LOG_ORDER = ("appended_at", "kafka_topic", "kafka_partition", "kafka_offset")

FRAME_COUNTS = (
    "received_count",
    "published_count",
    "invalid_json_count",
    "missing_field_count",
)

INVALID_JSON = "invalid_json"
MISSING_FIELD = "missing_required_field"
UNFIT_VALUE = "unfit_value"
NO_MACHINE_SIGNAL = "no_machine_signal"

PAYLOAD = JsonFields(
    "payload_json", texts=(*PAYLOAD_KEYS, *TEXT_FIELDS), values=(*MEASURE_TYPES,)
)
ENVELOPE = JsonFields(
    "envelope_json",
    texts=("raw_hash", "received_at", "broker_alias", "mqtt_topic"),
    values=("mqtt_qos", "mqtt_retained"),
)
_PAYLOAD_HEAD = JsonFields("payload_json", texts=PAYLOAD_KEYS)

PAYLOAD_COLUMNS = {
    "event_time": TypedField(PAYLOAD, "timestamp", "timestamp", required=True),
    "machine_id": TypedField(PAYLOAD, "machine_id", required=True),
    "machine_type": TypedField(PAYLOAD, "machine_type", required=True),
    **{name: TypedField(PAYLOAD, name) for name in TEXT_FIELDS},
    **{
        name: TypedField(PAYLOAD, name, data_type)
        for name, data_type in MEASURE_TYPES.items()
    },
}
ENVELOPE_COLUMNS = {
    "raw_hash": TypedField(ENVELOPE, "raw_hash", required=True),
    "received_at": TypedField(ENVELOPE, "received_at", "timestamp", required=True),
    "broker_alias": TypedField(ENVELOPE, "broker_alias", required=True),
    "topic": TypedField(ENVELOPE, "mqtt_topic", required=True),
    "qos": TypedField(ENVELOPE, "mqtt_qos", "smallint", required=True),
    "retained": TypedField(ENVELOPE, "mqtt_retained", "boolean", required=True),
}


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.where(F.col("reject_reason").isNull())


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.where(F.col("reject_reason").isNotNull())


def rejected_frames(validated_df: DataFrame) -> DataFrame:
    """Return rejected frames with their original payload and reject reason."""
    return rejected(validated_df).select(
        "frame_id", "received_at", "topic", "payload", "reject_reason"
    )


def validate_frames(
    frames_df: DataFrame, topic_prefix: str = PRODUCTION_TOPICS
) -> DataFrame:
    """Validate frames matching a topic prefix and add their hash, payload text and record key.

    The bridge only checks that the required keys are present; the consumer validates their values.
    """
    parsed_df = _parse_frames(frames_df, topic_prefix, _PAYLOAD_HEAD)
    record_key = F.coalesce(_PAYLOAD_HEAD.text("machine_id"), F.lit("None"))
    return parsed_df.select(
        *frames_df.columns,
        "raw_hash",
        "payload_json",
        record_key.alias("record_key"),
        "reject_reason"
    )


def envelopes(validated_df: DataFrame) -> DataFrame:
    """Wrap each accepted frame in a JSON envelope for Kafka, without re-serialising the payload."""
    header = {
        "raw_hash": F.col("raw_hash"),
        "schema_version": F.lit(SCHEMA_VERSION),
        "received_at": F.col("received_at"),
        "broker_alias": F.col("broker_alias"),
        "mqtt_topic": F.col("topic"),
        "mqtt_qos": F.col("qos"),
        "mqtt_retained": F.col("retained"),
    }
    unclosed_header = F.regexp_replace(
        F.to_json(F.struct(*header), JSON_TIME_OPTIONS), "}$", ""
    )
    payload = replace_line_breaks(F.col("payload_json"))
    envelope = F.concat(unclosed_header, F.lit(',"payload":'), payload, F.lit("}"))
    return (
        accepted(validated_df)
        .withColumns(header)
        .select("frame_id", "record_key", *header, envelope.alias("envelope_json"))
    )


def hourly_frame_counts(validated_df: DataFrame) -> DataFrame:
    """Count frames received, published and rejected (by reason) per broker and hour."""
    reason = F.col("reject_reason")
    return validated_df.groupBy(
        "broker_alias", utc_hour("received_at").alias("hour_start")
    ).agg(
        F.count("*").alias("received_count"),
        F.count_if(reason.isNull()).alias("published_count"),
        F.count_if(reason == INVALID_JSON).alias("invalid_json_count"),
        F.count_if(reason == MISSING_FIELD).alias("missing_field_count"),
        reject_rate(F.count("*"), F.count_if(reason.isNull())).alias("reject_rate_pct"),
        F.max(F.when(reason.isNull(), F.col("received_at"))).alias("last_published_at"),
    )


def reject_rate(received_count: Column, published_count: Column) -> Column:
    """Return the percentage of received frames that were not published."""
    return percent(received_count - published_count, received_count)


def validate_records(records_df: DataFrame) -> DataFrame:
    """Parse Kafka records into typed readings. Rejected rows keep their text in ``value_text``."""
    decoded_df = repartition_if_small(records_df).withColumn(
        "envelope_json", decode_utf8_strict(F.col("record_value"))
    )
    envelopes_df = ENVELOPE.parse(decoded_df)
    parsed_df = PAYLOAD.parse(
        envelopes_df.withColumn("payload_json", ENVELOPE.object_text("payload"))
    )
    defaults = {
        column: F.when(~ENVELOPE.has_keys(ENVELOPE_COLUMNS[column].key), value)
        for column, value in ENVELOPE_DEFAULTS.items()
    }
    has_payload = PAYLOAD.is_object() | ENVELOPE.has_keys("payload")
    reason = (
        F.when(~ENVELOPE.is_json(), INVALID_JSON)
        .when(~ENVELOPE.has_keys(*ENVELOPE_KEYS) | ~has_payload, "incomplete_envelope")
        .when(~PAYLOAD.is_object(), "payload_not_object")
        .when(~PAYLOAD.has_keys(*PAYLOAD_KEYS), "missing_business_field")
        .when(F.col("has_unfit_value") | F.col("source_event_id").isNull(), UNFIT_VALUE)
    )
    value_text = F.when(
        F.col("reject_reason").isNotNull(), decode_utf8_lenient(F.col("record_value"))
    )
    return (
        with_logged_reading(parsed_df, defaults)
        .withColumn("reject_reason", reason)
        .select(
            *LOG_ORDER,
            *READING_COLUMNS,
            "reject_reason",
            value_text.alias("value_text")
        )
    )


def with_logged_reading(
    parsed_df: DataFrame, fallbacks: Mapping[str, Column]
) -> DataFrame:
    """Add the raw table's columns and ``has_unfit_value`` to Kafka records with parsed payloads."""
    return with_typed_fields(
        parsed_df, ENVELOPE_COLUMNS | PAYLOAD_COLUMNS, fallbacks
    ).withColumns(
        {
            "source_event_id": log_event_id(
                F.col("kafka_partition"), F.col("kafka_offset")
            ),
            "classification": F.lit(MACHINE_SIGNAL),
        }
    )


def dead_letters(validated_df: DataFrame) -> DataFrame:
    """Return rejected Kafka records with their source position, reason and original text."""
    is_type_violation = F.col("reject_reason") == UNFIT_VALUE
    return rejected(validated_df).select(
        F.col("kafka_topic").alias("source_topic"),
        F.col("kafka_partition").alias("source_partition"),
        F.col("kafka_offset").alias("source_offset"),
        "appended_at",
        F.when(is_type_violation, "type_violation")
        .otherwise("validation")
        .alias("reason"),
        F.col("reject_reason").alias("detail"),
        "value_text",
    )


def frame_readings(
    frames_df: DataFrame, topic_prefix: str = PRODUCTION_TOPICS
) -> DataFrame:
    """Convert frames to typed readings, combining the bridge and consumer steps in one parse."""
    typed_df = with_typed_fields(
        _parse_frames(frames_df, topic_prefix, PAYLOAD), PAYLOAD_COLUMNS
    )
    qos = F.col("qos").try_cast("smallint")
    is_type_violation = F.col("has_unfit_value") | qos.isNull()
    return typed_df.withColumns(
        {
            "source_event_id": F.col("frame_id"),
            "classification": F.lit(MACHINE_SIGNAL),
            "qos": qos,
            "reject_reason": F.coalesce(
                "reject_reason", F.when(is_type_violation, UNFIT_VALUE)
            ),
        }
    ).select("frame_id", *READING_COLUMNS, "payload", "reject_reason")


def journal_readings(journal: DataFrame) -> DataFrame:
    """Convert journal rows to typed readings, using capture metadata for missing payload fields."""
    column_renames = {"machine_id": "noted_machine_id", "supplier": "noted_supplier"}
    parsed_df = PAYLOAD.parse(
        repartition_if_small(journal).withColumnsRenamed(column_renames)
    )
    machine_id = F.coalesce(
        null_if_empty(PAYLOAD.text("machine_id")), "noted_machine_id"
    )
    fallbacks = {
        "event_time": F.when(
            ~is_non_empty(PAYLOAD.text("timestamp")), F.col("received_at_utc")
        ),
        "machine_id": F.when(~PAYLOAD.is_set("machine_id"), machine_id),
    }
    qos = F.col("qos").try_cast("smallint")
    reason = F.when(
        ~is_non_empty(machine_id) | ~is_non_empty(PAYLOAD.text("machine_type")),
        NO_MACHINE_SIGNAL,
    ).when(F.col("has_unfit_value") | qos.isNull(), UNFIT_VALUE)
    return (
        with_typed_fields(parsed_df, PAYLOAD_COLUMNS, fallbacks)
        .withColumns(
            {
                "source_event_id": F.col("id"),
                "received_at": F.col("received_at_utc"),
                "broker_alias": F.col("broker"),
                "qos": qos,
                "retained": F.col("retained") != 0,
                "machine_id": machine_id,
                "supplier": F.coalesce(
                    null_if_empty(F.col("supplier")), "noted_supplier"
                ),
                "reject_reason": reason,
            }
        )
        .select(*READING_COLUMNS, "reject_reason")
    )


def _parse_frames(
    frames_df: DataFrame, topic_prefix: str, payload_fields: JsonFields
) -> DataFrame:
    filtered_df = repartition_if_small(
        frames_df.where(F.col("topic").startswith(topic_prefix))
    )
    decoded_df = filtered_df.withColumn(
        "payload_json", decode_utf8_strict(F.col("payload"))
    )
    return payload_fields.parse(decoded_df).withColumns(
        {
            "raw_hash": message_hash(F.col("topic"), F.col("payload")),
            "reject_reason": F.when(~payload_fields.is_json(), INVALID_JSON).when(
                ~payload_fields.has_keys(*PAYLOAD_KEYS), MISSING_FIELD
            ),
        }
    )
