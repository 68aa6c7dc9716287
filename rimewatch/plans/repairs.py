"""Repair dead-letter records.

Repairs only recover values from the record itself or its Kafka metadata. A missing hash is never
generated, because deduplication against stored messages requires the original. An unparseable
temperature is never replaced with null, because a reading without one counts as compliant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.numbers import parse_number
from rimewatch.functions.strict_json import JsonFields, is_json
from rimewatch.functions.text import all_of
from rimewatch.plans.messages import (
    ENVELOPE,
    ENVELOPE_COLUMNS,
    ENVELOPE_DEFAULTS,
    INVALID_JSON,
    LOG_ORDER,
    MEASURE_TYPES,
    PAYLOAD,
    PAYLOAD_COLUMNS,
    READING_COLUMNS,
    with_logged_reading,
)

# Match at most two decimal places, so a thousands separator is not mistaken for a decimal comma.
_DECIMAL_COMMA = r"^(-?\d+),(\d{1,2})$"
_ASSET = JsonFields("asset_json", texts=("asset_id",))


def repair_dead_letters(
    dead_letters_df: DataFrame, impute_event_times: bool = False
) -> DataFrame:
    """Reparse dead letters as typed readings, adding ``is_repaired`` and the ``repairs`` applied.

    With ``impute_event_times``, an unparseable event time falls back to the received time. Readings
    can arrive days late, so this may incorrectly split or confirm an excursion.
    """
    records_df = dead_letters_df.withColumnsRenamed(
        {
            f"source_{suffix}": f"kafka_{suffix}"
            for suffix in ("topic", "partition", "offset")
        }
    )
    text = F.col("value_text")
    envelopes_df = ENVELOPE.parse(
        records_df.withColumn("envelope_json", _unwrap_json_value(text))
    )
    envelopes_df = envelopes_df.withColumn(
        "proper_payload", ENVELOPE.object_text("payload")
    )
    unwrapped_payload = _unwrap_json_value(
        F.get_json_object("envelope_json", "$.payload")
    )
    payload = F.coalesce("proper_payload", unwrapped_payload)
    parsed_df = _ASSET.parse(
        PAYLOAD.parse(
            envelopes_df.withColumns({"payload_json": payload, "asset_json": payload})
        )
    )

    fields = ENVELOPE_COLUMNS | PAYLOAD_COLUMNS
    fallbacks = _fallback_values()
    if impute_event_times:
        fallbacks["event_time"] = F.coalesce(
            ENVELOPE_COLUMNS["received_at"].value(), "appended_at"
        )
    was_dropped = {
        name: PAYLOAD.is_set(name) & F.col(name).isNull() for name in MEASURE_TYPES
    }
    repair_flags = {
        "replaced_invalid_bytes": (F.col("detail") == INVALID_JSON) & is_json(text),
        "reread_leniently": ~is_json(text),
        "unwrapped_envelope": F.ltrim(text).startswith("["),
        "unwrapped_payload": F.col("proper_payload").isNull(),
        **{
            f"restored_{name}": fields[name].value().isNull() & F.col(name).isNotNull()
            for name in fallbacks
        },
        **{f"dropped_{name}": dropped for name, dropped in was_dropped.items()},
    }
    required_cols = [name for name, field in fields.items() if field.required] + [
        "source_event_id"
    ]
    is_repaired = (
        all_of(F.col(name).isNotNull() for name in required_cols)
        & ~was_dropped["temperature_c"]
    )
    repairs = F.array_compact(
        F.array(*(F.when(flag, name) for name, flag in repair_flags.items()))
    )
    return with_logged_reading(parsed_df, fallbacks).select(
        *LOG_ORDER,
        *READING_COLUMNS,
        "detail",
        is_repaired.alias("is_repaired"),
        F.when(is_repaired, F.array_join(repairs, ",")).alias("repairs"),
    )


def _unwrap_json_value(text: Column) -> Column:
    """Extract the first JSON value, allowing single quotes and unwrapping a one-element array."""
    return F.when(
        F.json_array_length(text) == 1, F.get_json_object(text, "$[0]")
    ).otherwise(F.get_json_object(text, "$"))


def _fallback_values() -> dict[str, Column]:
    decimal_fallbacks = {
        name: parse_number(
            F.regexp_replace(PAYLOAD.scalar_text(name), _DECIMAL_COMMA, "$1.$2"),
            data_type,
        )
        for name, data_type in MEASURE_TYPES.items()
        if data_type.startswith("decimal")
    }
    return {
        **{name: F.lit(value) for name, value in ENVELOPE_DEFAULTS.items()},
        "received_at": F.col("appended_at"),
        "machine_id": _ASSET.scalar_text("asset_id"),
        **decimal_fallbacks,
    }
