"""Operator-facing views of journal events: map data, business labels and text summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimewatch.functions.numbers import is_finite, parse_number
from rimewatch.functions.strict_json import JsonFields
from rimewatch.functions.text import is_non_empty, null_if_empty
from rimewatch.functions.thermal import business_labels, live_status
from rimewatch.functions.times import local_time_of_day
from rimewatch.operators.joins import broadcast_if_small
from rimewatch.operators.rows import first_per_key, row_count

LOCAL_TIME_ZONE = "Europe/Paris"
MAP_EVENT_COUNT = 240
TAIL_EVENT_COUNT = 8

# Summary fields in display order, mapped to their unit suffixes.
SUMMARY_UNITS = {
    "batch_id": "",
    "machine_type": "",
    "supplier": "",
    "state": "",
    "alarm_code": "",
    "zone": "",
    "room_id": "",
    "temperature_c": "°C",
    "humidity_pct": "% HR",
    "pressure_bar": " bar",
    "vibration_mm_s": " mm/s",
    "motor_current_a": " A",
    "rpm": " rpm",
    "cycle_count": " cycles",
}
SUMMARY_SEPARATOR = " | "
MISSING_VALUE = "n/a"
NO_SUMMARY = "payload non JSON"

_PLACE_NAMES = ("site_label", "zone", "room_id")
_COORDINATES = ("latitude", "longitude")
_EVENT = JsonFields(
    "payload_json",
    texts=(
        "machine_id",
        "machine_type",
        "supplier",
        "batch_id",
        "lot_id",
        "state",
        "alarm_code",
        *_PLACE_NAMES,
    ),
    values=("temperature_c", "vibration_mm_s", *_COORDINATES),
)
# Parse all summary fields as strings to preserve the original number formatting.
_SUMMARIZED = JsonFields("payload_json", texts=(*SUMMARY_UNITS, "lot_id"))


def located_events(
    journal: DataFrame, locations: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Enrich every event with its location and live status.

    Location fields missing from the payload fall back to the ``locations`` table.
    """
    return _with_location(journal, locations).select(
        "id",
        local_time_of_day("received_at_utc", time_zone).alias("received_time_local"),
        "machine_id",
        "machine_type",
        "supplier",
        *_PLACE_NAMES,
        *_COORDINATES,
        "batch_id",
        "temperature_c",
        "status",
    )


def map_snapshot(
    journal: DataFrame, locations: DataFrame, event_count: int = MAP_EVENT_COUNT
) -> DataFrame:
    """Return the latest event per machine, with totals for the map header.

    Events are selected from the last ``event_count`` journal rows.
    """
    global_window = Window.partitionBy()
    broker_sort_key = F.when(is_non_empty(F.col("broker")), F.col("id"))
    recent_events = _with_location(
        _last_events(journal, event_count), locations
    ).withColumns(
        {
            "alarm_count": F.count_if(F.col("status") == "alarm").over(global_window),
            "broker": F.max_by("broker", broker_sort_key).over(global_window),
        }
    )
    machine_events = recent_events.where(is_non_empty(F.col("machine_id")))
    return first_per_key(machine_events, ["machine_id"], [F.desc("id")]).select(
        "machine_id",
        "id",
        "received_at_utc",
        "room_id",
        *_COORDINATES,
        "temperature_c",
        "status",
        row_count(journal).alias("total_messages"),
        "alarm_count",
        "broker",
    )


def labelled_events(journal: DataFrame) -> DataFrame:
    """Return the business labels that apply to each event."""
    labels = business_labels(
        _EVENT.text("machine_type"),
        _EVENT.number("temperature_c"),
        _EVENT.number("vibration_mm_s"),
        _EVENT.text("state"),
        _EVENT.text("alarm_code"),
    )
    return _EVENT.parse(journal).select("id", labels.alias("reading_labels"))


def with_summary(journal: DataFrame) -> DataFrame:
    """Add a ``summary`` column that formats the payload as one human-readable line with units."""
    values = {name: _SUMMARIZED.text(name) for name in SUMMARY_UNITS}
    values["batch_id"] = F.coalesce(
        null_if_empty(values["batch_id"]), _SUMMARIZED.text("lot_id")
    )
    values["supplier"] = F.coalesce(null_if_empty(values["supplier"]), "supplier")
    formatted_fields = (
        F.concat(
            F.lit(f"{name}: "),
            F.coalesce(F.concat(values[name], F.lit(unit)), F.lit(MISSING_VALUE)),
        )
        for name, unit in SUMMARY_UNITS.items()
    )
    line = F.when(
        _SUMMARIZED.is_filled_object(),
        F.concat_ws(SUMMARY_SEPARATOR, *formatted_fields),
    )
    return _SUMMARIZED.parse(journal).select(
        *journal.columns, line.otherwise(NO_SUMMARY).alias("summary")
    )


def journal_tail(journal: DataFrame, event_count: int = TAIL_EVENT_COUNT) -> DataFrame:
    """Return the latest journal messages, newest first, with their payload size and summary."""
    return with_summary(_last_events(journal, event_count)).select(
        "id",
        "received_at_utc",
        "broker",
        "topic",
        "classification",
        "machine_id",
        F.octet_length("payload_json").alias("payload_bytes"),
        "summary",
    )


def _last_events(journal: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` events, prefiltering by id to avoid shuffling other payloads."""
    last_ids = journal.select("id").orderBy(F.desc("id")).limit(count)
    candidates = journal.where(F.col("id") >= last_ids.agg(F.min("id")).scalar())
    return candidates.orderBy(F.desc("id")).limit(count)


def _with_location(journal: DataFrame, locations: DataFrame) -> DataFrame:
    def get_payload_field(name: str) -> Column:
        return null_if_empty(_EVENT.text(name))

    def parse_coordinate(name: str) -> Column:
        # Treat zero as missing: GPS receivers report it when they have no fix.
        value = parse_number(_EVENT.scalar_text(name), "double")
        return F.when(is_finite(value) & (value != 0), value)

    temperature = _EVENT.number("temperature_c")
    machine_type = _EVENT.text("machine_type")
    status = live_status(
        machine_type, temperature, _EVENT.text("state"), _EVENT.text("alarm_code")
    )
    events = _EVENT.parse(journal).select(
        "id",
        "received_at_utc",
        "broker",
        F.coalesce(get_payload_field("machine_id"), "machine_id").alias("machine_id"),
        machine_type.alias("machine_type"),
        F.coalesce(get_payload_field("supplier"), "supplier").alias("supplier"),
        *(get_payload_field(name).alias(f"own_{name}") for name in _PLACE_NAMES),
        *(parse_coordinate(name).alias(f"own_{name}") for name in _COORDINATES),
        F.coalesce(get_payload_field("batch_id"), _EVENT.text("lot_id")).alias(
            "batch_id"
        ),
        temperature.alias("temperature_c"),
        status.alias("status"),
    )
    return events.join(broadcast_if_small(locations), "machine_id", "left").withColumns(
        {
            name: F.coalesce(f"own_{name}", name)
            for name in (*_PLACE_NAMES, *_COORDINATES)
        }
    )
