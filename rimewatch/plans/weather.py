"""Parse saved weather API responses into snapshots, check their integrity and enrich readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.json_trees import canonical_hash
from rimewatch.functions.strict_json import JsonFields
from rimewatch.functions.times import utc_hour
from rimewatch.operators.asof import with_latest_observation
from rimewatch.operators.ordered import with_row_number
from rimewatch.operators.rows import (
    first_per_key,
    repartition_if_small,
    with_column_evaluated_once,
)
from rimewatch.operators.slicing import Ordering
from rimewatch.operators.typed_fields import TypedField, with_typed_fields
from rimewatch.plans.readings import filter_eligible
from rimewatch.session import materialize

FILE_PATTERN = "weather_*.json"

_DOCUMENT = JsonFields(
    "document_text",
    texts=("payload_hash", "source", "source_url", "site_id", "fetched_at"),
    values=("requested_location", "payload"),
)
_LOCATION = JsonFields("requested_location", values=("latitude", "longitude"))
_PAYLOAD = JsonFields("payload", values=("current",))
_CURRENT = JsonFields(
    "current",
    values=(
        "time",
        "temperature_2m",
        "relative_humidity_2m",
        "weather_code",
        "wind_speed_10m",
    ),
)

_SNAPSHOT_FIELDS = {
    "payload_hash": TypedField(_DOCUMENT, "payload_hash", required=True),
    "source_name": TypedField(_DOCUMENT, "source", required=True),
    "source_url": TypedField(_DOCUMENT, "source_url", required=True),
    "site_id": TypedField(_DOCUMENT, "site_id", required=True),
    "requested_latitude": TypedField(
        _LOCATION, "latitude", "decimal(9,6)", required=True
    ),
    "requested_longitude": TypedField(
        _LOCATION, "longitude", "decimal(9,6)", required=True
    ),
    "fetched_at": TypedField(_DOCUMENT, "fetched_at", "timestamp", required=True),
    "observed_at": TypedField(_CURRENT, "time", "timestamp"),
    "temperature_c": TypedField(_CURRENT, "temperature_2m", "decimal(6,3)"),
    "relative_humidity_pct": TypedField(
        _CURRENT, "relative_humidity_2m", "decimal(6,3)"
    ),
    "weather_code": TypedField(_CURRENT, "weather_code", "int"),
    "wind_speed_kmh": TypedField(_CURRENT, "wind_speed_10m", "decimal(7,3)"),
}
SNAPSHOT_COLUMNS = ("payload_hash", "file_name", *list(_SNAPSHOT_FIELDS)[1:])


def filter_weather_files(documents: DataFrame) -> DataFrame:
    """Keep documents whose file name matches ``FILE_PATTERN``, which excludes partial downloads."""
    prefix, suffix = FILE_PATTERN.split("*")
    name = F.col("file_name")
    return documents.where(name.startswith(prefix) & name.endswith(suffix))


def validate_documents(documents: DataFrame) -> DataFrame:
    """Parse weather files into typed snapshot columns and add ``reject_reason`` (null if valid)."""
    parsed = _DOCUMENT.parse(repartition_if_small(filter_weather_files(documents)))
    for nested, parent in (
        (_LOCATION, _DOCUMENT),
        (_PAYLOAD, _DOCUMENT),
        (_CURRENT, _PAYLOAD),
    ):
        parsed = nested.parse_inside(parsed, parent)
    reason = (
        F.when(~_DOCUMENT.is_object(), "invalid_json")
        .when(~_PAYLOAD.is_object(), "payload_not_object")
        .when(F.col("has_unfit_value"), "unfit_value")
    )
    typed = with_typed_fields(parsed, _SNAPSHOT_FIELDS)
    return with_column_evaluated_once(typed, "reject_reason", reason).select(
        *SNAPSHOT_COLUMNS, "modified_at", "document_text", "reject_reason"
    )


def deduplicate_snapshots(validated: DataFrame) -> DataFrame:
    """Deduplicate valid snapshots by payload hash, keeping the first by file name."""
    accepted = validated.where(F.col("reject_reason").isNull()).select(
        *SNAPSHOT_COLUMNS
    )
    return first_per_key(accepted, ["payload_hash"], ["file_name"])


def rank_snapshots_by_recency(snapshots: DataFrame) -> DataFrame:
    """Rank each site's snapshots by fetch time, latest first, to verify that collection works."""
    measures = ("observed_at", "temperature_c", "relative_humidity_pct")
    order_by = ("fetched_at", "payload_hash")
    df = materialize(snapshots.select("site_id", *order_by, *measures))
    return with_row_number(
        df, Ordering(("site_id",), order_by, descending=True), "recency_rank"
    )


def find_hash_mismatches(documents: DataFrame) -> DataFrame:
    """Return files whose stored and recomputed payload hashes differ, or where either is null."""
    payloads = (
        _DOCUMENT.parse(repartition_if_small(filter_weather_files(documents)))
        .withColumn("payload_text", _DOCUMENT.object_text("payload"))
        .where(F.col("payload_text").isNotNull())
    )
    computed_hash = canonical_hash(
        F.col("payload_text"), spaced=False, ascii_only=False
    )
    return (
        with_column_evaluated_once(payloads, "computed_hash", computed_hash)
        .select(
            "file_name",
            _DOCUMENT.text("site_id").alias("site_id"),
            _DOCUMENT.text("payload_hash").alias("stored_hash"),
            "computed_hash",
        )
        .where(F.coalesce(F.col("stored_hash") != F.col("computed_hash"), F.lit(True)))
    )


def get_latest_documents(validated: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each site's last modified file, left-joined to stored snapshots on payload hash."""
    files = validated.where(F.col("site_id").isNotNull()).select(
        "site_id", "file_name", "modified_at", "payload_hash"
    )
    latest_files = first_per_key(
        files, ["site_id"], [F.desc("modified_at"), F.desc("file_name")]
    )
    loaded = snapshots.select(
        "payload_hash", "fetched_at", "observed_at", "temperature_c"
    )
    return latest_files.join(loaded, "payload_hash", "left").select(
        *files.columns,
        F.col("fetched_at").isNotNull().alias("is_loaded"),
        F.col("fetched_at").alias("snapshot_fetched_at"),
        "observed_at",
        "temperature_c",
    )


def with_outside_temperature(
    df: DataFrame, snapshots: DataFrame, time_column: str = "event_time"
) -> DataFrame:
    """Add ``outside_c`` and ``outside_observed_at`` with an as-of join on site and ``time_column``.

    Ties on observation time are broken by the latest fetch, which holds the revised observation.
    """
    fields = ("observed_at", "fetched_at", "payload_hash", "temperature_c")
    observations = materialize(snapshots.select("site_id", *fields).dropna())
    return (
        with_latest_observation(
            df, observations, ["site_id"], time_column, fields, "weather"
        )
        .withColumn("outside_c", F.col("weather.temperature_c"))
        .withColumn("outside_observed_at", F.col("weather.observed_at"))
        .drop("weather")
    )


def hourly_temperature_delta(qualified: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Average the inside and outside temperatures and their difference per site, zone and hour."""
    readings = (
        filter_eligible(qualified)
        .where(F.col("temperature_c").isNotNull())
        .select("site_id", "zone", "event_time", "temperature_c")
    )
    outside = F.col("outside_c")
    inside = F.when(outside.isNotNull(), F.col("temperature_c"))

    def mean(value: Column) -> Column:
        return F.try_divide(F.sum(value).cast("double"), F.count(outside))

    return (
        with_outside_temperature(readings, snapshots)
        .groupBy("site_id", "zone", utc_hour("event_time").alias("hour_start"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count(outside).alias("matched_count"),
            mean(inside).alias("average_inside_c"),
            mean(outside).alias("average_outside_c"),
            mean(outside - inside).alias("average_delta_c"),
        )
    )
