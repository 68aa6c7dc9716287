"""Build the tables for the quality and operations dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.numbers import rounded_percent
from rimewatch.functions.text import starts_with_any
from rimewatch.functions.thermal import COLD_MAX_C, COLD_MIN_C, live_status
from rimewatch.functions.times import add_seconds, utc_date
from rimewatch.operators.ordered import with_row_number
from rimewatch.operators.rows import max_subquery, top_per_key
from rimewatch.operators.slicing import Ordering
from rimewatch.plans.marts import DAILY_KEY, daily_quality
from rimewatch.plans.readings import filter_eligible, is_out_of_range, qualify_readings

RECENT_SECONDS = 30 * 60
RECENT_COUNT = 12

# A room id starts with its class: cold room, cold dock, freezer, laboratory, production, utilities.
ROOM_CLASSES = ("CR", "DK", "FZ", "LB", "PR", "UT")
COLD_ROOM_PREFIXES = ("CR-", "DK-")
AMBIENT_MIN_C = 18
AMBIENT_MAX_C = 24
# Status labels displayed in the room panel.
IN_RANGE_LABEL = "Dans la plage"
ALERT_LABEL = "Alerte"

_EVENT_ORDER = ("event_time", "raw_hash")


def headline_kpis(daily_mart: DataFrame) -> DataFrame:
    """Sum the eligible and out-of-range counts, and compute compliance as a ratio of totals."""
    eligible_count = F.sum("eligible_reading_count")
    compliant_count = F.sum("compliant_reading_count")
    return daily_mart.agg(
        eligible_count.alias("eligible_reading_count"),
        (eligible_count - compliant_count).alias("out_of_range_count"),
        rounded_percent(compliant_count, eligible_count).alias("compliance_pct"),
    )


def status_breakdown(daily_mart: DataFrame) -> DataFrame:
    """Return too-cold, too-hot and compliant percentages per day and room, with a display label."""
    label = F.concat(
        F.date_format("observation_date", "dd/MM/yyyy"), F.lit(" | "), "room_id"
    )
    percentages = (
        rounded_percent(
            F.col(f"{status}_reading_count"), F.col("eligible_reading_count")
        ).alias(f"{status}_pct")
        for status in ("too_cold", "too_hot", "compliant")
    )
    return daily_mart.select(*DAILY_KEY, label.alias("scope_label"), *percentages)


def threshold_series(qualified: DataFrame) -> DataFrame:
    """Return each room's temperatures and thresholds, numbered in event-time order."""
    cols = (
        "raw_hash",
        "event_time",
        "temperature_c",
        "threshold_min_c",
        "threshold_max_c",
    )
    points = (
        filter_eligible(qualified)
        .where(F.col("room_id").isNotNull())
        .select("room_id", *cols)
    )
    numbered = with_row_number(
        points, Ordering(("room_id",), _EVENT_ORDER), "point_number"
    )
    return numbered.select("room_id", "point_number", *cols)


def out_of_range_list(qualified: DataFrame) -> DataFrame:
    """Return all out-of-range readings, numbered newest first for pagination."""
    cols = (
        "event_time",
        "room_id",
        "machine_id",
        "batch_id",
        "temperature_c",
        "temperature_status",
        "temperature_deviation_c",
        "alarm_code",
    )
    breaches = (
        filter_eligible(qualified).where(is_out_of_range()).select("raw_hash", *cols)
    )
    ranked = with_row_number(
        breaches, Ordering((), _EVENT_ORDER, descending=True), "list_position"
    )
    return ranked.select("raw_hash", "list_position", *cols)


def filter_time_range(readings: DataFrame, start: Column, end: Column) -> DataFrame:
    """Filter readings to event times between ``start`` and ``end``, inclusive."""
    return readings.where(F.col("event_time").between(start, end))


def filter_readings(
    readings: DataFrame, start: Column | None, end: Column | None, room_id: str | None
) -> DataFrame:
    """Apply optional time range and room filters that can be pushed down to the scan."""
    if start is not None:
        readings = readings.where(F.col("event_time") >= start)
        readings = readings.where(F.col("event_date") >= utc_date(start))
    if end is not None:
        readings = readings.where(F.col("event_time") <= end)
        readings = readings.where(F.col("event_date") <= utc_date(end))
    return readings if room_id is None else readings.where(F.col("room_id") == room_id)


def recent_readings(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Return the last 30 minutes of readings. ``now`` defaults to the latest ``received_at``."""
    now = max_subquery(raw, "received_at") if now is None else now
    return filter_time_range(raw, add_seconds(now, -RECENT_SECONDS), now)


def temperature_points(raw: DataFrame) -> DataFrame:
    """Return all non-null temperatures as room time series points, regardless of machine type."""
    return raw.where(F.col("temperature_c").isNotNull()).select(
        "raw_hash", "site_id", "room_id", "event_time", "temperature_c"
    )


def latest_readings_per_site(
    raw: DataFrame, now: Column | None = None, limit: int = RECENT_COUNT
) -> DataFrame:
    """Return the latest ``limit`` readings per site from the 30 minutes up to ``now``."""
    return last_signals(recent_readings(raw, now), limit)


def last_signals(raw: DataFrame, limit: int = RECENT_COUNT) -> DataFrame:
    """Return the latest ``limit`` readings per site."""
    recency_order = [F.desc(name) for name in _EVENT_ORDER]
    return top_per_key(raw, ["site_id"], recency_order, limit, "recency_rank").select(
        "site_id",
        "recency_rank",
        "raw_hash",
        "event_time",
        "machine_id",
        "zone",
        "room_id",
        "temperature_c",
        "state",
        F.coalesce("alarm_code", F.lit("-")).alias("alarm"),
    )


def room_ranges(raw: DataFrame) -> DataFrame:
    """Return each room's min, max and current temperature with the fixed range for its class."""
    is_cold_room = starts_with_any(F.col("room_id"), COLD_ROOM_PREFIXES)
    minimum = (
        F.when(is_cold_room, COLD_MIN_C).otherwise(AMBIENT_MIN_C).cast("decimal(7,3)")
    )
    maximum = (
        F.when(is_cold_room, COLD_MAX_C).otherwise(AMBIENT_MAX_C).cast("decimal(7,3)")
    )
    state = F.when(F.col("current_c").between(minimum, maximum), IN_RANGE_LABEL)
    return (
        _room_temperatures(raw)
        .groupBy("room_id")
        .agg(
            F.min("temperature_c").alias("observed_min_c"),
            _latest_reading("temperature_c")["temperature_c"].alias("current_c"),
            F.max("temperature_c").alias("observed_max_c"),
        )
        .withColumns(
            {
                "reference_min_c": minimum,
                "reference_max_c": maximum,
                "range_state": state.otherwise(ALERT_LABEL),
            }
        )
    )


def site_temperature_grid(raw: DataFrame) -> DataFrame:
    """Pivot to one row per site with the maximum current temperature for each room class."""
    latest_by_room = (
        _room_temperatures(raw)
        .where(F.col("site_id").isNotNull())
        .groupBy("site_id", "room_id")
        .agg(_latest_reading("temperature_c")["temperature_c"].alias("current_c"))
    )
    max_by_class = (
        F.max(
            F.when(F.col("room_id").startswith(f"{room_class}-"), F.col("current_c"))
        ).alias(f"{room_class.lower()}_c")
        for room_class in ROOM_CLASSES
    )
    return latest_by_room.groupBy("site_id").agg(*max_by_class)


def machine_states(raw: DataFrame) -> DataFrame:
    """Return each machine's latest reading and live status, for batch or streaming input."""
    cols = ("room_id", "batch_id", "temperature_c", "state", "alarm_code")
    status = live_status(
        *map(F.col, ("machine_type", "temperature_c", "state", "alarm_code"))
    )
    return (
        raw.groupBy("machine_id")
        .agg(
            _latest_reading("machine_type", *cols).alias("newest"),
            F.count("*").alias("reading_count"),
        )
        .select("machine_id", "newest.*", "reading_count")
        .select(
            "machine_id",
            "raw_hash",
            "event_time",
            *cols,
            status.alias("status"),
            "reading_count",
        )
    )


def build_panel(
    name: str, raw: DataFrame, rules: DataFrame, limit: int = RECENT_COUNT
) -> DataFrame:
    """Build the named panel's table from readings. ``limit`` only applies to ``last-signals``."""
    qualified = qualify_readings(raw, rules)
    builders = {
        "headline": lambda: headline_kpis(daily_quality(qualified, grain=())),
        "status-breakdown": lambda: status_breakdown(daily_quality(qualified)),
        "threshold-series": lambda: threshold_series(qualified),
        "out-of-range": lambda: out_of_range_list(qualified),
        "last-signals": lambda: last_signals(raw, limit),
        "temperatures": lambda: temperature_points(raw),
        "room-ranges": lambda: room_ranges(raw),
        "room-mosaic": lambda: site_temperature_grid(raw),
        "machine-states": lambda: machine_states(raw),
    }
    if name not in builders:
        raise ValueError(f"no panel is named {name}; there are {', '.join(builders)}")
    return builders[name]()


def _room_temperatures(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("room_id").isNotNull() & F.col("temperature_c").isNotNull())


def _latest_reading(*columns: str) -> Column:
    """Aggregate to a struct of the latest reading's event time, hash and given columns."""
    return F.max(F.struct(*_EVENT_ORDER, *columns))
