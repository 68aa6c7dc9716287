"""Data profiling for the capture journal: message volume, completeness and value distributions."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.json_trees import leaf_paths
from rimewatch.functions.numbers import interpolate
from rimewatch.functions.strict_json import JsonFields
from rimewatch.functions.text import null_if_empty
from rimewatch.functions.times import parse_timestamp, seconds_between, utc_hour
from rimewatch.operators.joins import broadcast_if_small, join_groups
from rimewatch.operators.ordered import with_row_number, with_lag
from rimewatch.operators.quantiles import exact_quantiles
from rimewatch.operators.repeats import find_duplicate_values
from rimewatch.operators.rows import row_count, repartition_if_small, top_per_key
from rimewatch.operators.slicing import Ordering, magnitude_band
from rimewatch.plans.readings import with_rule
from rimewatch.session import materialize

# Fields that every event needs for analysis, in addition to a valid timestamp.
REQUIRED_FIELDS = (
    "machine_id",
    "machine_type",
    "zone",
    "room_id",
    "temperature_c",
    "state",
)
TOP_VALUES_COUNT = 8
WHISKER_IQR_MULTIPLIER = Decimal("1.5")

_TEXTS = (
    "machine_id",
    "machine_type",
    "site_id",
    "zone",
    "room_id",
    "state",
    "supplier",
    "alarm_code",
)
_EVENT = JsonFields(
    "payload_json", texts=("timestamp", *_TEXTS), values=("temperature_c",)
)


def journal_events(journal: DataFrame) -> DataFrame:
    """Parse each journal row's payload into columns. Missing or unparseable fields are null."""
    events = _EVENT.parse(repartition_if_small(journal)).select(
        "id",
        "received_at_utc",
        parse_timestamp(_EVENT.text("timestamp")).alias("event_time"),
        *(_EVENT.text(name).alias(name) for name in _TEXTS),
        _EVENT.number("temperature_c").alias("temperature_c"),
    )
    delay = seconds_between("event_time", "received_at_utc")
    return events.withColumn("ingestion_delay_seconds", delay)


def quality_audit(journal: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize the journal's size, time coverage, duplicate hashes and missing values in one row.

    Payloads are parsed once and pre-aggregated by hour and set of JSON paths. All payload metrics
    are derived from that aggregate.
    """
    missing_flags = [parse_timestamp(_EVENT.text("timestamp")).isNull()]
    missing_flags += [~_EVENT.is_set(name) for name in REQUIRED_FIELDS]
    row_checks = _EVENT.parse(journal).select(
        "received_at_utc",
        _EVENT.text("machine_type").alias("machine_type"),
        leaf_paths(F.when(_EVENT.is_object(), F.col("payload_json"))).alias("paths"),
        (F.col("payload_json").isNotNull() & ~_EVENT.is_json()).alias("is_unreadable"),
        sum(flag.cast("int") for flag in missing_flags).alias("missing"),
    )
    summary = materialize(
        with_rule(row_checks, rules)
        .groupBy(utc_hour("received_at_utc").alias("hour"), "paths")
        .agg(
            F.count("*").alias("events"),
            F.min("received_at_utc").alias("first"),
            F.max("received_at_utc").alias("last"),
            F.count_if("is_unreadable").alias("unreadable"),
            F.sum("missing").alias("missing"),
            F.count_if("temperature_rule_eligible").alias("eligible"),
        )
    )
    duplicates = find_duplicate_values(journal, "raw_hash")
    return summary.agg(
        _sum_or_zero(F.col("events")).alias("event_count"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
        F.count_distinct("hour").alias("active_hour_count"),
        row_count(summary.select(F.explode("paths")).distinct()).alias(
            "payload_field_count"
        ),
        duplicates.agg(_sum_or_zero(F.col("count")))
        .scalar()
        .alias("duplicated_hash_count"),
        _sum_or_zero(F.col("unreadable")).alias("unreadable_json_count"),
        _sum_or_zero(F.col("missing")).alias("missing_required_count"),
        _sum_or_zero(F.col("eligible")).alias("eligible_count"),
    )


def events_per_hour(journal: DataFrame) -> DataFrame:
    """Count the messages received per hour, omitting hours with no messages."""
    return journal.groupBy(utc_hour("received_at_utc").alias("hour_start")).agg(
        F.count("*").alias("event_count")
    )


def status_report(journal: DataFrame, count: int = TOP_VALUES_COUNT) -> DataFrame:
    """Return ranked message counts: the total, all classifications and the top payload values.

    Ties are broken in favour of the label received first.
    """

    def build_label_struct(dimension: str, default: str | None) -> Column:
        label = F.coalesce(null_if_empty(_EVENT.text(dimension)), F.lit(default))
        return F.struct(F.lit(dimension).alias("dimension"), label.alias("label"))

    def count_by_label(labels: DataFrame) -> DataFrame:
        return labels.groupBy("dimension", "label").agg(
            F.count("*").alias("event_count"), F.min("id").alias("first_id")
        )

    frequency_order = [F.desc("event_count"), "first_id"]
    labels = F.array(
        *(
            build_label_struct(name, "n/a")
            for name in ("state", "machine_type", "supplier")
        ),
        build_label_struct("alarm_code", None),
    )
    value_counts = count_by_label(
        _EVENT.parse(journal)
        .where(_EVENT.is_filled_object())
        .select("id", F.inline(labels))
        .where(F.col("label").isNotNull())
    )
    class_counts = count_by_label(
        journal.select(
            "id",
            F.lit("classification").alias("dimension"),
            F.col("classification").alias("label"),
        )
    ).withColumn("rarity", -F.col("event_count"))
    class_ordering = Ordering((), ("rarity", "first_id"), band=magnitude_band)
    class_counts = (
        with_row_number(class_counts, class_ordering, "label_rank")
        .withColumn("label_rank", F.col("label_rank").cast("int"))
        .drop("rarity")
    )
    total = journal.agg(F.lit("total"), F.lit("all"), F.count("*"), F.lit(1))
    top_values = top_per_key(
        value_counts, ["dimension"], frequency_order, count, "label_rank"
    )
    return top_values.unionByName(class_counts).drop("first_id").union(total)


def machine_temperatures(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize events per machine and machine type.

    Includes the event count, exact temperature range and median, and first and last receipt times.
    """
    keys = ["machine_id", "machine_type"]
    histogram = materialize(
        events.groupBy(*keys, "temperature_c").agg(
            F.count("*").alias("count"),
            F.min("received_at_utc").alias("first_event"),
            F.max("received_at_utc").alias("last_event"),
        )
    )
    stats = histogram.groupBy(*keys).agg(
        F.sum("count").alias("event_count"),
        F.min("temperature_c").alias("temperature_min_c"),
        F.max("temperature_c").alias("temperature_max_c"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    medians = exact_quantiles(
        histogram, keys, "temperature_c", "count", {"temperature_median_c": 0.5}
    )
    return (
        join_groups(stats, medians, keys, "left")
        .join(broadcast_if_small(rules), "machine_type", "left")
        .select(
            *keys,
            "measurement_context",
            "event_count",
            "temperature_min_c",
            "temperature_median_c",
            "temperature_max_c",
            "first_event",
            "last_event",
        )
    )


def event_gaps(events: DataFrame) -> DataFrame:
    """Return events with a valid timestamp and the seconds since the machine's previous event."""
    valid_events = events.select("id", "machine_id", "event_time").dropna()
    ordering = Ordering(("machine_id",), ("event_time", "id"))
    return with_lag(
        valid_events, ordering, "previous_time", F.col("event_time")
    ).select(
        *valid_events.columns,
        seconds_between("previous_time", "event_time").alias("gap_seconds"),
    )


def gap_summary(events: DataFrame) -> DataFrame:
    """Compute each machine's event count and exact median and maximum gap between events."""
    machine_events = materialize(
        events.where(F.col("machine_id").isNotNull()).select(
            "id", "machine_id", "event_time"
        )
    )
    histogram = event_gaps(machine_events).groupBy("machine_id", "gap_seconds").count()
    quantiles = {"median_gap_seconds": 0.5, "max_gap_seconds": 1.0}
    gap_stats = exact_quantiles(
        histogram, ["machine_id"], "gap_seconds", "count", quantiles
    )
    return (
        machine_events.groupBy("machine_id")
        .agg(F.count("*").alias("event_count"))
        .join(gap_stats, "machine_id", "left")
    )


def temperature_box_plots(events: DataFrame) -> DataFrame:
    """Compute temperature quartiles, whiskers and outlier counts per machine type."""
    histogram = materialize(
        events.select("machine_type", "temperature_c")
        .dropna(subset="machine_type")
        .where(F.col("temperature_c").isNotNull())
        .groupBy("machine_type", "temperature_c")
        .count()
    )
    quartiles = {"q1_c": 0.25, "median_c": 0.5, "q3_c": 0.75}
    q1, q3 = F.col("q1_c"), F.col("q3_c")
    box_stats = exact_quantiles(
        histogram, ["machine_type"], "temperature_c", "count", quartiles
    ).withColumns(
        {
            "lower_fence": interpolate(q1, q3, -WHISKER_IQR_MULTIPLIER),
            "upper_fence": interpolate(q1, q3, 1 + WHISKER_IQR_MULTIPLIER),
        }
    )
    temperature = F.col("temperature_c")
    is_inlier = temperature.between(F.col("lower_fence"), F.col("upper_fence"))
    return (
        join_groups(histogram, box_stats, ["machine_type"])
        .groupBy("machine_type")
        .agg(
            F.sum("count").alias("reading_count"),
            *(F.max(name).alias(name) for name in quartiles),
            F.min(F.least(F.when(is_inlier, temperature), q1)).alias("lower_whisker_c"),
            F.max(F.greatest(F.when(is_inlier, temperature), q3)).alias(
                "upper_whisker_c"
            ),
            _sum_or_zero(F.when(~is_inlier, F.col("count"))).alias("outlier_count"),
        )
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
