"""Guardrail metrics for data completeness and freshness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.numbers import percent, rounded_ratio
from rimewatch.functions.text import is_non_empty
from rimewatch.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    minutes_between,
    seconds_between,
    utc_date,
)
from rimewatch.operators.rows import max_subquery
from rimewatch.plans.readings import filter_eligible

# Service-level objectives.
COVERAGE_TARGET_PCT = 99
AVAILABILITY_TARGET_MINUTES = 15
FRESHNESS_WARNING_SECONDS = 30 * 60
FRESHNESS_ERROR_SECONDS = 2 * 60 * 60
SILENCE_SECONDS = 300


def data_coverage(qualified: DataFrame) -> DataFrame:
    """Compare received and expected reading counts per machine and day.

    The expected count covers the time between the machine's first and last reading of the day.
    """
    interval = F.max("expected_interval_seconds").cast("long") * MICROS_PER_SECOND
    span = micros_between(F.min("event_time"), F.max("event_time"))
    return (
        qualified.where(F.col("expected_interval_seconds") > 0)
        .groupBy(
            "machine_id",
            "machine_type",
            utc_date("event_time").alias("observation_date"),
        )
        .agg(
            F.count("*").alias("received_count"),
            (rounded_ratio(span, interval, 0).cast("long") + 1).alias("expected_count"),
        )
        .withColumns(_coverage(F.col("received_count"), F.col("expected_count")))
    )


def threshold_coverage(qualified: DataFrame) -> DataFrame:
    """Count readings without a rule per site and check that all eligible ones have both bounds."""
    is_eligible = F.col("temperature_rule_eligible")
    has_range = (
        F.col("threshold_min_c").isNotNull() & F.col("threshold_max_c").isNotNull()
    )
    eligible_count = F.count_if(is_eligible)
    covered_count = F.count_if(is_eligible & has_range)
    return qualified.groupBy("site_id").agg(
        F.count("*").alias("reading_count"),
        F.count_if(~F.col("has_rule")).alias("unruled_count"),
        eligible_count.alias("eligible_count"),
        covered_count.alias("covered_count"),
        percent(covered_count, eligible_count).alias("coverage_pct"),
        F.when(eligible_count > 0, covered_count == eligible_count).alias(
            "meets_target"
        ),
    )


def batch_coverage(qualified: DataFrame, batches: DataFrame) -> DataFrame:
    """Count eligible readings with a registered, missing or unknown batch per site and day."""

    def count_readings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    has_batch = is_non_empty(F.col("batch_id"))
    is_registered = F.col("is_registered").isNotNull()
    return (
        filter_eligible(qualified)
        .groupBy(
            "site_id", utc_date("event_time").alias("observation_date"), "batch_id"
        )
        .count()
        .join(
            batches.select("batch_id", F.lit(True).alias("is_registered")),
            "batch_id",
            "left",
        )
        .groupBy("site_id", "observation_date")
        .agg(
            F.sum("count").alias("required_count"),
            count_readings_if(has_batch & is_registered).alias("matched_count"),
            count_readings_if(~has_batch).alias("missing_count"),
            count_readings_if(has_batch & ~is_registered).alias("unknown_count"),
        )
        .withColumns(_coverage(F.col("matched_count"), F.col("required_count")))
    )


def availability_delay(raw: DataFrame) -> DataFrame:
    """Compute the latency from the last receipt to the last load per site and received date."""
    freshness = minutes_between(F.max("received_at"), F.max("loaded_at"))
    is_slow = minutes_between("received_at", "loaded_at") > AVAILABILITY_TARGET_MINUTES
    return raw.groupBy("site_id", utc_date("received_at").alias("received_date")).agg(
        F.max("received_at").alias("last_received_at"),
        F.max("loaded_at").alias("available_at"),
        freshness.alias("freshness_minutes"),
        (freshness <= AVAILABILITY_TARGET_MINUTES).alias("meets_target"),
        F.count_if(is_slow).alias("slow_reading_count"),
    )


def load_freshness(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Check load freshness per site. ``now`` defaults to the latest load time across all sites."""
    sites = raw.groupBy("site_id").agg(F.max("loaded_at").alias("last_loaded_at"))
    now = max_subquery(sites, "last_loaded_at") if now is None else now
    sites_with_age = sites.withColumn(
        "age_seconds", seconds_between("last_loaded_at", now)
    )
    return sites_with_age.withColumn("status", freshness_status(F.col("age_seconds")))


def freshness_status(age_seconds: Column) -> Column:
    """Classify the time since the last load as ``pass``, ``warn`` or ``error``."""
    return (
        F.when(age_seconds > FRESHNESS_ERROR_SECONDS, "error")
        .when(age_seconds > FRESHNESS_WARNING_SECONDS, "warn")
        .otherwise("pass")
    )


def silent_machines(
    raw: DataFrame, locations: DataFrame, now: Column | None = None
) -> DataFrame:
    """Return machines with no recent events, including registered ones with no events at all.

    ``now`` defaults to the latest ``received_at`` across all machines.
    """
    now = max_subquery(raw, "received_at") if now is None else now
    registry = locations.select(
        "machine_id", "room_id", F.lit(True).alias("is_registered")
    )
    return (
        raw.groupBy("machine_id")
        .agg(F.max("event_time").alias("last_event_time"))
        .join(registry, "machine_id", "full")
        .select(
            "machine_id",
            F.col("is_registered").isNotNull().alias("is_registered"),
            "room_id",
            "last_event_time",
            seconds_between("last_event_time", now).alias("silent_seconds"),
        )
        .where(
            F.col("last_event_time").isNull()
            | (F.col("silent_seconds") > SILENCE_SECONDS)
        )
    )


def _coverage(actual_count: Column, expected_count: Column) -> dict[str, Column]:
    return {
        "coverage_pct": percent(actual_count, expected_count),
        "meets_target": actual_count * 100 >= expected_count * COVERAGE_TARGET_PCT,
    }
