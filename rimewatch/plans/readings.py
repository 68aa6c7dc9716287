"""Stage and qualify raw readings to build the base views for all marts and indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.hashing import pseudonym
from rimewatch.functions.text import null_if_empty
from rimewatch.functions.thermal import (
    NOT_APPLICABLE,
    TOO_COLD,
    TOO_HOT,
    range_deviation,
    range_status,
)
from rimewatch.functions.times import seconds_between
from rimewatch.operators.joins import broadcast_if_small

ABSOLUTE_ZERO_C = -273.15
PLAUSIBLE_MARGIN_C = 50

FACT_COLUMNS = (
    "raw_hash",
    "source_event_id",
    "event_time",
    "received_at",
    "loaded_at",
    "topic",
    "machine_id",
    "machine_type",
    "measurement_context",
    "supplier",
    "site_id",
    "zone",
    "room_id",
    "batch_id",
    "temperature_c",
    "humidity_pct",
    "pressure_bar",
    "vibration_mm_s",
    "motor_current_a",
    "rpm",
    "cycle_count",
    "state",
    "alarm_code",
    "threshold_min_c",
    "threshold_max_c",
    "temperature_rule_eligible",
    "temperature_status",
    "temperature_deviation_c",
    "ingestion_delay_seconds",
)


def stage_readings(raw_df: DataFrame) -> DataFrame:
    """Normalise raw readings: upper-case states and alarm codes, and add the ingestion delay."""
    return raw_df.where(
        F.col("event_time").isNotNull() & F.col("machine_id").isNotNull()
    ).withColumns(
        {
            "state": F.upper("state"),
            "alarm_code": F.upper(null_if_empty(F.col("alarm_code"))),
            "ingestion_delay_seconds": seconds_between("event_time", "received_at"),
        }
    )


def with_rule(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Left join rules on ``machine_type``, marking rows with no matching rule as ineligible."""
    return df.join(broadcast_if_small(rules_df), "machine_type", "left").withColumns(
        {
            "has_rule": F.col("temperature_rule_eligible").isNotNull(),
            "temperature_rule_eligible": F.coalesce(
                "temperature_rule_eligible", F.lit(False)
            ),
        }
    )


def qualify_readings(raw_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Stage readings and add a temperature status and deviation using each machine type's rule.

    Process temperatures, such as a steriliser's, have no storage range and are NOT_APPLICABLE.
    """
    range_args = (
        F.col("temperature_c"),
        F.col("threshold_min_c"),
        F.col("threshold_max_c"),
    )
    is_eligible = F.col("temperature_rule_eligible")
    status = F.when(is_eligible, range_status(*range_args)).otherwise(NOT_APPLICABLE)
    deviation = F.when(is_eligible, range_deviation(*range_args))
    return with_rule(stage_readings(raw_df), rules_df).withColumns(
        {"temperature_status": status, "temperature_deviation_c": deviation}
    )


def filter_eligible(qualified_df: DataFrame) -> DataFrame:
    """Return the readings to which a temperature range applies."""
    return qualified_df.where("temperature_rule_eligible")


def is_out_of_range() -> Column:
    """Return whether a qualified reading is outside its temperature range."""
    return F.col("temperature_status").isin(TOO_COLD, TOO_HOT)


def measured_in_range(qualified_df: DataFrame) -> DataFrame:
    """Return eligible readings whose temperature is non-null and within range."""
    return filter_eligible(qualified_df).where(
        F.col("temperature_c").isNotNull() & ~is_out_of_range()
    )


def flag_implausible_readings(
    qualified_df: DataFrame, margin_c: int = PLAUSIBLE_MARGIN_C
) -> DataFrame:
    """Add ``reject_reason`` for temperatures that indicate a faulty sensor; null otherwise."""
    return qualified_df.withColumn(
        "reject_reason",
        F.when(F.col("temperature_c") < ABSOLUTE_ZERO_C, "below_absolute_zero").when(
            (F.col("temperature_c") < F.col("threshold_min_c") - margin_c)
            | (F.col("temperature_c") > F.col("threshold_max_c") + margin_c),
            F.when(F.col("temperature_rule_eligible"), "far_from_range"),
        ),
    )


def pseudonymize(raw_df: DataFrame, salt: str) -> DataFrame:
    """Replace site, room and batch IDs with salted tokens and drop other columns exposing them."""
    return raw_df.select(
        "raw_hash",
        "event_time",
        pseudonym(F.col("site_id"), salt).alias("site_token"),
        pseudonym(F.col("room_id"), salt).alias("room_token"),
        pseudonym(F.col("batch_id"), salt).alias("batch_token"),
        "machine_id",
        "machine_type",
        "zone",
        "temperature_c",
        "state",
        "alarm_code",
    )
