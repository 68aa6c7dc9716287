"""Build storage compliance records per batch from plant sensors and the batch's data loggers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimewatch.functions.thermal import OK
from rimewatch.functions.times import MICROS_PER_MINUTE, add_seconds, micros_between
from rimewatch.operators.intervals import covered_intervals_and_gaps
from rimewatch.operators.joins import broadcast_if_small
from rimewatch.plans.loggers import ZERO_CELSIUS_IN_KELVIN
from rimewatch.plans.products import product_status
from rimewatch.plans.readings import (
    filter_eligible,
    flag_implausible_readings,
    with_rule,
)

DEFAULT_INTERVAL_SECONDS = 60
# The conventional activation energy divided by the gas constant, in kelvin.
ACTIVATION_KELVIN = 10_000


def batch_measurements(
    raw: DataFrame, rules: DataFrame, logger_events: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return plausible temperatures of registered batches, with source and coverage interval.

    ``batches`` provides each batch's product range, against which temperatures are checked.
    """
    common_cols = ("batch_id", "raw_hash", "event_time", "temperature_c")
    interval = F.col("expected_interval_seconds")
    plant_readings = (
        flag_implausible_readings(filter_eligible(with_rule(raw, rules)))
        .where(F.col("reject_reason").isNull())
        .select(
            *common_cols, "machine_id", F.lit("plant"), F.when(interval > 0, interval)
        )
    )
    logger_readings = logger_events.select(
        *common_cols, "sensor_id", F.lit("logger"), F.lit(None)
    )
    coverage_seconds = F.coalesce("seconds", F.lit(DEFAULT_INTERVAL_SECONDS))
    return (
        plant_readings.union(logger_readings)
        .toDF(*common_cols, "sensor_id", "source", "seconds")
        .where(F.col("temperature_c") + ZERO_CELSIUS_IN_KELVIN > 0)
        .join(broadcast_if_small(batches), "batch_id")
        .select(
            *common_cols,
            "source",
            "sensor_id",
            add_seconds("event_time", coverage_seconds).alias("covered_until"),
            (product_status() != OK).alias("is_out_of_range"),
        )
    )


def thermal_dossiers(measurements: DataFrame, batches: DataFrame) -> DataFrame:
    """Summarize measurement counts, coverage and mean kinetic temperature per registered batch."""
    zero_fill_cols = (
        "plant_count",
        "logger_count",
        "monitored_minutes",
        "out_of_range_minutes",
    )
    return (
        batches.join(_temperature_summary(measurements), "batch_id", "left")
        .join(_covered_times(measurements), "batch_id", "left")
        .fillna(0, list(zero_fill_cols))
        .select(
            "batch_id",
            "product_code",
            *zero_fill_cols,
            "first_breach_at",
            "longest_gap_minutes",
            "mean_kinetic_c",
        )
    )


def _temperature_summary(measurements: DataFrame) -> DataFrame:
    """Compute measurement counts, first breach time and mean kinetic temperature per batch.

    Rates are scaled relative to that of the highest temperature (log-sum-exp) to avoid underflow.
    """
    kelvin = (F.col("temperature_c") + ZERO_CELSIUS_IN_KELVIN).cast("double")
    log_rate = -ACTIVATION_KELVIN / kelvin
    count = F.col("count")
    mean_rate = F.sum(count * F.exp(log_rate - F.col("highest"))) / F.sum(count)
    mean_kelvin = -ACTIVATION_KELVIN / (F.max("highest") + F.ln(mean_rate))
    return (
        measurements.groupBy("batch_id", "temperature_c")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("source") == "plant").alias("plant_count"),
            F.min(F.when(F.col("is_out_of_range"), F.col("event_time"))).alias(
                "first_breach_at"
            ),
        )
        .withColumn("highest", F.max(log_rate).over(Window.partitionBy("batch_id")))
        .groupBy("batch_id")
        .agg(
            F.sum("plant_count").alias("plant_count"),
            (F.sum(count) - F.sum("plant_count")).alias("logger_count"),
            F.min("first_breach_at").alias("first_breach_at"),
            (mean_kelvin - float(ZERO_CELSIUS_IN_KELVIN)).alias("mean_kinetic_c"),
        )
    )


def _covered_times(measurements: DataFrame) -> DataFrame:
    """Compute monitored time, out-of-range time and the longest monitoring gap per batch.

    Intervals are merged in two groups: all measurements, and out-of-range measurements only.
    """
    breach_flags = F.explode(F.array_distinct(F.array(F.lit(False), "is_out_of_range")))
    exploded = measurements.withColumn("is_breach", breach_flags)
    is_breach = F.col("is_breach")
    is_covered = F.col("is_covered")

    def micros_where(condition: Column) -> Column:
        return F.when(condition, micros_between("since", "until")).otherwise(0)

    aggregates = {
        "monitored_minutes": F.sum(micros_where(is_covered & ~is_breach)),
        "out_of_range_minutes": F.sum(micros_where(is_covered & is_breach)),
        "longest_gap_minutes": F.max(micros_where(~is_covered & ~is_breach)),
    }
    return (
        covered_intervals_and_gaps(
            exploded, ("batch_id", "is_breach"), "event_time", "covered_until"
        )
        .groupBy("batch_id")
        .agg(
            *(
                (micros / MICROS_PER_MINUTE).alias(name)
                for name, micros in aggregates.items()
            )
        )
    )
