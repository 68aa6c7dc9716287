"""Analytics marts: daily quality, batch traceability and conformity at multiple grains."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.numbers import rounded_percent, rounded_ratio
from rimewatch.functions.thermal import OK, TOO_COLD, TOO_HOT
from rimewatch.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    total_micros,
    utc_date,
)
from rimewatch.plans.excursions import degree_minutes
from rimewatch.plans.readings import filter_eligible

ROOM_GRAIN = ("zone", "room_id")
DAILY_KEY = ("observation_date", *ROOM_GRAIN)
CONFORMITY_GRAINS = {"batch": "batch_id", "room": "room_id", "site": "site_id"}


def status_count(status: str) -> Column:
    """Return an aggregate expression counting readings with the given temperature status."""
    return F.count_if(F.col("temperature_status") == status)


def compliance_measures() -> list[Column]:
    """Return aggregate expressions for reading counts by status and the compliance rate."""
    return [
        F.count("*").alias("eligible_reading_count"),
        status_count(OK).alias("compliant_reading_count"),
        status_count(TOO_COLD).alias("too_cold_reading_count"),
        status_count(TOO_HOT).alias("too_hot_reading_count"),
        rounded_percent(status_count(OK), F.count("*")).alias(
            "temperature_compliance_rate_pct"
        ),
    ]


def daily_quality(
    qualified_df: DataFrame, grain: Sequence[str] = ROOM_GRAIN
) -> DataFrame:
    """Aggregate compliance, temperature and ingestion delay metrics by event date and grain.

    Uses a single aggregation with exact sums, so batch and streaming results are identical.
    """
    avg_delay = rounded_ratio(
        total_micros("event_time", "received_at"), F.count("*") * MICROS_PER_SECOND, 3
    )
    avg_temperature = rounded_ratio(F.sum("temperature_c"), F.count("temperature_c"), 2)
    max_deviation = F.round(F.max("temperature_deviation_c"), 2).cast("double")
    return (
        filter_eligible(qualified_df)
        .groupBy(utc_date("event_time").alias("observation_date"), *grain)
        .agg(
            *compliance_measures(),
            avg_temperature.alias("average_temperature_c"),
            max_deviation.alias("maximum_deviation_c"),
            avg_delay.alias("average_ingestion_delay_seconds"),
        )
    )


def batch_traceability(episodes_df: DataFrame) -> DataFrame:
    """Summarise each batch's confirmed excursion episodes across all machines."""
    duration_micros = total_micros("excursion_started_at", "excursion_ended_at").cast(
        "double"
    )
    return (
        episodes_df.where(F.col("is_confirmed") & F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.min("excursion_started_at").alias("first_excursion_at"),
            F.max("excursion_ended_at").alias("last_excursion_at"),
            F.count("*").alias("excursion_count"),
            (duration_micros / MICROS_PER_MINUTE).alias(
                "observed_excursion_duration_minutes"
            ),
            degree_minutes(F.sum("degree_micros")).alias("excursion_degree_minutes"),
            F.max("maximum_deviation_c").alias("maximum_deviation_c"),
            F.lit(True).alias("has_confirmed_excursion"),
        )
    )


def conformity(
    qualified_df: DataFrame, grains: Mapping[str, str] = CONFORMITY_GRAINS
) -> DataFrame:
    """Compute compliance for each value of each grain column in a single pass over the readings."""
    grain_structs = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), F.col(column).alias("grain_value"))
            for grain, column in grains.items()
        )
    )
    return (
        filter_eligible(qualified_df)
        .select(
            F.inline(grain_structs), "temperature_status", "temperature_deviation_c"
        )
        .groupBy("grain", "grain_value")
        .agg(
            F.count("*").alias("eligible_reading_count"),
            status_count(OK).alias("compliant_reading_count"),
            rounded_percent(status_count(OK), F.count("*")).alias(
                "compliance_rate_pct"
            ),
            F.max("temperature_deviation_c").alias("maximum_deviation_c"),
        )
    )
