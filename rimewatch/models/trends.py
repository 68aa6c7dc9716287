"""Least-squares regressions per machine and room, each fitted in a single mergeable aggregation.

Only in-range readings are used, so that an excursion is not mistaken for a trend.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    seconds_between,
)
from rimewatch.plans.readings import measured_in_range
from rimewatch.plans.weather import with_outside_temperature

MIN_POINTS = 30
MIN_DRIFT_SPAN_SECONDS = SECONDS_PER_DAY


def sensor_drift(qualified_df: DataFrame) -> DataFrame:
    """Return each machine's temperature trend in degrees per day and its latest fitted value."""
    event_micros = F.unix_micros("event_time").cast("double")
    temperature = F.col("temperature_c").cast("double")
    slope = F.regr_slope(temperature, event_micros)
    # Average as decimals: summing billions of epoch times as doubles makes the fit imprecise.
    mean_micros = F.avg(F.unix_micros("event_time").cast("decimal(19,0)")).cast(
        "double"
    )
    return (
        measured_in_range(qualified_df)
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("point_count"),
            (slope * (SECONDS_PER_DAY * MICROS_PER_SECOND)).alias("slope_c_per_day"),
            (F.avg(temperature) + slope * (F.max(event_micros) - mean_micros)).alias(
                "fitted_last_c"
            ),
            seconds_between(F.min("event_time"), F.max("event_time")).alias("span"),
        )
        .where(
            (F.col("point_count") >= MIN_POINTS)
            & (F.col("span") >= MIN_DRIFT_SPAN_SECONDS)
        )
        .drop("span")
    )


def weather_sensitivity(qualified_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Regress room temperature on outside temperature; return slope, intercept and correlation."""
    readings_df = (
        measured_in_range(qualified_df)
        .where(F.col("room_id").isNotNull() & F.col("site_id").isNotNull())
        .select("site_id", "room_id", "machine_type", "event_time", "temperature_c")
    )
    inside_c = F.col("temperature_c").cast("double")
    outside_c = F.col("outside_c").cast("double")
    correlation = F.try_divide(
        F.covar_pop(inside_c, outside_c),
        F.stddev_pop(inside_c) * F.stddev_pop(outside_c),
    )
    return (
        with_outside_temperature(readings_df, snapshots_df)
        .where(outside_c.isNotNull())
        .groupBy("room_id", "machine_type")
        .agg(
            F.count("*").alias("point_count"),
            F.regr_slope(inside_c, outside_c).alias("slope"),
            F.regr_intercept(inside_c, outside_c).alias("intercept_c"),
            F.when(F.min(inside_c) < F.max(inside_c), correlation).alias("correlation"),
            (F.min(outside_c) < F.max(outside_c)).alias("weather_varies"),
        )
        .where((F.col("point_count") >= MIN_POINTS) & F.col("weather_varies"))
        .drop("weather_varies")
    )
