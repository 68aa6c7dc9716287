"""Queries for the quality and operations dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.plans import dashboards
from rimewatch.plans.marts import daily_quality
from rimewatch.queries.inputs import read_qualified, read_readings


def compliance_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible and out-of-range reading counts and the overall compliance rate."""
    return dashboards.headline_kpis(
        daily_quality(read_qualified(spark, data_dir), grain=())
    )


def daily_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportions of too cold, too hot and compliant readings per day and room."""
    return dashboards.status_breakdown(daily_quality(read_qualified(spark, data_dir)))


def room_threshold_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's temperature time series with its thresholds."""
    return dashboards.threshold_series(read_qualified(spark, data_dir))


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all out-of-range readings, ranked latest first."""
    return dashboards.out_of_range_list(read_qualified(spark, data_dir))


def recent_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's 12 latest readings from the last 30 minutes."""
    return dashboards.latest_readings_per_site(read_readings(spark, data_dir))


def recent_room_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's temperature time series for the last 30 minutes."""
    return dashboards.temperature_points(
        dashboards.recent_readings(read_readings(spark, data_dir))
    )


def room_range_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each room's current temperature is within the range for its class."""
    return dashboards.room_ranges(read_readings(spark, data_dir))


def room_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot current temperatures by room class into one row per site."""
    return dashboards.site_temperature_grid(read_readings(spark, data_dir))


def latest_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's latest reading and status directly from the raw table."""
    return dashboards.machine_states(read_readings(spark, data_dir))
