"""Queries for excursion KPIs, data quality checks and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.plans import doors, guardrails, indicators, marts, sketches
from rimewatch.queries.inputs import (
    publish_and_read,
    read_episodes,
    read_qualified,
    read_readings,
)
from rimewatch.sources.catalog import read_table


def excursion_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count excursions by zone and start date."""
    return indicators.daily_excursion_counts(read_episodes(spark, data_dir))


def excursion_duration_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize excursion durations per zone and week."""
    return indicators.weekly_excursion_durations(read_episodes(spark, data_dir))


def excursion_severity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's top 10 excursions by degree-minutes."""
    return indicators.most_severe_episodes(read_episodes(spark, data_dir))


def exposed_batch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly rate of monitored batches with a confirmed excursion, by product family."""
    return indicators.weekly_exposed_batch_rate(
        read_qualified(spark, data_dir),
        read_episodes(spark, data_dir),
        read_table(spark, data_dir, "batches"),
        read_table(spark, data_dir, "products"),
    )


def exposure_investigation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exposed batches that share machines into the same investigation."""
    return indicators.investigation_groups(read_episodes(spark, data_dir))


def sensor_supervision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, latency and excursions per machine."""
    return indicators.machine_monitoring_summary(
        read_qualified(spark, data_dir), read_episodes(spark, data_dir)
    )


def alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the quality alert table, with findings per machine, day and level."""
    levels = indicators.daily_alert_levels(
        read_qualified(spark, data_dir), read_episodes(spark, data_dir)
    )
    return publish_and_read(levels, "quality_alerts")


def conformity_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature compliance at batch, room and site grain."""
    return marts.conformity(read_qualified(spark, data_dir))


def door_open_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return door opening counts and durations per site, zone and hour."""
    return doors.hourly_door_minutes(read_table(spark, data_dir, "door_openings"))


def door_excursion_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the room's door-open time just before and during each episode."""
    door_openings = read_table(spark, data_dir, "door_openings")
    return doors.episode_door_open_time(read_episodes(spark, data_dir), door_openings)


def data_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each machine sent the expected readings each day."""
    return guardrails.data_coverage(read_qualified(spark, data_dir))


def threshold_reference_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per site that readings have a rule and eligible readings have both thresholds."""
    return guardrails.threshold_coverage(read_qualified(spark, data_dir))


def batch_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per site and day that eligible readings reference a registered batch."""
    batches = read_table(spark, data_dir, "batches")
    return guardrails.batch_coverage(read_qualified(spark, data_dir), batches)


def availability_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from receipt to availability of readings per site and day."""
    return guardrails.availability_delay(read_readings(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the load freshness of each site's readings."""
    return guardrails.load_freshness(read_readings(spark, data_dir))


def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return machines that have stopped reporting or have never reported."""
    locations = read_table(spark, data_dir, "machine_locations")
    return guardrails.silent_machines(read_readings(spark, data_dir), locations)


def approx_ingestion_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 ingestion delay per site and across all sites."""
    return sketches.ingestion_delay_quantiles(read_readings(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature quantiles per machine and week."""
    return sketches.weekly_temperature_quantiles(read_readings(spark, data_dir))


def approx_monitored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of monitored machines and batches per day, per week and overall."""
    return sketches.monitored_counts(read_qualified(spark, data_dir))
