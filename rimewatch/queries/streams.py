"""Queries that stream an entire input table and return the resulting live table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.jobs.episode_table import episode_table
from rimewatch.plans.excursions import EPISODE_SPLIT, run_end_reason
from rimewatch.queries.inputs import create_job_folder, read_rules
from rimewatch.sources.catalog import read_table, stream_table
from rimewatch.streaming import live_tables
from rimewatch.streaming.loggers import LoggerSubscriber, TransitMonitor, exposure_table
from rimewatch.streaming.quality_alerts import QualityAlertPath
from rimewatch.streaming.runner import StreamConfig


def stream_latest_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return the latest reading and status for each machine."""
    folder = create_job_folder(spark, "machine_states")
    table = live_tables.machine_state_table(folder / "states")
    config = StreamConfig(folder / "progress")
    live_tables.start_machine_states(
        _stream_readings(spark, data_dir), table, config
    ).awaitTermination()
    return table.read()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily quality mart incrementally from the readings stream."""
    folder = create_job_folder(spark, "daily_quality")
    table = live_tables.daily_quality_table(folder / "mart")
    live_tables.start_daily_quality(
        _stream_readings(spark, data_dir),
        read_rules(spark, data_dir),
        table,
        StreamConfig(folder / "progress"),
    ).awaitTermination()
    return table.read()


def stream_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return out-of-range runs, either open or with their end reason."""
    folder = create_job_folder(spark, "excursion_watch")
    monitor = live_tables.ExcursionMonitor(
        read_rules(spark, data_dir),
        live_tables.history_table(folder / "history"),
        episode_table(folder / "runs"),
    )
    monitor.start(
        _stream_readings(spark, data_dir), StreamConfig(folder / "progress")
    ).awaitTermination()
    return monitor.runs.read().select(
        "first_raw_hash",
        "machine_id",
        F.col("excursion_started_at").alias("started_at"),
        F.col("excursion_ended_at").alias("ended_at"),
        "reading_count",
        "maximum_deviation_c",
        run_end_reason().alias("closed_by"),
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return alerts for machines inactive for more than five minutes."""
    folder = create_job_folder(spark, "silence_watch")
    monitor = live_tables.InactivityMonitor(live_tables.span_table(folder / "spans"))
    monitor.start(
        _stream_readings(spark, data_dir), StreamConfig(folder / "progress")
    ).awaitTermination()
    return monitor.alerts()


def stream_frames_to_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw frames through the quality alert pipeline and return confirmed excursions."""
    folder = create_job_folder(spark, "live_path")
    pipeline = QualityAlertPath.under(folder, read_rules(spark, data_dir))
    frames_df = stream_table(spark, data_dir, "mqtt_frames")
    pipeline.start(frames_df, StreamConfig(folder / "progress")).awaitTermination()
    return pipeline.alerts.read().select(
        "first_raw_hash",
        "machine_id",
        *EPISODE_SPLIT,
        F.col("excursion_started_at").alias("started_at"),
        F.col("excursion_ended_at").alias("ended_at"),
        "reading_count",
        "maximum_deviation_c",
    )


def stream_transit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream frames and return each in-transit batch's exposure against its product's range."""
    folder = create_job_folder(spark, "transit_watch")
    subscriber = LoggerSubscriber.under(
        folder, partial(read_table, spark, data_dir, "batches")
    )
    read_products = partial(read_table, spark, data_dir, "products")
    monitor = TransitMonitor(
        subscriber, read_products, exposure_table(folder / "exposure")
    )
    frames_df = stream_table(spark, data_dir, "mqtt_frames")
    monitor.start(frames_df, StreamConfig(folder / "progress")).awaitTermination()
    return monitor.exposure.read().drop("last_raw_hash")


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sensor_readings")
