"""Health monitoring queries for the ingestion services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.functions.times import SECONDS_PER_HOUR, add_seconds
from rimewatch.jobs.raw_table import raw_table
from rimewatch.jobs.reports import check_outages, check_platform, report_incidents
from rimewatch.plans import service_alerts, service_metrics
from rimewatch.queries.inputs import create_job_folder, read_readings
from rimewatch.sources.catalog import read_table, stream_table
from rimewatch.sources.logs import FolderLog
from rimewatch.sources.tables import AppendTable, VersionedTable
from rimewatch.streaming.bridge import Bridge, frame_counter_table
from rimewatch.streaming.consumer import Consumer, load_counter_table
from rimewatch.streaming.monitor import Monitor
from rimewatch.streaming.runner import StreamConfig

# Site ID reported by services that are shared across all sites.
ALL_SITES = "platform"


def platform_health_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site's services are up and not lagging, along with their totals."""
    evidence_folder = create_job_folder(spark, "platform_health")
    return check_platform(
        _read_metric_samples(spark, data_dir),
        read_readings(spark, data_dir),
        evidence_folder,
    )


def flow_counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each site's message counts from receipt to insert and count missing messages."""
    return service_metrics.message_flow(_read_metric_samples(spark, data_dir))


def metric_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate and recent increase of each counter at each scrape."""
    return service_metrics.counter_rates(_read_metric_samples(spark, data_dir))


def processing_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 processing latency per site and minute."""
    return service_metrics.processing_latency(_read_metric_samples(spark, data_dir))


def component_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since each component last processed an event."""
    return service_metrics.last_event_ages(_read_metric_samples(spark, data_dir))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per partition and hour."""
    return service_metrics.lag_history(read_readings(spark, data_dir))


def held_alert_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert firings for components that were down, idle or lagging for a sustained period."""
    return service_alerts.sustained_firings(_read_metric_samples(spark, data_dir))


def error_alert_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert firings caused by delivery errors or dead letters."""
    return service_alerts.error_firings(_read_metric_samples(spark, data_dir))


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each site's overlapping alerts into incidents, with affected readings and batches."""
    output_table = VersionedTable(create_job_folder(spark, "incidents"))
    return report_incidents(
        _read_metric_samples(spark, data_dir),
        read_readings(spark, data_dir),
        output_table,
    )


def load_outage_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site-level and platform-wide load outages as of one hour after the last load."""
    raw_df = read_readings(spark, data_dir)
    last_load_micros = F.lit(
        raw_df.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    ).cast("long")
    as_of = add_seconds(F.timestamp_micros(last_load_micros), SECONDS_PER_HOUR)
    outages_df, _ = check_outages(raw_df, as_of, create_job_folder(spark, "outages"))
    return outages_df


def ingest_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bridge and consumer over all frames and return their final counter values."""
    folder = create_job_folder(spark, "services")
    log = FolderLog(folder / "log")
    samples_table = AppendTable(folder / "samples")
    bridge = Bridge(log, frame_counter_table(folder / "bridge/counters"))
    consumer = Consumer(
        raw_table(folder / "raw", history=read_readings(spark, data_dir)),
        AppendTable(folder / "dead_letters"),
        load_counter_table(folder / "consumer/counters"),
    )
    frames_df = stream_table(spark, data_dir, "mqtt_frames")
    Monitor(ALL_SITES, "bridge", bridge.counters, samples_table).run(
        lambda: bridge.start(frames_df, StreamConfig(folder / "bridge/progress"))
    )
    Monitor(ALL_SITES, "consumer", consumer.counters, samples_table).run(
        lambda: consumer.start(log.stream(), StreamConfig(folder / "consumer/progress"))
    )
    return service_metrics.final_counts(samples_table.read()).drop("site_id")


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
