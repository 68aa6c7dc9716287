"""Queries for the ingestion of MQTT frames and Kafka records into the journal and raw table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.jobs import archive
from rimewatch.jobs.ledger import close_runs, ledger_table, register_runs
from rimewatch.jobs.raw_table import load_journal, raw_table, replay_dead_letters
from rimewatch.plans import capture, loggers
from rimewatch.plans.messages import READING_COLUMNS
from rimewatch.queries.inputs import create_job_folder, read_readings
from rimewatch.sources.catalog import read_table, stream_table
from rimewatch.sources.logs import FolderLog
from rimewatch.sources.tables import AppendTable, VersionedTable
from rimewatch.streaming.bridge import Bridge, frame_counter_table, start_frame_counters
from rimewatch.streaming.capture import Capture, capture_counter_table, journal_table
from rimewatch.streaming.consumer import Consumer, load_counter_table, start_validation
from rimewatch.streaming.loggers import LoggerSubscriber
from rimewatch.streaming.runner import StreamConfig


def bridge_publish_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bridge on the MQTT frames and return the published envelopes."""
    folder = create_job_folder(spark, "bridge")
    log = FolderLog(folder / "log")
    bridge = Bridge(log, frame_counter_table(folder / "counters"))
    bridge.start(
        _stream_frames(spark, data_dir), StreamConfig(folder / "progress")
    ).awaitTermination()
    return log.envelopes()


def bridge_reject_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames received, published and rejected by the bridge per broker and hour."""
    folder = create_job_folder(spark, "frame_counters")
    counters = frame_counter_table(folder / "counters")
    config = StreamConfig(folder / "progress")
    start_frame_counters(
        _stream_frames(spark, data_dir), counters, config
    ).awaitTermination()
    return counters.read()


def ingest_envelope_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer and return the readings inserted into the raw table."""
    return _run_consumer(spark, data_dir).raw.loaded().select(*READING_COLUMNS)


def ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Kafka records that fail validation, with the rejection reason."""
    folder = create_job_folder(spark, "validation")
    quarantine = AppendTable(folder / "dead_letters")
    records = stream_table(spark, data_dir, "kafka_records")
    start_validation(
        records, quarantine, StreamConfig(folder / "progress")
    ).awaitTermination()
    return quarantine.read()


def ingest_load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, duplicate and dead-letter records per Kafka partition."""
    return _run_consumer(spark, data_dir).load_counts()


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer, repair and replay its dead letters, and return each record's outcome."""
    consumer = _run_consumer(spark, data_dir)
    return replay_dead_letters(consumer.quarantine.read(), consumer.raw)


def capture_raw_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture job on the MQTT frames and return the resulting journal."""
    journal = _run_capture(spark, data_dir).journal
    return journal.read().select(
        "raw_hash",
        F.col("id").alias("frame_id"),
        F.col("received_at_utc").alias("received_at"),
        F.col("broker").alias("broker_alias"),
        "topic",
        "qos",
        F.col("retained").cast("boolean"),
        F.coalesce("payload_json", "other_text").alias("payload_text"),
        F.col("payload_json").isNotNull().alias("is_object"),
        "classification",
        "matched_keywords",
        "machine_id",
        "supplier",
    )


def capture_load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture job and return stored, duplicate and ignored frame counts per broker."""
    return _run_capture(spark, data_dir).counters.read()


def capture_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the capture runs that received frames, record their counts and return the ledger."""
    ledger = ledger_table(create_job_folder(spark, "ledger"))
    register_runs(read_table(spark, data_dir, "capture_runs"), ledger)
    close_runs(
        read_table(spark, data_dir, "mqtt_frames"),
        _read_signal_profile(spark, data_dir),
        ledger,
    )
    return ledger.read().select(
        "id", "broker", "started_at_utc", "ended_at_utc", "status", *capture.RUN_COUNTS
    )


def stale_capture_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capture runs that were never closed."""
    return capture.stale_runs(read_table(spark, data_dir, "capture_runs"))


def capture_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capture uptime per broker as a proportion of each day."""
    return capture.daily_availability(read_table(spark, data_dir, "capture_runs"))


def duplicate_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frame redelivery rate per broker and day."""
    return capture.duplicate_rate(read_table(spark, data_dir, "mqtt_frames"))


def load_journal_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the journal into the raw table and return the inserted readings."""
    folder = create_job_folder(spark, "journal_load")
    result = load_journal(
        read_table(spark, data_dir, "capture_journal"),
        raw_table(folder / "raw", history=read_readings(spark, data_dir)),
        VersionedTable(folder / "rejects"),
    )
    return result.inserted.select(*READING_COLUMNS)


def logger_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the subscriber for in-transit data loggers and return the stored events."""
    folder = create_job_folder(spark, "loggers")
    subscriber = LoggerSubscriber.under(
        folder, partial(read_table, spark, data_dir, "batches")
    )
    frames = stream_table(spark, data_dir, "mqtt_frames", at_once=True)
    subscriber.start(frames, StreamConfig(folder / "progress")).awaitTermination()
    return subscriber.events.read().select(*loggers.EVENT_COLUMNS)


def logger_unit_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize logger measurements to degrees Celsius and UTC."""
    return loggers.normalized_measurements(read_table(spark, data_dir, "mqtt_frames"))


def raw_zone_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive frames and weather documents, then summarize each hourly partition."""
    zone = create_job_folder(spark, "raw_zone")
    for source in (archive.FRAMES, archive.WEATHER):
        archive.archive_records(read_table(spark, data_dir, source.table), source, zone)
    return archive.summarize_partitions(archive.FRAMES, zone).union(
        archive.summarize_partitions(archive.WEATHER, zone)
    )


def _stream_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "mqtt_frames")


def _read_signal_profile(spark: SparkSession, data_dir: str) -> capture.SignalProfile:
    return capture.SignalProfile.from_terms(
        read_table(spark, data_dir, "signal_profile")
    )


def _run_consumer(spark: SparkSession, data_dir: str) -> Consumer:
    folder = create_job_folder(spark, "consumer")
    consumer = Consumer(
        raw_table(folder / "raw", history=read_readings(spark, data_dir)),
        AppendTable(folder / "dead_letters"),
        load_counter_table(folder / "counters"),
    )
    records = stream_table(spark, data_dir, "kafka_records", at_once=True)
    consumer.start(records, StreamConfig(folder / "progress")).awaitTermination()
    return consumer


def _run_capture(spark: SparkSession, data_dir: str) -> Capture:
    folder = create_job_folder(spark, "capture")
    job = Capture(
        _read_signal_profile(spark, data_dir),
        journal_table(folder / "journal"),
        capture_counter_table(folder / "counters"),
    )
    frames = stream_table(spark, data_dir, "mqtt_frames", at_once=True)
    job.start(frames, StreamConfig(folder / "progress")).awaitTermination()
    return job
