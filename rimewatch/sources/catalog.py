"""Input table schemas and their batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maximum input size per file stream micro-batch, since the batch handler may cache it.
BYTES_PER_BATCH = 16 * 2**30

SCHEMAS = {
    # Typed raw table, with one row per message hash.
    "sensor_readings": """
        raw_hash string, source_event_id bigint, event_time timestamp, received_at timestamp,
        loaded_at timestamp, broker_alias string, topic string, qos smallint, retained boolean,
        classification string, machine_id string, machine_type string, supplier string,
        site_id string, zone string, room_id string, batch_id string, temperature_c decimal(7,3),
        humidity_pct decimal(7,3), pressure_bar decimal(9,3), vibration_mm_s decimal(9,3),
        motor_current_a decimal(9,3), rpm int, cycle_count bigint, state string, alarm_code string,
        payload_json string""",
    # Raw frames from an MQTT broker; frame_id is the arrival order.
    "mqtt_frames": """
        frame_id bigint, run_id bigint, received_at timestamp, broker_alias string, topic string,
        qos int, retained boolean, payload binary""",
    # Message envelopes written by the bridge and read by the consumer.
    "kafka_records": """
        kafka_topic string, kafka_partition int, kafka_offset bigint, appended_at timestamp,
        record_key binary, record_value binary""",
    # Messages recorded by capture runs; id is the arrival order.
    "capture_journal": """
        id bigint, received_at_utc timestamp, broker string, topic string, qos int, retained int,
        payload_json string, raw_hash string, classification string, machine_id string,
        supplier string""",
    # Capture run history.
    "capture_runs": """
        id bigint, started_at_utc timestamp, ended_at_utc timestamp, broker string, topics string,
        duration_seconds int, status string""",
    # Metrics scraped from the ingestion services.
    "metric_samples": """
        scraped_at timestamp, site_id string, job_name string, metric_name string,
        label_text string, sample_value double""",
    # Saved weather API responses, one row per file.
    "weather_documents": "file_name string, modified_at timestamp, document_text string",
    # Location of each registered machine.
    "machine_locations": """
        machine_id string, site_label string, zone string, room_id string, latitude double,
        longitude double""",
    # Storage room door sensor events; closed_at is null if no close event was reported.
    "door_openings": """
        opening_id bigint, site_id string, zone string, room_id string, opened_at timestamp,
        closed_at timestamp""",
    # Production batches and products exported from the business system.
    "batches": "batch_id string, product_code string, expiry_date date, status string",
    "products": """
        product_code string, product_name string, product_family string, temp_min_c decimal(5,2),
        temp_max_c decimal(5,2)""",
    # Temperature rule for each machine type.
    "measurement_rules": """
        machine_type string, measurement_context string, threshold_min_c decimal(7,3),
        threshold_max_c decimal(7,3), temperature_rule_eligible boolean,
        expected_interval_seconds int""",
    # Keyword lists used to filter and classify messages during capture.
    "signal_profile": "term_order bigint, term_kind string, term string",
}


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the named table's schema. Fails if the path is missing."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_path(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file or folder, processing files as they arrive, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # File streams require a literal path to be a folder, but a glob can also match a single file.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<name>.parquet`` from ``data_dir``."""
    return read_path(spark, f"{data_dir}/{name}.parquet", name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Stream the input table ``<name>.parquet`` from ``data_dir``.

    File order may differ from row arrival order. Jobs that deduplicate by keeping a message's
    first occurrence must therefore set ``at_once`` to read all files in a single micro-batch.
    """
    max_bytes = None if at_once else BYTES_PER_BATCH
    return stream_path(
        spark, f"{data_dir}/{name}.parquet", name, bytes_per_batch=max_bytes
    )
