"""Kafka and file-based message logs that carry envelopes from the bridge to the consumer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.sources.catalog import stream_path
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import AppendTable


def from_kafka_columns(messages_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the ``kafka_records`` schema."""
    return messages_df.select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def to_kafka_columns(envelopes_df: DataFrame, load_name: str) -> DataFrame:
    """Map envelopes to Kafka sink columns; the key routes a machine's records to one partition."""
    header = F.struct(
        F.lit("load").alias("key"), F.lit(load_name.encode()).alias("value")
    )
    return envelopes_df.select(
        F.col("record_key").cast("binary").alias("key"),
        F.col("envelope_json").cast("binary").alias("value"),
        F.array(header).alias("headers"),
    )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath."""

    spark: SparkSession
    servers: str
    topic: str

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offsets, with at most ``batch_limit`` records per micro-batch."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            # Read offset ranges in parallel so a hot partition is not limited to a single task.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return from_kafka_columns(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, envelopes_df: DataFrame, load_name: str) -> None:
        """Publish at least once: retried batches are resent and deduplicated by the consumer."""
        producer_options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.compression.type": "zstd",
        }
        writer = to_kafka_columns(envelopes_df, load_name).write.format("kafka")
        writer.options(**producer_options, topic=self.topic).save()


@dataclass(frozen=True)
class FolderLog:
    """A single-partition Parquet log for sites without Kafka, using frame IDs as offsets."""

    folder: Folder
    topic: str = "telemetry.raw.v1"

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest record, with at most ``batch_limit`` files per micro-batch."""
        return stream_path(
            self.folder.spark, self.folder.path, "kafka_records", batch_limit
        )

    def append(self, envelopes_df: DataFrame, load_name: str) -> None:
        """Publish exactly once. Envelope header fields are also stored as columns."""
        records_df = envelopes_df.withColumns(
            {
                "kafka_topic": F.lit(self.topic),
                "kafka_partition": F.lit(0),
                "appended_at": F.current_timestamp(),
                "record_key": F.col("record_key").cast("binary"),
                "envelope_json": F.col("envelope_json").cast("binary"),
            }
        ).withColumnsRenamed(
            {"frame_id": "kafka_offset", "envelope_json": "record_value"}
        )
        AppendTable(self.folder).append(records_df, load_name)

    def envelopes(self) -> DataFrame:
        """Read all envelopes with the columns they were published with."""
        return (
            AppendTable(self.folder)
            .read()
            .drop("kafka_topic", "kafka_partition", "appended_at")
            .withColumnsRenamed(
                {"kafka_offset": "frame_id", "record_value": "envelope_json"}
            )
            .withColumns(
                {
                    name: F.col(name).cast("string")
                    for name in ("record_key", "envelope_json")
                }
            )
        )
