"""Raw zone archive of unmodified frames and weather documents, partitioned by source and hour."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.times import (
    SECONDS_PER_HOUR,
    period_number,
    utc_date,
    utc_hour,
)
from rimewatch.operators.joins import keys_to_check, anti_join
from rimewatch.operators.rows import repartition_for_write
from rimewatch.sources.catalog import SCHEMAS
from rimewatch.sources.folders import Folder

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")


@dataclass(frozen=True)
class ArchivedSource:
    """Archive settings for a source: folder name, table, and key, timestamp and content columns."""

    name: str
    table: str
    keys: Sequence[str]
    time: str
    content: str


FRAMES = ArchivedSource("mqtt", "mqtt_frames", ("frame_id",), "received_at", "payload")
WEATHER = ArchivedSource(
    "weather",
    "weather_documents",
    ("file_name", "modified_at"),
    "modified_at",
    "document_text",
)


def archive_records(
    records: DataFrame, source: ArchivedSource, raw_zone: Folder
) -> None:
    """Append only records that are not yet archived, so reruns and retries are idempotent."""
    folder = raw_zone / source.name
    if folder.exists():
        archived_keys = keys_to_check(
            read_archive(source, raw_zone), records, source.keys, records.count()
        )
        records = anti_join(records, archived_keys)
    output_df = records.withColumns(_hour_partition_values(F.col(source.time)))
    repartition_for_write(output_df, HOUR_PARTITION_COLUMNS).write.parquet(
        folder.path, "append", list(HOUR_PARTITION_COLUMNS)
    )


def read_archive(source: ArchivedSource, raw_zone: Folder) -> DataFrame:
    """Read a source's archived records. Filters on year, month, day or hour prune partitions."""
    partition_schema = ", ".join(
        f"{column} string" for column in HOUR_PARTITION_COLUMNS
    )
    reader = raw_zone.spark.read.schema(f"{SCHEMAS[source.table]}, {partition_schema}")
    return reader.parquet((raw_zone / source.name).path)


def summarize_partitions(source: ArchivedSource, raw_zone: Folder) -> DataFrame:
    """Return the record and byte counts for each hourly partition of a source."""
    path_segments = (
        F.concat(F.lit(f"{column}="), column) for column in HOUR_PARTITION_COLUMNS
    )
    return (
        read_archive(source, raw_zone)
        .groupBy(
            F.concat_ws("/", F.lit(source.name), *path_segments).alias("folder"),
            F.lit(source.name).alias("source"),
            utc_hour(source.time).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.sum(F.octet_length(source.content)).alias("byte_count"),
        )
    )


def _hour_partition_values(timestamp: Column) -> dict[str, Column]:
    date = utc_date(timestamp)
    hour = F.pmod(period_number(timestamp, SECONDS_PER_HOUR), 24)
    return {
        "year": F.date_format(date, "yyyy"),
        "month": F.date_format(date, "MM"),
        "day": F.date_format(date, "dd"),
        "hour": F.lpad(hour.cast("string"), 2, "0"),
    }
