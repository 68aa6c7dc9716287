"""Data lake jobs: export payloads as JSON Lines and compute daily metrics from those files."""

import logging

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from rimewatch.functions.strict_json import to_json_line
from rimewatch.operators.rows import repartition_for_write
from rimewatch.operators.slicing import cumulative_frame
from rimewatch.plans.lake import daily_metrics_with_line_counts
from rimewatch.session import materialize
from rimewatch.sources.files import read_json_lines, write_evidence
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

EXPORT_ORDER = ("event_time", "raw_hash")
AUDIT_SAMPLE_ROWS = 5
# Spark numbers part files with five digits; beyond that their names would no longer sort in order.
MAX_EXPORT_FILES = 100_000
# The low bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_BITS = 33


def export_payloads(
    raw_df: DataFrame, export_table: VersionedTable, in_event_order: bool = True
) -> int:
    """Publish all payloads as JSON Lines and return the number of lines written.

    The sort is range-partitioned, so reading the files in name order gives the global order.
    Consumers that only aggregate need no ordering; disable ``in_event_order`` to avoid the shuffle.
    """
    return _publish_lines(
        build_sorted_lines(raw_df) if in_event_order else _to_json_lines(raw_df),
        export_table,
    )


def export_with_manifest(raw_df: DataFrame, export_table: VersionedTable) -> DataFrame:
    """Publish all payloads in event order and return each line with its number and source reading.

    The files and line numbers come from the same materialized sort, so they are always consistent.
    """
    lines = materialize(
        build_sorted_lines(raw_df).withColumn("place", F.monotonically_increasing_id())
    )
    logger.info("exported %d lines", _publish_lines(lines, export_table))
    indexed_lines = lines.withColumn("file", F.shiftright("place", _ROW_INDEX_BITS))
    lines_before = F.sum("count").over(
        cumulative_frame(Window.orderBy("file"))
    ) - F.col("count")
    file_offsets = (
        indexed_lines.groupBy("file").count().withColumn("lines_before", lines_before)
    )
    line_number = F.col("lines_before") + F.col("place") % 2**_ROW_INDEX_BITS + 1
    return indexed_lines.join(F.broadcast(file_offsets), "file").select(
        line_number.alias("line_number"), "raw_hash", "event_time", "line"
    )


def build_sorted_lines(raw_df: DataFrame) -> DataFrame:
    """Return one line per reading, sorted into at most ``MAX_EXPORT_FILES`` range partitions."""
    readings = raw_df.select(*EXPORT_ORDER, "payload_json")
    if (
        int(raw_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= MAX_EXPORT_FILES
    ):
        return _to_json_lines(readings.orderBy(*EXPORT_ORDER))
    partitioned_df = readings.repartitionByRange(MAX_EXPORT_FILES, *EXPORT_ORDER)
    return _to_json_lines(partitioned_df.sortWithinPartitions(*EXPORT_ORDER))


def run_daily_metrics(
    input_folder: Folder, output_table: VersionedTable, evidence_folder: Folder
) -> DataFrame:
    """Publish date-partitioned daily metrics from JSON Lines files and write audit evidence.

    The files are scanned once: the audit counts come from the same aggregation as the metrics.
    """
    spark = input_folder.spark
    metrics_with_counts = materialize(
        daily_metrics_with_line_counts(read_json_lines(spark, input_folder.path))
    )
    metrics = metrics_with_counts.where("is_eligible").drop("is_eligible", "line_count")
    stored_metrics = output_table.replace(
        repartition_for_write(metrics, ["observation_date"]), ["observation_date"]
    )
    sample = (
        metrics.orderBy(*metrics.columns)
        .limit(AUDIT_SAMPLE_ROWS)
        .agg(F.sort_array(F.collect_list(F.struct(*metrics.columns))))
    )
    eligible_line_count = F.when(F.col("is_eligible"), F.col("line_count"))
    audit_record = metrics_with_counts.agg(
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("raw_event_count"),
        F.coalesce(F.sum(eligible_line_count), F.lit(0)).alias("eligible_event_count"),
        F.count_if("is_eligible").alias("output_row_count"),
    ).withColumns(
        {
            "spark_version": F.lit(spark.version),
            "spark_master": F.lit(spark.sparkContext.master),
            "default_parallelism": F.lit(spark.sparkContext.defaultParallelism),
            "output_path": F.lit(output_table.current().path),
            "status": F.lit("PASSED"),
            "sample": sample.scalar(),
        }
    )
    write_evidence(audit_record, evidence_folder)
    return stored_metrics


def _to_json_lines(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        *EXPORT_ORDER, to_json_line(F.col("payload_json")).alias("line")
    )


def _publish_lines(lines: DataFrame, export_table: VersionedTable) -> int:
    staging_folder = export_table.folder.staging()
    observation = Observation()
    lines.select("line").observe(observation, F.count("*").alias("lines")).write.text(
        staging_folder.path
    )
    export_table.publish(staging_folder)
    return observation.get["lines"]
