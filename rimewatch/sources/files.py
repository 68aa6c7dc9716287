"""File I/O for the rules CSV, saved JSON documents, JSON Lines and run audit records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.functions.text import decode_utf8_strict
from rimewatch.functions.times import JSON_TIME_OPTIONS
from rimewatch.sources.catalog import SCHEMAS
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import VersionedTable

# Machine types are matched exactly, so preserve quotes, newlines and surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_rule_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the measurement rules from CSV, failing on a header mismatch or malformed value."""
    reader = spark.read.schema(SCHEMAS["measurement_rules"]).options(**_CSV_OPTIONS)
    # With a custom nullValue, a blank field is still null but a quoted "" stays an empty string.
    return reader.csv(path, mode="FAILFAST", enforceSchema=False, nullValue="\\N")


def write_rule_sheet(rules_df: DataFrame, path: str) -> None:
    """Write the measurement rules to a new CSV folder readable by ``read_rule_sheet``."""
    rules_df.write.options(**_CSV_OPTIONS).csv(path)


def read_documents(spark: SparkSession, path: str, glob_pattern: str) -> DataFrame:
    """Read each matching file as one row with its full text (null if it is not valid UTF-8)."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(path)
    )
    return files_df.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        decode_utf8_strict(F.col("content")).alias("document_text"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as unparsed strings in the ``payload_json`` column."""
    return spark.read.text(path).withColumnRenamed("value", "payload_json")


def write_evidence(records_df: DataFrame, folder: Folder) -> Folder:
    """Publish timestamped records as JSON Lines and return the new version's folder."""
    staging_folder = folder.staging()
    timestamped_df = records_df.withColumn("recorded_at", F.current_timestamp())
    timestamped_df.write.options(ignoreNullFields=False, **JSON_TIME_OPTIONS).json(
        staging_folder.path
    )
    return VersionedTable(folder).publish(staging_folder)
