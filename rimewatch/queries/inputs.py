"""Shared input readers and output helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.plans.excursions import episodes
from rimewatch.plans.readings import qualify_readings
from rimewatch.plans.weather import validate_documents, deduplicate_snapshots
from rimewatch.session import create_run_folder
from rimewatch.sources.catalog import read_table
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import VersionedTable


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sensor readings."""
    return read_table(spark, data_dir, "sensor_readings")


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measurement rules."""
    return read_table(spark, data_dir, "measurement_rules")


def read_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings enriched with their rule and temperature status."""
    return qualify_readings(read_readings(spark, data_dir), read_rules(spark, data_dir))


def read_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive excursion episodes from all readings."""
    return episodes(read_qualified(spark, data_dir))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated snapshots from the weather documents."""
    return deduplicate_snapshots(
        validate_documents(read_table(spark, data_dir, "weather_documents"))
    )


def create_job_folder(spark: SparkSession, job_name: str) -> Folder:
    """Create a dedicated folder for a single job run."""
    return Folder(spark, create_run_folder(spark, job_name))


def publish_and_read(df: DataFrame, table_name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a versioned table in a new folder and read it back."""
    return VersionedTable(create_job_folder(df.sparkSession, table_name)).replace(
        df, partition_by
    )
