"""Queries on each site's local weather data."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.jobs.reference_data import load_weather
from rimewatch.plans import weather
from rimewatch.queries.inputs import create_job_folder, read_qualified, read_snapshots
from rimewatch.session import materialize
from rimewatch.sources.catalog import read_table
from rimewatch.sources.tables import AppendTable, VersionedTable


def load_weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather documents as typed snapshots and return the inserted rows."""
    folder = create_job_folder(spark, "weather_load")
    snapshots_table = AppendTable(folder / "snapshots")
    rejects_table = VersionedTable(folder / "rejects")
    load_result = load_weather(
        _read_weather_documents(spark, data_dir), snapshots_table, rejects_table
    )
    return load_result.inserted.select(*weather.SNAPSHOT_COLUMNS)


def weather_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's weather snapshots by fetch time, latest first."""
    return weather.rank_snapshots_by_recency(read_snapshots(spark, data_dir))


def weather_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather documents whose payload does not match their stored hash."""
    return weather.find_hash_mismatches(_read_weather_documents(spark, data_dir))


def weather_latest_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest weather file and whether a snapshot with its hash is loaded."""
    validated_df = materialize(
        weather.validate_documents(_read_weather_documents(spark, data_dir)).drop(
            "document_text"
        )
    )
    return weather.get_latest_documents(
        validated_df, weather.deduplicate_snapshots(validated_df)
    )


def weather_temperature_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly difference between outdoor and indoor temperature per site and zone."""
    return weather.hourly_temperature_delta(
        read_qualified(spark, data_dir), read_snapshots(spark, data_dir)
    )


def _read_weather_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_documents")
