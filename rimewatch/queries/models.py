"""Queries for the models that explain and predict temperature excursions."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.models import causes, early_warning, risk_factors, trends
from rimewatch.queries.inputs import create_job_folder, read_qualified, read_snapshots
from rimewatch.sources.tables import VersionedTable


def excursion_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the association between each operating condition and out-of-range temperatures."""
    model_table = VersionedTable(create_job_folder(spark, "risk_factors"))
    return risk_factors.fit_risk_factors(read_qualified(spark, data_dir), model_table)


def excursion_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier half of the history and return risk scores for the later half."""
    folder = create_job_folder(spark, "early_warning")
    return early_warning.backtest(
        read_qualified(spark, data_dir),
        VersionedTable(folder / "model"),
        folder / "evidence",
    )


def excursion_cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely cause of each excursion with supporting evidence."""
    return causes.attribute_causes(
        read_qualified(spark, data_dir), read_snapshots(spark, data_dir)
    )


def sensor_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a temperature trend per sensor to identify sensors that need calibration."""
    return trends.sensor_drift(read_qualified(spark, data_dir))


def weather_sensitivity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's sensitivity to the outside temperature."""
    return trends.weather_sensitivity(
        read_qualified(spark, data_dir), read_snapshots(spark, data_dir)
    )
