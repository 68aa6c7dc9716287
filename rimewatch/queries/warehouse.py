"""Warehouse and data lake queries: fact tables, marts, data tests and publishing jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.functions.strict_json import to_json_line
from rimewatch.jobs import lake, reports, warehouse
from rimewatch.jobs.episode_table import episode_table, is_late, merge_readings
from rimewatch.jobs.raw_table import raw_table, with_event_date
from rimewatch.jobs.reference_data import ProductTables, sync_products
from rimewatch.operators.rows import constant_rows
from rimewatch.plans import excursions, marts, products
from rimewatch.plans.lake import daily_metrics, reconcile
from rimewatch.plans.loggers import logger_events
from rimewatch.plans.readings import FACT_COLUMNS, stage_readings
from rimewatch.queries.inputs import (
    create_job_folder,
    publish_and_read,
    read_episodes,
    read_qualified,
    read_readings,
    read_rules,
)
from rimewatch.sources.catalog import read_table
from rimewatch.sources.files import write_rule_sheet
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import VersionedTable

QUALIFICATION_SALT = "qualification"


def staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of raw readings, with normalised states and ingestion delay."""
    return stage_readings(read_readings(spark, data_dir)).drop("payload_json")


def fct_sensor_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of readings, each evaluated against its machine type's rule."""
    facts_df = with_event_date(read_qualified(spark, data_dir).select(*FACT_COLUMNS))
    return publish_and_read(facts_df, warehouse.READING_FACTS, "event_date").select(
        *FACT_COLUMNS
    )


def fct_temperature_excursion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the excursion fact table with episode duration, confirmation and degree-minutes."""
    facts_df = read_episodes(spark, data_dir).select(*excursions.EXCURSION_FACT_COLUMNS)
    return publish_and_read(facts_df, warehouse.EXCURSION_FACTS)


def mart_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart of compliance, temperature and ingestion delay per zone and room."""
    return publish_and_read(
        marts.daily_quality(read_qualified(spark, data_dir)), warehouse.DAILY_MART
    )


def mart_batch_traceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traceability mart by aggregating confirmed excursions per batch."""
    return publish_and_read(
        marts.batch_traceability(read_episodes(spark, data_dir)), warehouse.BATCH_MART
    )


def excursion_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail linking each excursion to its source messages."""
    batches_df = read_table(spark, data_dir, "batches")
    return excursions.audit_trail(read_qualified(spark, data_dir), batches_df)


def batch_thermal_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-batch audit reports: time monitored, time out of range and kinetic temperature."""
    batches_df = read_table(spark, data_dir, "batches")
    return reports.build_batch_audit_reports(
        read_readings(spark, data_dir),
        read_rules(spark, data_dir),
        logger_events(read_table(spark, data_dir, "mqtt_frames"), batches_df),
        batches_df,
        read_table(spark, data_dir, "products"),
        VersionedTable(create_job_folder(spark, "dossiers")),
    )


def late_data_episode_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving readings and return the episodes inserted, updated or deleted."""
    table = episode_table(create_job_folder(spark, "episodes"))
    readings_df = read_readings(spark, data_dir)
    rules_df = read_rules(spark, data_dir)
    return merge_readings(readings_df, is_late(), rules_df, table)


def warehouse_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests on the source, rules, views and marts and return their results."""
    return (_run_data_tests(spark, data_dir) / warehouse.TEST_RESULTS).read_parquet()


def warehouse_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row that fails a data test, along with the test it fails."""
    return (_run_data_tests(spark, data_dir) / warehouse.FAILING_ROWS).read_parquet()


def daily_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly build and return its counts and quality gate result."""
    folder = create_job_folder(spark, "nightly_build")
    rules_path = (folder / "rules").path
    write_rule_sheet(read_rules(spark, data_dir), rules_path)
    report = warehouse.nightly_build(
        read_readings(spark, data_dir),
        rules_path,
        VersionedTable(folder / "analytics"),
        folder / "evidence",
    )
    return constant_rows(spark, report.as_record())


def journal_to_marts_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the journal, fully rebuild the warehouse and return the daily mart."""
    folder = create_job_folder(spark, "rebuild")
    return warehouse.rebuild_from_journal(
        read_table(spark, data_dir, "capture_journal"),
        raw_table(folder / "raw", history=read_readings(spark, data_dir)),
        read_rules(spark, data_dir),
        VersionedTable(folder / "rejects"),
        VersionedTable(folder / "analytics"),
    )


def site_publication_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result and the number of mart rows published for each site."""
    folder = create_job_folder(spark, "site_gate")
    return warehouse.publish_by_site(
        read_readings(spark, data_dir),
        read_rules(spark, data_dir),
        warehouse.site_mart_table(folder / "mart"),
        folder / "evidence",
    )


def export_raw_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all payloads as JSON Lines and return a manifest mapping readings to lines."""
    export_table = VersionedTable(create_job_folder(spark, "export"))
    return lake.export_with_manifest(read_readings(spark, data_dir), export_table)


def daily_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data lake's daily metrics from the JSON Lines export."""
    folder = create_job_folder(spark, "lake")
    export_table = VersionedTable(folder / "export")
    lake.export_payloads(
        read_readings(spark, data_dir), export_table, in_event_order=False
    )
    output_table = VersionedTable(folder / "daily_metrics")
    return lake.run_daily_metrics(
        export_table.current(), output_table, folder / "evidence"
    )


def daily_paths_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the data lake's daily metrics with the warehouse's daily mart."""
    exported_payload = to_json_line(F.col("payload_json")).alias("payload_json")
    lake_metrics_df = daily_metrics(
        read_readings(spark, data_dir).select(exported_payload)
    )
    return reconcile(
        lake_metrics_df, marts.daily_quality(read_qualified(spark, data_dir))
    )


def implausible_reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings kept out of the clean table for an impossible temperature."""
    folder = create_job_folder(spark, "plausibility")
    quarantined_df = reports.quarantine_implausible(
        read_readings(spark, data_dir),
        read_rules(spark, data_dir),
        VersionedTable(folder / "clean"),
        VersionedTable(folder / "quarantine"),
    )
    return quarantined_df.select(
        "raw_hash",
        "machine_id",
        "machine_type",
        "event_time",
        "temperature_c",
        "reject_reason",
    )


def pseudonymized_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pseudonymized readings for use in a qualification environment."""
    export_table = VersionedTable(create_job_folder(spark, "pseudonymized"))
    return reports.export_pseudonymized(
        read_readings(spark, data_dir), QUALIFICATION_SALT, export_table
    )


def reference_data_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exported products and batches and return each row's outcome and any reject reason."""
    return sync_products(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "batches"),
        ProductTables.under(create_job_folder(spark, "products")),
    )


def in_transit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-transit batches with their product's required temperature range."""
    return products.in_transit(
        read_table(spark, data_dir, "batches"), read_table(spark, data_dir, "products")
    )


def product_threshold_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each reading of a known batch against its product's storage range."""
    return products.qualify_by_product(
        read_readings(spark, data_dir),
        read_table(spark, data_dir, "batches"),
        read_table(spark, data_dir, "products"),
    )


def _run_data_tests(spark: SparkSession, data_dir: str) -> Folder:
    folder = create_job_folder(spark, "data_tests")
    qualified_df = read_qualified(spark, data_dir)
    batch_mart_df = marts.batch_traceability(excursions.episodes(qualified_df))
    tables = {
        warehouse.READING_FACTS: qualified_df.select(*FACT_COLUMNS),
        warehouse.BATCH_MART: (folder / warehouse.BATCH_MART).write_parquet(
            batch_mart_df
        ),
    }
    raw_df = read_readings(spark, data_dir)
    rules_df = read_rules(spark, data_dir)
    warehouse.run_data_tests(
        warehouse.get_models_under_test(raw_df, rules_df, tables), folder
    )
    return folder
