"""Small reporting jobs: quarantine, pseudonymized export, statistical tests and health checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.jobs.warehouse import FAILED, PASSED
from rimewatch.operators.rows import constant_rows
from rimewatch.plans.dossiers import batch_measurements, thermal_dossiers
from rimewatch.plans.guardrails import load_freshness, silent_machines
from rimewatch.plans.incidents import incident_timeline, incident_summaries
from rimewatch.plans.journal_profile import journal_events
from rimewatch.plans.outages import load_outages
from rimewatch.plans.products import with_product
from rimewatch.plans.readings import (
    PLAUSIBLE_MARGIN_C,
    pseudonymize,
    flag_implausible_readings,
    with_rule,
)
from rimewatch.plans.room_comparison import SIGNIFICANCE_LEVEL, room_pair_tests
from rimewatch.plans.service_metrics import last_event_ages, platform_health_checks
from rimewatch.session import materialize
from rimewatch.sources.files import write_evidence
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import VersionedTable


def quarantine_implausible(
    raw: DataFrame,
    rules: DataFrame,
    clean_table: VersionedTable,
    quarantine_table: VersionedTable,
    margin_c: int = PLAUSIBLE_MARGIN_C,
) -> DataFrame:
    """Split readings into clean and quarantine tables, and return the quarantined rows."""
    flagged = flag_implausible_readings(with_rule(raw, rules), margin_c)
    is_plausible = F.col("reject_reason").isNull()
    clean_table.replace(flagged.where(is_plausible).select(*raw.columns))
    return quarantine_table.replace(
        flagged.where(~is_plausible).select(*raw.columns, "reject_reason")
    )


def export_pseudonymized(
    raw: DataFrame, salt: str, export_table: VersionedTable
) -> DataFrame:
    """Publish pseudonymized readings for environments that must not see site, room or batch IDs."""
    if not salt:
        raise ValueError("without a salt, tokens can be reversed by hashing known ids")
    return export_table.replace(pseudonymize(raw, salt))


def compare_rooms(
    journal: DataFrame,
    rules: DataFrame,
    evidence_dir: Folder,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run pairwise independence tests on each site's rooms and write the results and decisions."""
    results = materialize(room_pair_tests(journal_events(journal), rules, alpha))
    decision = F.when(
        F.col("reject_independence"), "status depends on the room"
    ).otherwise("no evidence that status depends on the room")
    write_evidence(
        results.withColumns({"alpha": F.lit(alpha), "decision": decision}), evidence_dir
    )
    return results


def check_platform(
    samples: DataFrame, raw: DataFrame, evidence_dir: Folder
) -> DataFrame:
    """Run health checks on each site's ingestion platform and write the results."""
    results = materialize(platform_health_checks(samples, raw))
    write_evidence(results, evidence_dir)
    return results


def check_outages(
    raw: DataFrame, as_of: Column, evidence_dir: Folder
) -> tuple[DataFrame, str]:
    """Write and return the ingestion outages and the overall status at ``as_of``.

    The status is FAILED if an ongoing outage exceeds two hours or no data was loaded by then.
    """
    outages = materialize(load_outages(raw, as_of))
    ongoing_error_count = outages.where(
        "resumed_at IS NULL AND status = 'error'"
    ).count()
    was_loaded = not raw.where(F.col("loaded_at") <= as_of).isEmpty()
    status = PASSED if was_loaded and not ongoing_error_count else FAILED
    summary = {
        "lasting_error_count": ongoing_error_count,
        "was_loaded": was_loaded,
        "status": status,
    }
    for name, df in (
        ("outages", outages),
        ("verdict", constant_rows(raw.sparkSession, summary)),
    ):
        write_evidence(df.withColumn("as_of", as_of), evidence_dir / name)
    return outages, status


def check_freshness(
    raw: DataFrame,
    locations: DataFrame,
    samples: DataFrame,
    as_of: Column,
    evidence_dir: Folder,
) -> dict[str, object]:
    """Report site, machine and service freshness at ``as_of``; fail if any site is in error."""
    results = {
        "sites": materialize(load_freshness(raw, as_of)),
        "machines": materialize(silent_machines(raw, locations, as_of)),
        "components": materialize(last_event_ages(samples, as_of)),
    }
    for name, df in results.items():
        write_evidence(df.withColumn("as_of", as_of), evidence_dir / name)
    status_counts = dict(results["sites"].groupBy("status").count().collect())
    return {
        "sites": status_counts,
        "silent_machine_count": results["machines"].count(),
        "stale_component_count": results["components"].where("is_stale").count(),
        "status": PASSED if status_counts and "error" not in status_counts else FAILED,
    }


def report_incidents(
    samples: DataFrame, raw: DataFrame, output: VersionedTable
) -> DataFrame:
    """Publish ``incidents`` and their alert timeline (``chronology``), and return the incidents."""
    staging_dir = output.folder.staging()
    sorted_timeline = incident_timeline(samples).sortWithinPartitions(
        "site_id", "fired_at"
    )
    alerts = (staging_dir / "chronology").write_parquet(sorted_timeline)
    (staging_dir / "incidents").write_parquet(incident_summaries(alerts, raw))
    return (output.publish(staging_dir) / "incidents").read_parquet()


def build_batch_audit_reports(
    raw: DataFrame,
    rules: DataFrame,
    logger_events: DataFrame,
    batches: DataFrame,
    products: DataFrame,
    output: VersionedTable,
) -> DataFrame:
    """Publish batch audit reports (``dossiers``) and their ``measurements``; return the reports.

    Measurements are clustered by ``batch_id`` to enable data skipping when filtering by batch.
    """
    staging_dir = output.folder.staging()
    enriched_batches = with_product(batches, products)
    rebalanced = batch_measurements(raw, rules, logger_events, enriched_batches).hint(
        "rebalance", "batch_id"
    )
    measurements = (staging_dir / "measurements").write_parquet(
        rebalanced.sortWithinPartitions("batch_id", "event_time")
    )
    (staging_dir / "dossiers").write_parquet(
        thermal_dossiers(measurements, enriched_batches)
    )
    return (output.publish(staging_dir) / "dossiers").read_parquet()
