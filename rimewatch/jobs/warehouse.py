"""Build and test the analytics tables, and publish them behind a quality gate."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.thermal import NOT_APPLICABLE, OK, TOO_COLD, TOO_HOT
from rimewatch.functions.times import seconds_between
from rimewatch.jobs.raw_table import load_journal, with_event_date
from rimewatch.operators.data_tests import (
    TEST_KEY,
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    all_failing_rows,
    run_tests,
)
from rimewatch.operators.joins import broadcast_if_small, join_groups
from rimewatch.operators.rows import constant_rows, max_subquery, row_count
from rimewatch.plans.excursions import EXCURSION_FACT_COLUMNS, episodes
from rimewatch.plans.guardrails import FRESHNESS_ERROR_SECONDS
from rimewatch.plans.marts import (
    DAILY_KEY,
    ROOM_GRAIN,
    batch_traceability,
    daily_quality,
)
from rimewatch.plans.readings import FACT_COLUMNS, qualify_readings, stage_readings
from rimewatch.session import materialize
from rimewatch.sources.files import read_rule_sheet, write_evidence
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import AppendTable, KeyedTable, VersionedTable

logger = logging.getLogger(__name__)

READING_FACTS = "fct_sensor_reading"
EXCURSION_FACTS = "fct_temperature_excursion"
DAILY_MART = "mart_quality_daily"
BATCH_MART = "mart_batch_traceability"
RULES = "measurement_rules"
TEST_RESULTS = "test_results"
FAILING_ROWS = "failing_rows"

PASSED = "PASSED"
FAILED = "FAILED"
MACHINE_STATES = ("RUNNING", "IDLE", "ALARM")

DATA_TESTS = (
    NotNull("raw", "raw_hash"),
    Unique("raw", "raw_hash"),
    NotNull("raw", "event_time"),
    NotNull("raw", "machine_id"),
    NotNull("rules", "machine_type"),
    Unique("rules", "machine_type"),
    NotNull("rules", "measurement_context"),
    NotNull("rules", "temperature_rule_eligible"),
    NotNull("staging", "raw_hash"),
    Unique("staging", "raw_hash"),
    NotNull("staging", "machine_id"),
    AcceptedValues("staging", "state", MACHINE_STATES),
    Relationship("staging", "machine_type", parent="rules"),
    NotNull("status", "temperature_status"),
    AcceptedValues(
        "status", "temperature_status", (OK, TOO_COLD, TOO_HOT, NOT_APPLICABLE)
    ),
    NotNull("status", "measurement_context"),
    NotNull("fact", "raw_hash"),
    Unique("fact", "raw_hash"),
    NotNull("batch_mart", "batch_id"),
    Unique("batch_mart", "batch_id"),
)


@dataclass(frozen=True)
class BuildReport:
    """Row counts and quality gate status for a warehouse build."""

    raw_event_count: int
    fact_event_count: int
    quality_mart_row_count: int
    temperature_excursion_count: int
    traced_batch_count: int
    failed_test_count: int

    @property
    def is_complete(self) -> bool:
        """Whether raw and fact counts are equal and nonzero, and the daily mart is not empty."""
        return (
            0 < self.raw_event_count == self.fact_event_count
            and self.quality_mart_row_count > 0
        )

    @property
    def quality_gate(self) -> str:
        """PASSED if the build is complete and no data test fails."""
        return PASSED if self.is_complete and self.failed_test_count == 0 else FAILED

    def as_record(self) -> dict[str, object]:
        """Return the counts, completeness flag and quality gate status as a dict."""
        return {
            **asdict(self),
            "is_complete": self.is_complete,
            "quality_gate": self.quality_gate,
        }


def load_rules(rules: DataFrame, build_dir: Folder) -> DataFrame:
    """Snapshot the rules with the build so all its tables use the same persisted version."""
    return (build_dir / RULES).write_parquet(rules)


def build_tables(
    raw: DataFrame, rules: DataFrame, build_dir: Folder
) -> dict[str, DataFrame]:
    """Write the four analytics tables to a new directory and return the written tables by name.

    Rules are applied to the raw table once to build the reading facts, which feed the other tables.
    """
    facts = (build_dir / READING_FACTS).write_parquet(
        with_event_date(qualify_readings(raw, rules).select(*FACT_COLUMNS)),
        ["event_date"],
    )
    intervals = broadcast_if_small(
        rules.select("machine_type", "expected_interval_seconds")
    )
    excursions = (build_dir / EXCURSION_FACTS).write_parquet(
        episodes(facts.join(intervals, "machine_type")).select(
            *EXCURSION_FACT_COLUMNS, "degree_micros"
        )
    )
    return {
        READING_FACTS: facts,
        EXCURSION_FACTS: excursions,
        DAILY_MART: (build_dir / DAILY_MART).write_parquet(daily_quality(facts)),
        BATCH_MART: (build_dir / BATCH_MART).write_parquet(
            batch_traceability(excursions)
        ),
    }


def get_models_under_test(
    raw: DataFrame, rules: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the models to test: the sources, two views, the reading facts and the batch mart."""
    return {
        "raw": raw,
        "rules": rules,
        "staging": stage_readings(raw).drop("payload_json"),
        "status": qualify_readings(raw, rules).drop("payload_json"),
        "fact": tables[READING_FACTS],
        "batch_mart": tables[BATCH_MART],
    }


def run_data_tests(models: Mapping[str, DataFrame], build_dir: Folder) -> int:
    """Run all data tests, write the results and failing rows, and return the failed test count."""
    results = (build_dir / TEST_RESULTS).write_parquet(run_tests(models, DATA_TESTS))
    failed_keys = results.where(F.col("status") == "fail").select(*TEST_KEY).collect()
    failed_tests = [
        test for test in DATA_TESTS if tuple(test.identity().values()) in failed_keys
    ]
    for test in failed_tests:
        logger.warning(
            "data test %s failed on %s.%s", test.name, test.model, test.column
        )
    (build_dir / FAILING_ROWS).write_parquet(all_failing_rows(models, failed_tests))
    return len(failed_tests)


def build_and_test(raw: DataFrame, rules: DataFrame, build_dir: Folder) -> BuildReport:
    """Build and test the analytics tables in a new directory, and report their row counts."""
    raw_count = raw.count()
    if raw_count == 0:
        logger.warning("the raw table is empty")
    tables = build_tables(raw, rules, build_dir)
    failed_count = run_data_tests(get_models_under_test(raw, rules, tables), build_dir)
    counts_df = constant_rows(
        build_dir.spark, {name: row_count(df) for name, df in tables.items()}
    )
    counts = counts_df.select(
        READING_FACTS, DAILY_MART, EXCURSION_FACTS, BATCH_MART
    ).first()
    return BuildReport(raw_count, *counts, failed_count)


def nightly_build(
    raw: DataFrame, rules_path: str, warehouse: VersionedTable, evidence_dir: Folder
) -> BuildReport:
    """Build using the rules CSV and publish all four tables together if the quality gate passes.

    A failed build stays in its staging directory, whose path is recorded in the evidence, and
    readers continue to see the previous version.
    """
    build_dir = warehouse.folder.staging()
    rules = load_rules(read_rule_sheet(raw.sparkSession, rules_path), build_dir)
    report = build_and_test(raw, rules, build_dir)
    if report.quality_gate == PASSED:
        build_dir = warehouse.publish(build_dir)
    record = {**report.as_record(), "build_path": build_dir.path}
    write_evidence(constant_rows(raw.sparkSession, record), evidence_dir)
    return report


def rebuild_from_journal(
    journal: DataFrame,
    raw_table: AppendTable,
    rules: DataFrame,
    rejects_table: VersionedTable,
    warehouse: VersionedTable,
) -> DataFrame:
    """Load the journal, then rebuild, test and publish the warehouse; abort if any step raises.

    Intended for analysts: data test failures are reported but do not block publishing.
    Returns the daily mart with the number of eligible readings that the load added to each row.
    """
    load_result = load_journal(journal, raw_table, rejects_table)
    build_dir = warehouse.folder.staging()
    readings = raw_table.read()
    rules = load_rules(rules, build_dir)
    run_data_tests(
        get_models_under_test(
            readings, rules, build_tables(readings, rules, build_dir)
        ),
        build_dir,
    )
    version_dir = warehouse.publish(build_dir)
    mart, published_rules = (
        (version_dir / name).read_parquet() for name in (DAILY_MART, RULES)
    )
    added_counts = daily_quality(
        qualify_readings(load_result.inserted, published_rules)
    ).select(*DAILY_KEY, F.col("eligible_reading_count").alias("added_reading_count"))
    return join_groups(mart, added_counts, DAILY_KEY, "left").fillna(
        0, ["added_reading_count"]
    )


def site_mart_table(table_dir: Folder) -> KeyedTable:
    """Return the keyed table used to publish the daily mart per site."""
    return KeyedTable(
        table_dir, keys=("site_id", *DAILY_KEY), dated_by="observation_date"
    )


def publish_by_site(
    raw: DataFrame, rules: DataFrame, target_table: KeyedTable, evidence_dir: Folder
) -> DataFrame:
    """Validate and publish each site's daily mart independently; return one gate result per site.

    A site passes if its data is fresh, it has mart rows, and it has no unknown state or machine
    type. Previously published rows of failing sites are left unchanged.
    """
    site_key = ["site_id"]
    qualified = qualify_readings(raw, rules)
    marts = materialize(daily_quality(qualified, (*site_key, *ROOM_GRAIN)))
    load_lag_seconds = seconds_between("last_loaded_at", max_subquery(raw, "loaded_at"))
    site_metrics = qualified.groupBy(*site_key).agg(
        F.count("*").alias("raw_event_count"),
        F.count_if(~F.col("state").isin(*MACHINE_STATES)).alias("bad_state_count"),
        F.count_if(~F.col("has_rule")).alias("unruled_count"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    passes_gate = (
        F.col("is_fresh")
        & (F.col("mart_row_count") > 0)
        & (F.col("bad_state_count") + F.col("unruled_count") == 0)
    )
    gate_results = materialize(
        _with_site_count(site_metrics, marts, "mart_row_count")
        .withColumn("is_fresh", load_lag_seconds <= FRESHNESS_ERROR_SECONDS)
        .withColumn("quality_gate", F.when(passes_gate, PASSED).otherwise(FAILED))
    )

    def filter_passed_sites(df: DataFrame) -> DataFrame:
        passed_sites = gate_results.where(F.col("quality_gate") == PASSED).select(
            *site_key
        )
        return join_groups(df, passed_sites, site_key, "left_semi")

    existing_rows = (
        filter_passed_sites(target_table.read()) if target_table.exists() else None
    )
    target_table.sync(filter_passed_sites(marts), existing_rows)
    report = _with_site_count(
        gate_results, target_table.read(), "published_row_count"
    ).select(
        *site_key,
        "raw_event_count",
        "mart_row_count",
        "bad_state_count",
        "unruled_count",
        "is_fresh",
        "quality_gate",
        "published_row_count",
    )
    write_evidence(report, evidence_dir)
    return report


def _with_site_count(sites: DataFrame, df: DataFrame, count_col: str) -> DataFrame:
    counts = df.groupBy("site_id").agg(F.count("*").alias(count_col))
    return join_groups(sites, counts, ["site_id"], "left").fillna(0, [count_col])
