"""Job entry points. Each keyword-only parameter is exposed as a command-line option.

Each command returns a report dict. A report whose ``status`` is FAILED results in exit code 1.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimewatch.jobs import archive, lake, ledger, reference_data, reports, warehouse
from rimewatch.jobs import raw_table as raw_jobs
from rimewatch.jobs.episode_table import episode_table, is_late, merge_readings
from rimewatch.models import early_warning, risk_factors
from rimewatch.plans import dashboards, live_view
from rimewatch.plans.capture import SignalProfile
from rimewatch.plans.loggers import logger_events
from rimewatch.plans.messages import PRODUCTION_TOPICS
from rimewatch.plans.readings import PLAUSIBLE_MARGIN_C, qualify_readings
from rimewatch.plans.room_comparison import SIGNIFICANCE_LEVEL
from rimewatch.queries.registry import get_named_queries
from rimewatch.sources.catalog import read_path, stream_path
from rimewatch.sources.files import read_rule_sheet
from rimewatch.sources.folders import Folder
from rimewatch.sources.logs import FolderLog, KafkaLog
from rimewatch.sources.tables import AppendTable, VersionedTable
from rimewatch.streaming import live_tables
from rimewatch.streaming.bridge import Bridge, frame_counter_table
from rimewatch.streaming.capture import Capture, capture_counter_table, journal_table
from rimewatch.streaming.consumer import Consumer, load_counter_table
from rimewatch.streaming.loggers import LoggerSubscriber, TransitMonitor, exposure_table
from rimewatch.streaming.monitor import Monitor
from rimewatch.streaming.quality_alerts import QualityAlertPath
from rimewatch.streaming.runner import StreamConfig

Report = dict[str, object]


def query(
    spark: SparkSession, *, name: str, data: str, output: Folder | None = None
) -> Report:
    """Run a named query on a folder of input tables and preview or publish the result."""
    if name not in get_named_queries():
        raise SystemExit(f"no query is named {name}; see 'rimewatch list'")
    return _show_or_publish(get_named_queries()[name](spark, data), output)


def dashboard(
    spark: SparkSession,
    *,
    panel: str,
    readings: str,
    rules: str,
    start: str | None = None,
    end: str | None = None,
    room: str | None = None,
    last: int = dashboards.RECENT_COUNT,
    output: Folder | None = None,
) -> Report:
    """Preview or publish a dashboard panel, optionally filtered by time range and room."""
    time_bounds = (_timestamp_or_now(text) if text else None for text in (start, end))
    filtered = dashboards.filter_readings(
        raw_jobs.dated_readings(Folder(spark, readings)), *time_bounds, room
    )
    return _show_or_publish(
        dashboards.build_panel(panel, filtered, _read_rules(spark, rules), last), output
    )


def live_map(
    spark: SparkSession,
    *,
    journal: str,
    locations: str,
    last: int = live_view.MAP_EVENT_COUNT,
    output: Folder | None = None,
) -> Report:
    """Preview or publish each machine's location and latest event among recent journal entries."""
    events = read_path(spark, journal, "capture_journal")
    locations_df = read_path(spark, locations, "machine_locations")
    return _show_or_publish(live_view.map_snapshot(events, locations_df, last), output)


def bridge(
    spark: SparkSession,
    *,
    frames: str,
    log: str,
    counters: Folder,
    progress: Folder,
    topic_prefix: str = PRODUCTION_TOPICS,
    kafka_servers: str | None = None,
    metrics: Folder | None = None,
    site_id: str = "",
    interval: str | None = None,
    batch_limit: int | None = None,
) -> Report:
    """Stream: validate machine frames and publish them to the log as hashed envelopes."""
    job = Bridge(
        _open_log(spark, log, kafka_servers),
        frame_counter_table(counters),
        topic_prefix,
    )
    source = stream_path(spark, frames, "mqtt_frames", batch_limit)
    start_stream = partial(job.start, source, StreamConfig(progress, interval))
    if metrics is None:
        return _await_streams(start_stream())
    Monitor(site_id, "bridge", job.counters, AppendTable(metrics)).run(start_stream)
    return {}


def consume(
    spark: SparkSession,
    *,
    log: str,
    raw: Folder,
    dead_letters: Folder,
    counters: Folder,
    progress: Folder,
    history: str | None = None,
    trust_hashes: bool = False,
    kafka_servers: str | None = None,
    metrics: Folder | None = None,
    site_id: str = "",
    interval: str | None = None,
    batch_limit: int | None = None,
) -> Report:
    """Stream: load deduplicated readings from the envelope log and dead-letter invalid records."""
    job = Consumer(
        _open_raw_table(raw, history),
        AppendTable(dead_letters),
        load_counter_table(counters),
        trust_hashes,
    )
    source = _open_log(spark, log, kafka_servers).stream(batch_limit)
    start_stream = partial(job.start, source, StreamConfig(progress, interval))
    if metrics is None:
        return _await_streams(start_stream())
    Monitor(site_id, "consumer", job.counters, AppendTable(metrics)).run(start_stream)
    return {}


def capture(
    spark: SparkSession,
    *,
    frames: str,
    profile: str,
    journal: Folder,
    counters: Folder,
    progress: Folder,
    interval: str | None = None,
    batch_limit: int | None = None,
) -> Report:
    """Stream: journal deduplicated messages from the profile's topics, classified by keyword."""
    signal_profile = SignalProfile.from_terms(
        read_path(spark, profile, "signal_profile")
    )
    job = Capture(
        signal_profile, journal_table(journal), capture_counter_table(counters)
    )
    source = stream_path(spark, frames, "mqtt_frames", batch_limit)
    return _await_streams(job.start(source, StreamConfig(progress, interval)))


def watch_transit(
    spark: SparkSession,
    *,
    frames: str,
    batches: str,
    products: str,
    output: Folder,
    progress: Folder,
    interval: str | None = None,
    batch_limit: int | None = None,
) -> Report:
    """Stream: store deduplicated logger events and update the exposure of batches in transit."""
    subscriber = LoggerSubscriber.under(
        output, partial(read_path, spark, batches, "batches")
    )
    read_products = partial(read_path, spark, products, "products")
    job = TransitMonitor(subscriber, read_products, exposure_table(output / "exposure"))
    source = stream_path(spark, frames, "mqtt_frames", batch_limit)
    return _await_streams(job.start(source, StreamConfig(progress, interval)))


def watch_frames(
    spark: SparkSession,
    *,
    frames: str,
    rules: str,
    output: Folder,
    progress: Folder,
    interval: str | None = None,
    batch_limit: int | None = None,
) -> Report:
    """Stream: run the end-to-end pipeline from raw frames to a table of confirmed excursions."""
    job = QualityAlertPath.under(output, _read_rules(spark, rules))
    source = stream_path(spark, frames, "mqtt_frames", batch_limit)
    return _await_streams(job.start(source, StreamConfig(progress, interval)))


def watch_readings(
    spark: SparkSession,
    *,
    readings: str,
    rules: str,
    output: Folder,
    progress: Folder,
    interval: str | None = None,
    batch_limit: int | None = None,
) -> Report:
    """Stream: update machine states, the daily mart, excursions and inactivity alerts."""

    def build_stream_config(name: str) -> StreamConfig:
        return StreamConfig(progress / name, interval)

    source = stream_path(spark, readings, "sensor_readings", batch_limit)
    rules_df = _read_rules(spark, rules)
    state_table = live_tables.machine_state_table(output / "states")
    mart_table = live_tables.daily_quality_table(output / "daily_quality")
    excursion_monitor = live_tables.ExcursionMonitor(
        rules_df,
        live_tables.history_table(output / "history"),
        episode_table(output / "excursions"),
    )
    inactivity_monitor = live_tables.InactivityMonitor(
        live_tables.span_table(output / "silences")
    )
    return _await_streams(
        live_tables.start_machine_states(
            source, state_table, build_stream_config("states")
        ),
        live_tables.start_daily_quality(
            source, rules_df, mart_table, build_stream_config("daily_quality")
        ),
        excursion_monitor.start(source, build_stream_config("excursions")),
        inactivity_monitor.start(source, build_stream_config("silences")),
    )


def load_journal(
    spark: SparkSession,
    *,
    journal: str,
    raw: Folder,
    rejects: Folder,
    history: str | None = None,
) -> Report:
    """Insert new machine signals from the journal into the raw table."""
    load_result = raw_jobs.load_journal(
        read_path(spark, journal, "capture_journal"),
        _open_raw_table(raw, history),
        VersionedTable(rejects),
    )
    return _extract_counts(load_result)


def replay_dead_letters(
    spark: SparkSession,
    *,
    dead_letters: str,
    raw: Folder,
    output: Folder,
    history: str | None = None,
    guess_event_times: bool = False,
) -> Report:
    """Repair dead letters, insert those not yet stored, and publish each record's outcome."""
    dead_letters_df = AppendTable(Folder(spark, dead_letters)).read()
    outcomes = raw_jobs.replay_dead_letters(
        dead_letters_df, _open_raw_table(raw, history), guess_event_times
    )
    return _count_by_status(VersionedTable(output).replace(outcomes), "outcome")


def merge_loads(spark: SparkSession, *, raw: Folder) -> Report:
    """Compact the raw table's small files for each date that has new loads."""
    return {"rewritten_date_count": len(raw_jobs.raw_table(raw).merge_loads())}


def close_capture_runs(
    spark: SparkSession, *, runs: str, frames: str, profile: str, output: Folder
) -> Report:
    """Register capture runs in the ledger and close those that received frames."""
    table = ledger.ledger_table(output)
    signal_profile = SignalProfile.from_terms(
        read_path(spark, profile, "signal_profile")
    )
    ledger.register_runs(read_path(spark, runs, "capture_runs"), table)
    ledger.close_runs(read_path(spark, frames, "mqtt_frames"), signal_profile, table)
    return {"run_count": table.read().count()}


def load_weather(
    spark: SparkSession, *, documents: str, output: Folder, rejects: Folder
) -> Report:
    """Insert a typed snapshot for each new response in a folder of saved weather documents."""
    load_result = reference_data.load_weather_folder(
        Folder(spark, documents), AppendTable(output), VersionedTable(rejects)
    )
    return _extract_counts(load_result)


def sync_products(
    spark: SparkSession, *, products: str, batches: str, output: Folder
) -> Report:
    """Store valid products and batches from an export and quarantine invalid ones."""
    outcomes = reference_data.sync_products(
        read_path(spark, products, "products"),
        read_path(spark, batches, "batches"),
        reference_data.ProductTables.under(output),
    )
    return _count_by_status(outcomes, "outcome")


def archive_raw(
    spark: SparkSession, *, frames: str, weather: str, output: Folder
) -> Report:
    """Archive frames and weather documents as-is in the raw zone, partitioned by source and hour."""
    for source, path in ((archive.FRAMES, frames), (archive.WEATHER, weather)):
        archive.archive_records(read_path(spark, path, source.table), source, output)
    return {}


def build_warehouse(
    spark: SparkSession,
    *,
    readings: str,
    rule_sheet: str,
    output: Folder,
    evidence: Folder,
) -> Report:
    """Build and test the analytics tables, and publish them if the quality gate passes."""
    readings_df = _load_readings(spark, readings)
    report = warehouse.nightly_build(
        readings_df, rule_sheet, VersionedTable(output), evidence
    )
    return {**report.as_record(), "status": report.quality_gate}


def rebuild_from_journal(
    spark: SparkSession,
    *,
    journal: str,
    raw: Folder,
    rules: str,
    rejects: Folder,
    output: Folder,
    history: str | None = None,
) -> Report:
    """Load the journal, then rebuild, test and publish the analytics tables."""
    tables = VersionedTable(output)
    mart = warehouse.rebuild_from_journal(
        read_path(spark, journal, "capture_journal"),
        _open_raw_table(raw, history),
        _read_rules(spark, rules),
        VersionedTable(rejects),
        tables,
    )
    test_results = (tables.current() / warehouse.TEST_RESULTS).read_parquet()
    return {
        "quality_mart_row_count": mart.count(),
        "data_tests": _count_by_status(test_results, "status"),
    }


def publish_sites(
    spark: SparkSession, *, readings: str, rules: str, output: Folder, evidence: Folder
) -> Report:
    """Publish the daily mart for each site that passes its quality gate."""
    gate_results = warehouse.publish_by_site(
        _load_readings(spark, readings),
        _read_rules(spark, rules),
        warehouse.site_mart_table(output),
        evidence,
    )
    return _count_by_status(gate_results, "quality_gate")


def refresh_episodes(
    spark: SparkSession,
    *,
    readings: str,
    rules: str,
    output: Folder,
    loaded_since: str | None = None,
) -> Report:
    """Incrementally merge readings added since the last run into the episode table."""
    table = episode_table(output)
    is_new = F.lit(False) if table.exists() else is_late()
    if loaded_since:
        is_new = F.col("loaded_at") >= _timestamp_or_now(loaded_since)
    readings_df = raw_jobs.dated_readings(Folder(spark, readings))
    changes = merge_readings(readings_df, is_new, _read_rules(spark, rules), table)
    return _count_by_status(changes, "change_kind")


def quarantine_implausible(
    spark: SparkSession,
    *,
    readings: str,
    rules: str,
    output: Folder,
    rejects: Folder,
    margin_c: int = PLAUSIBLE_MARGIN_C,
) -> Report:
    """Quarantine readings with implausible temperatures and publish the rest."""
    rejected = reports.quarantine_implausible(
        _load_readings(spark, readings),
        _read_rules(spark, rules),
        VersionedTable(output),
        VersionedTable(rejects),
        margin_c,
    )
    return _count_by_status(rejected, "reject_reason")


def export_payloads(spark: SparkSession, *, readings: str, output: Folder) -> Report:
    """Publish all payloads as JSON Lines in event order."""
    export_table = VersionedTable(output)
    row_count = lake.export_payloads(_load_readings(spark, readings), export_table)
    return {"row_count": row_count, "path": export_table.current().path}


def export_pseudonymized(
    spark: SparkSession, *, readings: str, salt_file: str, output: Folder
) -> Report:
    """Publish the readings with pseudonymized site, room and batch identifiers."""
    first_line = spark.read.text(salt_file).first()
    exported = reports.export_pseudonymized(
        _load_readings(spark, readings),
        first_line.value if first_line else "",
        VersionedTable(output),
    )
    return {"row_count": exported.count()}


def daily_metrics(
    spark: SparkSession, *, lines: str, output: Folder, evidence: Folder
) -> Report:
    """Compute daily cold-chain metrics from a JSON Lines export and publish them by date."""
    metrics = lake.run_daily_metrics(
        Folder(spark, lines), VersionedTable(output), evidence
    )
    return {"row_count": metrics.count()}


def compare_rooms(
    spark: SparkSession,
    *,
    journal: str,
    rules: str,
    evidence: Folder,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> Report:
    """Test whether compliance differs between rooms at each site, and record all results."""
    events = read_path(spark, journal, "capture_journal")
    test_results = reports.compare_rooms(
        events, _read_rules(spark, rules), evidence, alpha
    )
    return {
        "test_count": test_results.count(),
        "significant_count": test_results.where("reject_independence").count(),
    }


def train_models(
    spark: SparkSession, *, readings: str, rules: str, output: Folder, evidence: Folder
) -> Report:
    """Fit and publish the risk-factor model and the early-warning model."""
    qualified = qualify_readings(
        _load_readings(spark, readings), _read_rules(spark, rules)
    )
    factors = risk_factors.fit_risk_factors(
        qualified, VersionedTable(output / "risk_factors")
    )
    early_warning.backtest(
        qualified, VersionedTable(output / "early_warning"), evidence
    )
    return dict(factors.select("feature", "coefficient").collect())


def check_platform(
    spark: SparkSession, *, samples: str, readings: str, evidence: Folder
) -> Report:
    """Check the health of each site's ingestion services; fail if any site fails."""
    check_results = reports.check_platform(
        read_path(spark, samples, "metric_samples"),
        _load_readings(spark, readings),
        evidence,
    )
    status_counts = _count_by_status(check_results, "status")
    return {
        "sites": status_counts,
        "status": (
            warehouse.FAILED if warehouse.FAILED in status_counts else warehouse.PASSED
        ),
    }


def check_outages(
    spark: SparkSession, *, readings: str, evidence: Folder, as_of: str | None = None
) -> Report:
    """List ingestion outages; fail if one has lasted over two hours or no data was loaded."""
    outages, status = reports.check_outages(
        _load_readings(spark, readings), _timestamp_or_now(as_of), evidence
    )
    return {"outages": _count_by_status(outages, "outage_kind"), "status": status}


def check_freshness(
    spark: SparkSession,
    *,
    readings: str,
    locations: str,
    samples: str,
    evidence: Folder,
    as_of: str | None = None,
) -> Report:
    """Check data freshness for sites, machines and services; fail if a site is two hours behind."""
    return reports.check_freshness(
        _load_readings(spark, readings),
        read_path(spark, locations, "machine_locations"),
        read_path(spark, samples, "metric_samples"),
        _timestamp_or_now(as_of),
        evidence,
    )


def report_incidents(
    spark: SparkSession, *, samples: str, readings: str, output: Folder
) -> Report:
    """Publish each site's incidents with their alert timelines."""
    incidents = reports.report_incidents(
        read_path(spark, samples, "metric_samples"),
        _load_readings(spark, readings),
        VersionedTable(output),
    )
    return _count_by_status(incidents, "severity")


def compile_dossiers(
    spark: SparkSession,
    *,
    readings: str,
    rules: str,
    frames: str,
    batches: str,
    products: str,
    output: Folder,
) -> Report:
    """Publish a storage audit report for each batch, with the supporting measurements."""
    batches_df = read_path(spark, batches, "batches")
    audit_reports = reports.build_batch_audit_reports(
        _load_readings(spark, readings),
        _read_rules(spark, rules),
        logger_events(read_path(spark, frames, "mqtt_frames"), batches_df),
        batches_df,
        read_path(spark, products, "products"),
        VersionedTable(output),
    )
    breached = audit_reports.where(F.col("first_breach_at").isNotNull())
    return {"batch_count": audit_reports.count(), "breached_count": breached.count()}


def _load_readings(spark: SparkSession, path: str) -> DataFrame:
    return raw_jobs.dated_readings(Folder(spark, path)).drop("event_date")


def _timestamp_or_now(text: str | None) -> Column:
    """Parse an ISO 8601 timestamp (UTC unless it has an offset), defaulting to the current time."""
    timestamp = datetime.fromisoformat(text) if text else datetime.now(UTC)
    return F.lit(timestamp.replace(tzinfo=timestamp.tzinfo or UTC))


def _show_or_publish(result: DataFrame, output: Folder | None) -> Report:
    if output is None:
        result.show(truncate=60)
        return {}
    return {"row_count": VersionedTable(output).replace(result).count()}


def _read_rules(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return read_rule_sheet(spark, path)
    return read_path(spark, path, "measurement_rules")


def _open_raw_table(folder: Folder, history: str | None) -> AppendTable:
    history_df = _load_readings(folder.spark, history) if history else None
    return raw_jobs.raw_table(folder, history_df)


def _open_log(
    spark: SparkSession, log: str, kafka_servers: str | None
) -> KafkaLog | FolderLog:
    return (
        KafkaLog(spark, kafka_servers, log)
        if kafka_servers
        else FolderLog(Folder(spark, log))
    )


def _await_streams(*streams: StreamingQuery) -> Report:
    """Wait for all streams to terminate; if one fails, stop the others."""
    try:
        running = list(streams)
        while running:
            running = [
                stream for stream in running if not stream.awaitTermination(timeout=1)
            ]
    finally:
        for stream in streams:
            stream.stop()
    return {}


def _count_by_status(rows: DataFrame, status_column: str) -> Report:
    """Count rows per value of a low-cardinality status column."""
    return dict(rows.groupBy(status_column).count().collect())


def _extract_counts(load_result: object) -> Report:
    return {
        name: value
        for name, value in vars(load_result).items()
        if name.endswith("_count")
    }
