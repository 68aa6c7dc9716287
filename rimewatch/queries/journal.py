"""Analyses and live views of the capture journal."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.jobs.reports import compare_rooms
from rimewatch.plans import journal_profile, live_view, room_comparison
from rimewatch.queries.inputs import create_job_folder, read_rules
from rimewatch.sources.catalog import read_table


def journal_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each journal row's main payload fields into columns for ad hoc analysis."""
    return journal_profile.journal_events(_read_journal(spark, data_dir))


def journal_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the journal's size, time coverage and data quality issues in one row."""
    return journal_profile.quality_audit(
        _read_journal(spark, data_dir), read_rules(spark, data_dir)
    )


def journal_events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count journal messages per hour, omitting empty hours."""
    return journal_profile.events_per_hour(_read_journal(spark, data_dir))


def capture_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report journal classifications and the most frequent states, types, suppliers and alarms."""
    return journal_profile.status_report(_read_journal(spark, data_dir))


def machine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events and temperatures per machine, including the exact median."""
    events = journal_flat_events(spark, data_dir)
    return journal_profile.machine_temperatures(events, read_rules(spark, data_dir))


def machine_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time gap between each event and the same machine's previous event."""
    return journal_profile.event_gaps(journal_flat_events(spark, data_dir))


def machine_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and maximum gap between events per machine."""
    return journal_profile.gap_summary(journal_flat_events(spark, data_dir))


def type_temperature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature box plot statistics per machine type."""
    return journal_profile.temperature_box_plots(journal_flat_events(spark, data_dir))


def naive_vs_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false alarms caused by using one range for all machines instead of per-type rules."""
    events = journal_flat_events(spark, data_dir)
    return room_comparison.compare_uniform_and_type_rules(
        events, read_rules(spark, data_dir)
    )


def room_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compliant and out-of-range events for every registered room."""
    return room_comparison.room_contingency_table(
        journal_flat_events(spark, data_dir),
        read_rules(spark, data_dir),
        _read_locations(spark, data_dir),
    )


def fisher_room_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare compliance between pairs of rooms at the same site using Fisher's exact test."""
    output_folder = create_job_folder(spark, "room_tests")
    return compare_rooms(
        _read_journal(spark, data_dir), read_rules(spark, data_dir), output_folder
    )


def live_event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich journal events with their location and live status."""
    return live_view.located_events(
        _read_journal(spark, data_dir), _read_locations(spark, data_dir)
    )


def live_map_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markers and totals for the live map."""
    return live_view.map_snapshot(
        _read_journal(spark, data_dir), _read_locations(spark, data_dir)
    )


def reading_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business labels for each journal event."""
    return live_view.labelled_events(_read_journal(spark, data_dir))


def payload_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each journal payload as a human-readable one-line summary."""
    return live_view.with_summary(_read_journal(spark, data_dir)).select(
        "id", "summary"
    )


def journal_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last eight messages as a quick check that the capture job is working."""
    return live_view.journal_tail(_read_journal(spark, data_dir))


def _read_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_journal")


def _read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "machine_locations")
