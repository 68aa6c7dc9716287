"""Incremental episode table updates that match a full rebuild, even with late-arriving readings."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.times import minutes_between
from rimewatch.jobs.raw_table import with_event_date
from rimewatch.operators.joins import (
    broadcast_if_measured_small,
    diff_by_key,
    join_groups,
)
from rimewatch.operators.rows import build_partition_filter
from rimewatch.plans import episode_updates as updates
from rimewatch.plans.excursions import EPISODE_SPLIT, episode_changes, episodes
from rimewatch.plans.readings import filter_eligible, qualify_readings
from rimewatch.session import materialize
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import KeyedTable, VersionedTable

ON_TIME_MINUTES = 15

# Lookahead windows, in days, to try for a machine's next reading before scanning all later dates.
_SEARCH_DAYS = (1, 7)


@dataclass(frozen=True)
class EpisodeUpdate:
    """The ``outdated`` stored episodes (None for a new table) and their ``current`` versions."""

    outdated: DataFrame | None
    current: DataFrame

    def where(self, condition: Column) -> "EpisodeUpdate":
        """Filter the update for a table that holds a subset of the episodes."""
        outdated = None if self.outdated is None else self.outdated.where(condition)
        return EpisodeUpdate(outdated, self.current.where(condition))

    def apply(self, table: KeyedTable, change_name: str | None = None) -> None:
        """Write the changes to the table."""
        table.sync(self.current, self.outdated, change_name)


def episode_table(folder: Folder) -> KeyedTable:
    """Return the episode table, keyed by the hash of each episode's first reading."""
    return KeyedTable(folder, keys=("first_raw_hash",), dated_by="excursion_started_at")


def plan_update(
    table: KeyedTable,
    readings: DataFrame,
    new_readings: DataFrame,
    rules: DataFrame,
    split_by: Sequence[str] = EPISODE_SPLIT,
) -> EpisodeUpdate:
    """Compute the update for ``new_readings``; ``readings`` is the full history, including them.

    Regardless of how late a reading arrives, only the ``event_date`` partitions of the new readings
    and the affected runs are scanned. If a day ends out of range, the scan extends to the next
    reading.
    """
    if not table.exists():
        return EpisodeUpdate(
            None, episodes(qualify_readings(readings, rules), split_by)
        )
    stored_episodes = table.read()
    eligible_readings = filter_eligible(qualify_readings(readings, rules))
    spans = _materialize_lookup(
        updates.arrival_spans(qualify_readings(new_readings, rules))
    )
    settled_counts = _materialize_lookup(
        updates.settled_run_counts(stored_episodes, spans)
    )
    outdated = materialize(updates.unsettled_episodes(stored_episodes, settled_counts))
    scan_dates = _materialize_lookup(
        updates.days_to_read(spans, updates.affected_runs(outdated, spans))
    )
    affected_readings = eligible_readings.where(
        build_partition_filter(scan_dates, "event_date")
    ).join(scan_dates, scan_dates.columns, "semi")

    next_readings = outdated.select(
        "machine_id", F.col("followed_at").alias("event_time")
    )
    for matches in _find_next_readings(
        eligible_readings, updates.days_ending_out_of_range(affected_readings, spans)
    ):
        next_readings = next_readings.union(matches)
    recomputed = materialize(
        episodes(
            updates.with_next_reading_placeholders(
                affected_readings, next_readings, scan_dates
            ),
            split_by,
        )
    )
    return EpisodeUpdate(
        outdated,
        updates.merge_and_renumber_episodes(
            outdated, recomputed, spans, settled_counts
        ),
    )


def is_late() -> Column:
    """Return whether a reading was loaded too late for the build covering its event time."""
    return minutes_between("event_time", "loaded_at") > ON_TIME_MINUTES


def merge_readings(
    raw_df: DataFrame, is_new: Column, rules: DataFrame, table: KeyedTable
) -> DataFrame:
    """Incrementally update an episode table so that it matches a full rebuild.

    A missing table is first built from the readings that are not ``is_new``. Each merge records
    the reading count per date, and the next merge also reprocesses dates whose count has grown, so
    no reading is missed, regardless of its ``loaded_at``. Returns the inserted, updated and deleted
    episodes; repeating a merge returns no rows.
    """
    readings = raw_df if "event_date" in raw_df.columns else with_event_date(raw_df)
    daily_counts = materialize(readings.groupBy("event_date").count())
    progress_table = VersionedTable(table.folder / "_progress" / "day_sizes")
    if not table.exists():
        table.upsert(episodes(qualify_readings(readings.where(~is_new), rules)))
    else:
        previous_counts = (
            progress_table.read()
            if progress_table.versions()
            else daily_counts.limit(0)
        )
        is_new |= build_partition_filter(
            diff_by_key(previous_counts, daily_counts, ["event_date"]), "event_date"
        )
    planned_update = plan_update(table, readings, readings.where(is_new), rules)
    update = EpisodeUpdate(planned_update.outdated, materialize(planned_update.current))
    update.apply(table)
    progress_table.replace(daily_counts)
    return episode_changes(update.outdated, update.current)


def _materialize_lookup(df: DataFrame) -> DataFrame:
    return broadcast_if_measured_small(materialize(df))


def _find_next_readings(
    readings: DataFrame, pending_dates: DataFrame
) -> Iterator[DataFrame]:
    """Yield the machine and time of the first reading after each date, widening the lookahead."""
    for lookahead_days in (*_SEARCH_DAYS, None):
        pending_dates = _materialize_lookup(
            pending_dates.withColumnRenamed("event_date", "end_date")
        )
        min_epoch_day = pending_dates.agg(F.unix_date(F.min("end_date"))).first()[0]
        if min_epoch_day is None:
            return
        candidates = readings.where(
            F.col("event_date") > F.date_from_unix_date(F.lit(min_epoch_day))
        )
        days_ahead = F.datediff("event_date", "end_date")
        is_in_window = days_ahead > 0
        if lookahead_days:
            day_offsets = pending_dates.withColumn(
                "step", F.explode(F.sequence(F.lit(1), F.lit(lookahead_days)))
            )
            scan_dates = day_offsets.select(
                F.date_add("end_date", F.col("step")).alias("event_date")
            )
            candidates = candidates.where(
                build_partition_filter(scan_dates, "event_date")
            )
            is_in_window &= days_ahead <= lookahead_days
        matches = materialize(
            join_groups(candidates, pending_dates, ["machine_id"])
            .where(is_in_window)
            .groupBy(*pending_dates.columns)
            .agg(F.min("event_time").alias("event_time"))
        )
        yield matches.select("machine_id", "event_time")
        pending_dates = pending_dates.join(matches, pending_dates.columns, "anti")
