"""Incrementally update stored episodes by recomputing only the days around new readings.

A run is *affected* if its machine has a new reading between five minutes before the run starts and
the first reading after it. New readings do not change unaffected runs, so the result combines the
unaffected stored episodes with the affected recomputed ones. Recomputation only needs the days
that contain new readings or affected stored runs. Later runs are only renumbered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.thermal import OK
from rimewatch.functions.times import add_seconds, utc_date
from rimewatch.operators.joins import join_groups
from rimewatch.operators.ordered import with_row_number
from rimewatch.operators.slicing import Ordering
from rimewatch.plans.excursions import MAX_GAP_SECONDS
from rimewatch.plans.readings import filter_eligible, is_out_of_range

MACHINE_DAY = ("machine_id", "event_date")

_MACHINE = ("machine_id",)
_RUN = ("machine_id", "excursion_number")


def arrival_spans(new_readings: DataFrame) -> DataFrame:
    """Return the first and last event time of new eligible readings per machine and day."""
    return (
        filter_eligible(new_readings)
        .groupBy("machine_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.min("event_time").alias("first_arrival"),
            F.max("event_time").alias("last_arrival"),
        )
    )


def settled_run_counts(stored: DataFrame, spans: DataFrame) -> DataFrame:
    """Count the runs completed before the earliest new reading, per machine with new readings."""
    run_number = F.col("excursion_number")
    first_unsettled = F.min(F.when(_lasts_until(F.col("first_arrival")), run_number))
    return (
        join_groups(stored, spans, _MACHINE)
        .groupBy("machine_id")
        .agg(F.coalesce(first_unsettled - 1, F.max(run_number)).alias("settled_runs"))
    )


def unsettled_episodes(stored: DataFrame, settled_counts: DataFrame) -> DataFrame:
    """Return the stored episodes that may need to be updated or renumbered."""
    return (
        join_groups(stored, settled_counts, _MACHINE)
        .where(F.col("excursion_number") > F.col("settled_runs"))
        .select(*stored.columns)
    )


def affected_runs(episodes: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the runs in ``episodes`` affected by new readings, with their start and end times."""
    has_next_reading = F.count("followed_at") == F.count("*")
    runs = episodes.groupBy(*_RUN).agg(
        F.min("excursion_started_at").alias("started_at"),
        F.max("excursion_ended_at").alias("ended_at"),
        F.when(has_next_reading, F.max("followed_at")).alias("followed_at"),
    )
    is_affected = (
        (F.col("machine_id") == F.col("arriving_machine"))
        & (add_seconds("started_at", -MAX_GAP_SECONDS) <= F.col("last_arrival"))
        & _lasts_until(F.col("first_arrival"))
    )
    return runs.join(
        spans.withColumnRenamed("machine_id", "arriving_machine"), is_affected, "semi"
    )


def days_to_read(spans: DataFrame, affected: DataFrame) -> DataFrame:
    """Return the (machine, day) pairs that contain new readings or affected runs."""
    first_day, last_day = (
        F.unix_date(utc_date(column)) for column in ("started_at", "ended_at")
    )
    days = F.explode(F.sequence(first_day, last_day))
    run_days = affected.select("machine_id", days.alias("day"))
    return (
        spans.select(*MACHINE_DAY)
        .union(run_days.select("machine_id", F.date_from_unix_date("day")))
        .distinct()
    )


def days_ending_out_of_range(readings: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the (machine, day) pairs whose last reading is new and out of range.

    These are the only cases in which the stored table lacks the time of the next reading.
    """
    last_breach = F.max(F.when(is_out_of_range(), F.col("event_time")))
    day_ends = readings.groupBy(*MACHINE_DAY).agg(
        F.when(last_breach == F.max("event_time"), last_breach).alias("last_arrival")
    )
    return day_ends.join(spans, [*MACHINE_DAY, "last_arrival"], "semi").select(
        *MACHINE_DAY
    )


def with_next_reading_placeholders(
    df: DataFrame, next_readings: DataFrame, days: DataFrame
) -> DataFrame:
    """Add an in-range placeholder for each run's next reading that falls outside ``days``."""
    placeholders = (
        next_readings.dropna()
        .withColumn("event_date", utc_date("event_time"))
        .join(days, list(MACHINE_DAY), "anti")
        .withColumns(
            {"temperature_rule_eligible": F.lit(True), "temperature_status": F.lit(OK)}
        )
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def merge_and_renumber_episodes(
    stored: DataFrame,
    recomputed: DataFrame,
    spans: DataFrame,
    settled_counts: DataFrame,
) -> DataFrame:
    """Merge unaffected stored and affected recomputed episodes, numbered as in a full rebuild."""
    unaffected = join_groups(stored, affected_runs(stored, spans), _RUN, "anti")
    updates = join_groups(recomputed, affected_runs(recomputed, spans), _RUN, "semi")
    episodes = unaffected.withColumn("is_new", F.lit(False)).unionByName(
        updates.withColumn("is_new", F.lit(True))
    )
    keys = (*_RUN, "is_new")
    sort_by = ("excursion_started_at", "first_raw_hash")
    starts = episodes.groupBy(*keys).agg(F.min(F.struct(*sort_by)).alias("start"))
    ranked = with_row_number(
        starts.select(*keys, "start.*"), Ordering(_MACHINE, sort_by), "place"
    )
    run_numbers = join_groups(ranked, settled_counts, _MACHINE, "left").select(
        *keys, (F.col("place") + F.coalesce("settled_runs", F.lit(0))).alias("number")
    )
    return (
        join_groups(episodes, run_numbers, keys)
        .withColumn("excursion_number", F.col("number"))
        .select(*stored.columns)
    )


def _lasts_until(timestamp: Column) -> Column:
    return F.col("followed_at").isNull() | (F.col("followed_at") >= timestamp)
