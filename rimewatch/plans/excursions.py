"""Detect and summarize temperature excursions.

A *run* is a sequence of a machine's consecutive out-of-range readings with no gap longer than
five minutes. An *episode* is the part of a run in one zone, room and batch, because exposure is
assessed per batch. Ties in event time are broken by hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    minutes_between,
    seconds_between,
)
from rimewatch.operators.joins import broadcast_if_small, diff_by_key
from rimewatch.operators.runs import flagged_runs, next_time_after_run
from rimewatch.operators.slicing import Ordering
from rimewatch.plans.readings import filter_eligible, is_out_of_range

MAX_GAP_SECONDS = 300
CONFIRMING_ALARM = "TEMP_EXCURSION"
CONFIRMING_READING_COUNT = 2

MACHINE_SEQUENCE = Ordering(keys=("machine_id",), by=("event_time", "raw_hash"))
EPISODE_SPLIT = ("zone", "room_id", "batch_id")

EXCURSION_FACT_COLUMNS = (
    "machine_id",
    *EPISODE_SPLIT,
    "excursion_number",
    "excursion_started_at",
    "excursion_ended_at",
    "observed_duration_minutes",
    "reading_count",
    "is_confirmed",
    "maximum_deviation_c",
    "excursion_degree_minutes",
    "minimum_temperature_c",
    "maximum_temperature_c",
)


def excursion_readings(
    qualified: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return out-of-range readings with their run number and the duration they represent.

    The duration is the time until the next reading, capped at the rule's expected interval so that
    gaps in the data do not count as exposure.
    """
    runs = flagged_runs(
        filter_eligible(qualified), MACHINE_SEQUENCE, is_out_of_range(), max_gap_seconds
    )
    expected_micros = (
        F.col("expected_interval_seconds").cast("long") * MICROS_PER_SECOND
    )
    return runs.withColumnRenamed("run_number", "excursion_number").withColumn(
        "represented_micros",
        F.least(micros_between("event_time", "next_time"), expected_micros),
    )


def episodes(
    qualified: DataFrame,
    split_by: Sequence[str] = EPISODE_SPLIT,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    extra_measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate readings to one row per episode, or one per run if ``split_by`` is empty.

    ``is_confirmed`` uses three-valued logic: it is null for a single reading with no alarm code.
    In addition to the fact columns, the result has ``first_raw_hash`` (the episode ID),
    ``followed_at`` (the time of the machine's next reading) and ``degree_micros`` (exact exposure).
    """
    exposure = F.col("temperature_deviation_c") * F.col("represented_micros")
    return (
        excursion_readings(qualified, max_gap_seconds)
        .groupBy("machine_id", *split_by, "excursion_number")
        .agg(
            F.min("event_time").alias("excursion_started_at"),
            F.max("event_time").alias("excursion_ended_at"),
            minutes_between(F.min("event_time"), F.max("event_time")).alias(
                "observed_duration_minutes"
            ),
            F.count("*").alias("reading_count"),
            (
                (F.count("*") >= CONFIRMING_READING_COUNT)
                | F.bool_or(F.col("alarm_code") == CONFIRMING_ALARM)
            ).alias("is_confirmed"),
            F.max("temperature_deviation_c").alias("maximum_deviation_c"),
            F.sum(exposure).alias("degree_micros"),
            degree_minutes(F.sum(exposure)).alias("excursion_degree_minutes"),
            F.min("temperature_c").alias("minimum_temperature_c"),
            F.max("temperature_c").alias("maximum_temperature_c"),
            F.min(F.struct("event_time", "raw_hash"))["raw_hash"].alias(
                "first_raw_hash"
            ),
            next_time_after_run().alias("followed_at"),
            *extra_measures,
        )
    )


def degree_minutes(degree_micros: Column) -> Column:
    """Convert exposure from exact degree-microseconds to degree-minutes for reporting."""
    return degree_micros.cast("double") / MICROS_PER_MINUTE


def run_end_reason() -> Column:
    """Return why a run ended: an ``in_range`` reading, a ``gap``, or ``open`` if it is ongoing."""
    gap = seconds_between("excursion_ended_at", "followed_at")
    return (
        F.when(gap.isNull(), "open")
        .when(gap > MAX_GAP_SECONDS, "gap")
        .otherwise("in_range")
    )


def audit_trail(qualified: DataFrame, batches: DataFrame) -> DataFrame:
    """Return out-of-range readings with source message, adjacent event times, run and product."""
    products = batches.select("batch_id", "product_code")
    return (
        excursion_readings(qualified)
        .join(broadcast_if_small(products), "batch_id", "left")
        .select(
            "raw_hash",
            "source_event_id",
            "machine_id",
            "room_id",
            "batch_id",
            "product_code",
            "event_time",
            F.col("previous_time").alias("previous_event_time"),
            F.col("next_time").alias("next_event_time"),
            F.col("starts_run").alias("starts_excursion"),
            "excursion_number",
            "temperature_deviation_c",
            (F.col("represented_micros") / MICROS_PER_MINUTE).alias(
                "represented_minutes"
            ),
        )
    )


def episode_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return episodes that were inserted, deleted, or updated with a new end or reading count."""
    diff_cols = (
        "first_raw_hash",
        "machine_id",
        "excursion_started_at",
        "excursion_ended_at",
        "reading_count",
    )
    latest_version = F.coalesce("new", "old")
    return diff_by_key(
        old.select(*diff_cols), new.select(*diff_cols), ["first_raw_hash"]
    ).select(
        "first_raw_hash",
        latest_version["machine_id"].alias("machine_id"),
        latest_version["excursion_started_at"].alias("excursion_started_at"),
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
        .alias("change_kind"),
        F.col("old.excursion_ended_at").alias("old_ended_at"),
        F.col("new.excursion_ended_at").alias("new_ended_at"),
        F.col("old.reading_count").alias("old_reading_count"),
        F.col("new.reading_count").alias("new_reading_count"),
    )
