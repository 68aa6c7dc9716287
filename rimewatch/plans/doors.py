"""Compute door-open durations for storage rooms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.times import (
    MICROS_PER_MINUTE,
    SECONDS_PER_HOUR,
    add_seconds,
    micros_between,
    period_number,
    utc_hour,
)
from rimewatch.operators.asof import with_latest_observation
from rimewatch.operators.intervals import covered_intervals_and_gaps
from rimewatch.operators.joins import join_groups
from rimewatch.operators.ordered import with_running_aggregate
from rimewatch.operators.slicing import Ordering
from rimewatch.session import materialize

# Lookback period before an episode in which an open door is a possible cause.
LEAD_SECONDS = 600

_ZONE = ("site_id", "zone")
_ROOM = (*_ZONE, "room_id")
# Explode hours in chunks so that a far-future closing time cannot create an oversized array.
_HOURS_PER_CHUNK = 4096


def hourly_door_minutes(reports: DataFrame) -> DataFrame:
    """Count the openings started and sum the rooms' door-open minutes per site, zone and hour.

    Openings reported under several IDs are deduplicated, and overlapping intervals within a room
    are merged. An opening without a later closing time is incomplete and adds no duration.
    """
    openings = reports.select(*_ROOM, "opened_at", "closed_at").distinct()
    is_complete = F.coalesce(F.col("closed_at") > F.col("opened_at"), F.lit(False))
    starts = openings.select(
        *_ZONE,
        utc_hour("opened_at").alias("hour_start"),
        is_complete.alias("is_complete"),
    )
    intervals = covered_intervals_and_gaps(
        openings.where(is_complete), _ROOM, "opened_at", "closed_at"
    )
    return (
        starts.unionByName(
            _split_by_hour(intervals.where("is_covered")), allowMissingColumns=True
        )
        .groupBy(*_ZONE, "hour_start")
        .agg(
            F.count_if("is_complete").alias("opening_count"),
            F.count_if(~F.col("is_complete")).alias("incomplete_count"),
            (F.coalesce(F.sum("micros"), F.lit(0)) / MICROS_PER_MINUTE).alias(
                "door_open_minutes"
            ),
        )
    )


def episode_door_open_time(episodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the room's door-open time during each episode and in the ten minutes before it.

    Both are differences of the room's cumulative open time, looked up as of three timestamps, which
    avoids a range join between episodes and openings. Both are null for rooms without reports.
    """
    room_key = ("room_id",)
    room_reports = reports.where(F.col("room_id").isNotNull())
    complete = room_reports.where(F.col("closed_at") > F.col("opened_at"))
    intervals = materialize(
        covered_intervals_and_gaps(complete, room_key, "opened_at", "closed_at").where(
            "is_covered"
        )
    )
    running_totals = with_running_aggregate(
        intervals,
        Ordering(room_key, ("since",)),
        "total",
        micros_between("since", "until"),
        F.sum,
    )
    id_cols = ("first_raw_hash", "machine_id", *room_key, "excursion_started_at")
    timestamps = F.array(
        add_seconds("excursion_started_at", -LEAD_SECONDS),
        "excursion_started_at",
        "excursion_ended_at",
    )
    lookups = materialize(
        episodes.select(*id_cols, F.posexplode(timestamps).alias("step", "at"))
    )
    asof_joined = with_latest_observation(
        lookups, running_totals, room_key, "at", ("since", "until", "total"), "last"
    )
    remaining_micros = F.greatest(micros_between("at", "last.until"), F.lit(0))
    open_micros = F.coalesce(F.col("last.total") - remaining_micros, F.lit(0))
    lookback, start, end = (
        F.max(F.when(F.col("step") == step, open_micros)) for step in range(3)
    )
    durations = asof_joined.groupBy(*id_cols).agg(
        (start - lookback).alias("before"), (end - start).alias("during")
    )
    monitored_rooms = room_reports.select(
        *room_key, F.lit(True).alias("has_contact")
    ).distinct()
    minute_cols = (
        F.when(F.col("has_contact"), F.col(name) / MICROS_PER_MINUTE).alias(
            f"open_minutes_{name}"
        )
        for name in ("before", "during")
    )
    return join_groups(durations, monitored_rooms, room_key, "left").select(
        *id_cols, *minute_cols
    )


def _split_by_hour(intervals: DataFrame) -> DataFrame:
    """Split intervals at hour boundaries, returning each hour's duration as ``micros``."""
    first, last = (
        period_number(column, SECONDS_PER_HOUR) for column in ("since", "until")
    )
    hours = F.sequence("hour", F.least(F.col("hour") + _HOURS_PER_CHUNK - 1, last))
    overlap = micros_between(
        F.greatest("since", "hour_start"),
        F.least("until", add_seconds("hour_start", SECONDS_PER_HOUR)),
    )
    return (
        intervals.withColumn(
            "hour", F.explode(F.sequence(first, last, F.lit(_HOURS_PER_CHUNK)))
        )
        .withColumn("hour", F.explode(hours))
        .withColumn("hour_start", F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR))
        .select(*_ZONE, "hour_start", overlap.alias("micros"))
        .where(F.col("micros") > 0)
    )
