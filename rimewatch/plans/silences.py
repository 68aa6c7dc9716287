"""Detect silences: periods in which no readings were received from a machine.

Each machine's receipt times are sessionized into *spans* with no gap longer than five minutes. A
silence starts at the last receipt of each span. Spans can only grow and merge, so they are the only
state needed to handle out-of-order data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.times import add_seconds, period_number, seconds_between
from rimewatch.operators.intervals import union_boundaries
from rimewatch.operators.joins import join_groups
from rimewatch.operators.ordered import with_lag
from rimewatch.operators.slicing import Ordering
from rimewatch.plans.guardrails import SILENCE_SECONDS

ALERT_COLUMNS = (
    "machine_id",
    "silent_since",
    "alert_at",
    "resumed_at",
    "silent_seconds",
)


def receipt_spans(readings: DataFrame) -> DataFrame:
    """Build one span per machine and five-minute bucket, which is too short to hide a silence."""
    period = period_number("received_at", SILENCE_SECONDS).alias("period")
    return (
        readings.groupBy("machine_id", period)
        .agg(
            F.min("received_at").alias("heard_since"),
            F.max("received_at").alias("silent_since"),
        )
        .drop("period")
    )


def unsettled_spans(stored_spans: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Select spans to recompute: their silence is ongoing or ends at or after a new span starts."""
    earliest_starts = new_spans.groupBy("machine_id").agg(
        F.min("heard_since").alias("arrival")
    )
    resumed_at = F.col("resumed_at")
    return (
        join_groups(stored_spans, earliest_starts, ["machine_id"], "left")
        .where(resumed_at.isNull() | (resumed_at >= F.col("arrival")))
        .select(*stored_spans.columns)
    )


def merge_spans(spans: DataFrame, now: Column) -> DataFrame:
    """Merge spans and compute the silence that follows each merged span.

    ``silent_seconds`` is null for a machine's last span until an alert is due.
    """
    padded_spans = spans.withColumn(
        "alert_at", add_seconds("silent_since", SILENCE_SECONDS)
    )
    boundaries = union_boundaries(
        padded_spans, ["machine_id"], "heard_since", "alert_at"
    )
    for name, descending in (("heard_since", False), ("resumed_at", True)):
        ordering = Ordering(("machine_id",), ("at",), descending)
        boundaries = with_lag(boundaries, ordering, name, F.col("at"))
    silent_since = add_seconds("at", -SILENCE_SECONDS)
    silent_until = F.coalesce("resumed_at", now)
    return boundaries.where(~F.col("opens")).select(
        "machine_id",
        "heard_since",
        silent_since.alias("silent_since"),
        F.col("at").alias("alert_at"),
        "resumed_at",
        F.when(
            silent_until > F.col("at"), seconds_between(silent_since, silent_until)
        ).alias("silent_seconds"),
    )


def silence_alerts(spans: DataFrame) -> DataFrame:
    """Return silences exceeding the alert threshold. ``resumed_at`` is null for ongoing ones."""
    return spans.where(F.col("silent_seconds").isNotNull()).select(*ALERT_COLUMNS)
