"""Detect load outages relative to an external reference timestamp.

Using the latest load as the reference would make a fully stopped platform look healthy forever.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.times import add_seconds, period_number, seconds_between
from rimewatch.operators.joins import broadcast_if_measured_small, join_groups
from rimewatch.operators.ordered import with_lag, with_running_aggregate
from rimewatch.operators.slicing import Ordering
from rimewatch.plans.guardrails import FRESHNESS_WARNING_SECONDS, freshness_status
from rimewatch.session import materialize

_GROUP = ("scope", "site_id")


def load_outages(raw_df: DataFrame, as_of: Column) -> DataFrame:
    """Find gaps of over 30 minutes between loads, per site and platform-wide, up to ``as_of``.

    ``resumed_at`` is null for ongoing outages. An outage is ``loading_delayed`` if there was a
    backlog of readings when it reached the warning threshold, and ``collection_stopped`` otherwise.
    """
    scopes = F.array(
        F.struct(
            F.lit("platform").alias("scope"),
            F.lit(None).cast("string").alias("site_id"),
        ),
        F.struct(F.lit("site").alias("scope"), "site_id"),
    )
    # Outages are longer than one period, so only each period's first and last load are needed.
    period = period_number("loaded_at", FRESHNESS_WARNING_SECONDS).alias("period")
    loads_df = raw_df.where(F.col("loaded_at") <= as_of).select(
        F.inline(scopes), period, "received_at", "loaded_at"
    )
    periods_df = materialize(
        loads_df.groupBy(*_GROUP, "period").agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    latest_first = Ordering(_GROUP, ("last_loaded_at",), descending=True)
    gap_seconds = seconds_between("last_loaded_at", F.coalesce("resumed_at", as_of))
    outages_df = (
        with_lag(periods_df, latest_first, "resumed_at", F.col("first_loaded_at"))
        .select(
            *_GROUP, "last_loaded_at", "resumed_at", gap_seconds.alias("outage_seconds")
        )
        .where(F.col("outage_seconds") > FRESHNESS_WARNING_SECONDS)
    )
    backlog_df = join_groups(
        loads_df, broadcast_if_measured_small(periods_df), (*_GROUP, "period")
    ).where(F.col("received_at") < F.col("first_loaded_at"))
    kind = F.when(F.col("backlog_count") > 0, "loading_delayed").otherwise(
        "collection_stopped"
    )
    return _with_backlog(outages_df, backlog_df).select(
        *outages_df.columns,
        freshness_status(F.col("outage_seconds")).alias("status"),
        "backlog_count",
        kind.alias("outage_kind"),
    )


def _with_backlog(outages_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Count readings received but not yet loaded at each warning time, using a running sum."""
    deltas = F.array(
        F.struct(F.col("received_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("first_loaded_at").alias("at"), F.lit(-1).alias("change")),
    )
    deltas_df = (
        readings_df.select(*_GROUP, F.inline(deltas))
        .groupBy(*_GROUP, "at")
        .agg(F.sum("change").alias("change"))
    )
    warnings_df = outages_df.withColumns(
        {
            "at": add_seconds("last_loaded_at", FRESHNESS_WARNING_SECONDS),
            "change": F.lit(0),
        }
    )
    # Backlog deltas have a null last_loaded_at, so they sort before a warning at the same time.
    timeline_df = materialize(
        warnings_df.unionByName(deltas_df, allowMissingColumns=True)
    )
    ordering = Ordering(_GROUP, ("at", "last_loaded_at"))
    counts_df = with_running_aggregate(
        timeline_df, ordering, "backlog_count", F.col("change"), F.sum
    )
    return counts_df.where(F.col("last_loaded_at").isNotNull())
