"""Merge time intervals with a sweep line that counts the open intervals at each endpoint."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.operators.ordered import with_lag, with_running_aggregate
from rimewatch.operators.slicing import Ordering


def union_boundaries(
    intervals_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the timestamps (``at``) where each key's merged intervals start (``opens``) or end.

    Overlapping or adjacent intervals are merged, so opening and closing boundaries alternate.
    """
    endpoints = F.array(
        F.struct(F.col(start_col).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(end_col).alias("at"), F.lit(-1).alias("change")),
    )
    deltas_df = (
        intervals_df.select(*keys, F.inline(endpoints))
        .groupBy(*keys, "at")
        .agg(F.sum("change").alias("change"))
    )
    counts_df = with_running_aggregate(
        deltas_df, Ordering(keys, ("at",)), "open_count", F.col("change"), F.sum
    )
    covered_after = F.col("open_count") > 0
    covered_before = F.col("open_count") > F.col("change")
    return counts_df.where(covered_before != covered_after).select(
        *keys, "at", covered_after.alias("opens")
    )


def covered_intervals_and_gaps(
    intervals_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return each key's merged intervals and gaps as ``since``, ``until`` and ``is_covered``."""
    boundaries_df = union_boundaries(intervals_df, keys, start_col, end_col)
    return (
        with_lag(boundaries_df, Ordering(keys, ("at",)), "since", F.col("at"))
        .where(F.col("since").isNotNull())
        .select(
            *keys,
            "since",
            F.col("at").alias("until"),
            (~F.col("opens")).alias("is_covered")
        )
    )
