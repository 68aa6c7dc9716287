"""Window functions for partitions too large for a single task.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and a single ``machine_id`` can
account for a third of a table. These operators split each key's sequence into consecutive slices,
apply the window within each slice, and use only one or two rows per slice to propagate results
across boundaries. The results match a plain window regardless of where the boundaries fall.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimewatch.functions.times import MICROS_PER_SECOND, add_seconds, period_number
from rimewatch.operators.slicing import (
    INNER_SLICE,
    IS_FIRST,
    IS_LAST,
    SLICE,
    Ordering,
    assign_slices,
    cumulative_frame,
    with_inner_slice,
)


def with_running_aggregate(
    df: DataFrame,
    ordering: Ordering,
    output_col: str,
    value: Column,
    agg_func: Callable[[str], Column],
    total_name: str | None = None,
) -> DataFrame:
    """Add the cumulative ``F.sum``, ``F.min`` or ``F.max`` of a value within each key.

    If ``total_name`` is set, also add the aggregate over all rows of the key. Each slice gets a
    leading seed row that holds the aggregates across slices.
    """
    sliced_df = assign_slices(df.withColumn(output_col, value), ordering)
    key_window = Window.partitionBy(*ordering.keys)
    preceding_window = key_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_exprs = {output_col: agg_func(output_col).over(preceding_window)}
    if total_name:
        agg_exprs[total_name] = agg_func(output_col).over(key_window)
    seed_df = (
        sliced_df.groupBy(*ordering.keys, SLICE)
        .agg(agg_func(output_col).alias(output_col))
        .withColumns({**agg_exprs, "_is_row": F.lit(False)})
    )
    running_window = cumulative_frame(
        Window.partitionBy(*ordering.keys, SLICE).orderBy(
            "_is_row", *ordering.sort_columns()
        )
    )
    return (
        sliced_df.withColumn("_is_row", F.lit(True))
        .unionByName(seed_df, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in agg_exprs})
        .where("_is_row")
        .drop("_is_row", SLICE)
    )


def with_row_number(df: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Add a consecutive 64-bit row number, starting at 1 for each key."""
    return with_running_aggregate(
        df, ordering, output_col, F.lit(1).cast("long"), F.sum
    )


def with_lag(
    df: DataFrame, ordering: Ordering, output_col: str, value: Column
) -> DataFrame:
    """Add the previous row's value, or null for the first row of each key."""
    slice_window = ordering.inside_slice()
    lagged_df = assign_slices(df, ordering).withColumns(
        {
            output_col: F.lag(value).over(slice_window),
            IS_FIRST: F.lag(SLICE).over(slice_window).isNull(),
            IS_LAST: F.lead(SLICE).over(slice_window).isNull(),
        }
    )
    boundary_lag = F.when(F.col(IS_FIRST), F.lag(value).over(ordering.across_slices()))
    return (
        with_inner_slice(lagged_df)
        .withColumn(output_col, F.coalesce(output_col, boundary_lag))
        .drop(SLICE, IS_FIRST, IS_LAST, INNER_SLICE)
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_seconds: Mapping[str, int],
) -> DataFrame:
    """Add a rolling sum for each named window, over the rows less than that many seconds back.

    Rows are bucketed into periods of twelve times the longest window, and rows near the end of a
    bucket are replicated into the next. Intended for series with one row per timestamp, such as
    scraped metrics.
    """
    max_seconds = max(window_seconds.values())
    row_bucket = period_number(time_col, 12 * max_seconds)
    last_bucket = period_number(add_seconds(time_col, max_seconds), 12 * max_seconds)
    bucket_window = Window.partitionBy(*keys, SLICE).orderBy("_micros")
    sums = {
        name: F.sum(value_col).over(
            bucket_window.rangeBetween(1 - seconds * MICROS_PER_SECOND, 0)
        )
        for name, seconds in window_seconds.items()
    }
    return (
        df.withColumn(SLICE, F.explode(F.sequence(row_bucket, last_bucket)))
        .withColumn("_micros", F.unix_micros(time_col))
        .withColumns(sums)
        .where(F.col(SLICE) == row_bucket)
        .drop(SLICE, "_micros")
    )
