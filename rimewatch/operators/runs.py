"""Detect runs of consecutive flagged rows ("gaps and islands") in sequences of any length.

The full input is shuffled once, by key and slice. After that only flagged rows and each slice's
first and last row remain, and only those boundary rows propagate run state across slices.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rimewatch.functions.times import MICROS_PER_SECOND, micros_between
from rimewatch.operators.slicing import (
    IS_FIRST,
    IS_LAST,
    SLICE,
    Ordering,
    assign_slices,
    cumulative_frame,
    with_inner_slice,
)

RUN_COLUMNS = (
    "previous_time",
    "next_time",
    "starts_run",
    "run_number",
    "run_started_at",
)

_FLAGGED = "_flagged"


def flagged_runs(
    df: DataFrame, ordering: Ordering, flag: Column, max_gap_seconds: int | None = None
) -> DataFrame:
    """Return the flagged rows of time-ordered sequences, assigned to runs of consecutive rows.

    A run ends at an unflagged row or a gap longer than ``max_gap_seconds``. Adds
    ``previous_time`` and ``next_time`` (from adjacent rows, flagged or not), ``starts_run``,
    ``run_number`` (from 1 in each sequence) and ``run_started_at``.
    """
    # Only the position of unflagged rows matters, so null their payload to reduce shuffle size.
    payload_cols = [
        name for name in df.columns if name not in (*ordering.keys, *ordering.by)
    ]
    pruned_df = df.withColumn(_FLAGGED, F.coalesce(flag, F.lit(False))).withColumns(
        {name: F.when(F.col(_FLAGGED), F.col(name)) for name in payload_cols}
    )
    slice_runs_df = _count_runs_within_slices(
        assign_slices(pruned_df, ordering), ordering, max_gap_seconds
    )
    merged_df = _merge_slice_boundaries(
        with_inner_slice(slice_runs_df), ordering, max_gap_seconds
    )
    return _propagate_run_state(merged_df, ordering).select(*df.columns, *RUN_COLUMNS)


def next_time_after_run() -> Column:
    """Aggregate ``flagged_runs`` rows to the timestamp of the row after the run; null if none."""
    return F.when(F.count("next_time") == F.count("*"), F.max("next_time"))


def _count_runs_within_slices(
    sliced_df: DataFrame, ordering: Ordering, max_gap: int | None
) -> DataFrame:
    """Count runs that start after each slice's first row, which depends on the previous slice."""
    time_col = ordering.by[0]
    slice_window = ordering.inside_slice()
    previous_time = F.lag(time_col).over(slice_window)
    neighbour_exprs = {
        "previous_time": previous_time,
        "next_time": F.lead(time_col).over(slice_window),
        "starts_run": previous_time.isNotNull()
        & _starts_run(time_col, slice_window, max_gap),
    }
    run_state_exprs = {
        IS_FIRST: F.col("previous_time").isNull(),
        IS_LAST: F.col("next_time").isNull(),
        "run_number": F.count(_time_if_run_start(time_col)).over(
            cumulative_frame(slice_window)
        ),
        "run_started_at": F.max(_time_if_run_start(time_col)).over(
            cumulative_frame(slice_window)
        ),
    }
    is_needed = F.col(_FLAGGED) | F.col(IS_FIRST) | F.col(IS_LAST)
    return (
        sliced_df.withColumns(neighbour_exprs)
        .withColumns(run_state_exprs)
        .where(is_needed)
    )


def _merge_slice_boundaries(
    slice_runs_df: DataFrame, ordering: Ordering, max_gap: int | None
) -> DataFrame:
    """Use boundary rows to compute the cumulative run state at each slice's first row."""
    time_col = ordering.by[0]
    boundary_window = ordering.across_slices()
    is_first = F.col(IS_FIRST)
    is_last = F.col(IS_LAST)
    starts_run = F.col("starts_run")
    neighbour_exprs = {
        "previous_time": F.coalesce(
            "previous_time", F.lag(time_col).over(boundary_window)
        ),
        "next_time": F.coalesce("next_time", F.lead(time_col).over(boundary_window)),
        "starts_run": F.when(
            is_first, _starts_run(time_col, boundary_window, max_gap)
        ).otherwise(starts_run),
        "_leads_runs": is_first
        & ~is_last
        & (F.lead("run_number").over(boundary_window) > 0),
    }
    slice_run_count = F.when(is_last, F.col("run_number")).otherwise(0)
    new_run_count = (is_first & starts_run).cast("long") + slice_run_count
    latest_start = F.coalesce(_time_if_run_start(time_col), "run_started_at")
    run_state_exprs = {
        "_runs_before": F.sum(new_run_count).over(cumulative_frame(boundary_window)),
        "_start_before": F.max(latest_start).over(cumulative_frame(boundary_window)),
    }
    is_needed = F.col(_FLAGGED) | F.col("_leads_runs")
    return (
        slice_runs_df.withColumns(neighbour_exprs)
        .withColumns(run_state_exprs)
        .where(is_needed)
    )


def _propagate_run_state(merged_df: DataFrame, ordering: Ordering) -> DataFrame:
    """Propagate the run offset and start time from each slice's first row to its flagged rows."""
    slice_window = cumulative_frame(
        Window.partitionBy(*ordering.keys, SLICE).orderBy(F.desc(IS_FIRST))
    )
    run_state_exprs = {
        "run_number": F.col("run_number") + F.first("_runs_before").over(slice_window),
        "run_started_at": F.coalesce(
            "run_started_at", F.first("_start_before").over(slice_window)
        ),
    }
    return merged_df.withColumns(run_state_exprs).where(_FLAGGED)


def _starts_run(time_col: str, window: WindowSpec, max_gap: int | None) -> Column:
    continues_run = F.lag(_FLAGGED, default=False).over(window)
    if max_gap is not None:
        continues_run &= (
            micros_between(F.lag(time_col).over(window), time_col)
            <= max_gap * MICROS_PER_SECOND
        )
    return F.col(_FLAGGED) & ~continues_run


def _time_if_run_start(time_col: str) -> Column:
    return F.when(F.col("starts_run"), F.col(time_col))
