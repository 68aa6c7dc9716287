"""Split large ordered partitions into consecutive slices that each fit in one task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rimewatch.functions.times import period_number
from rimewatch.session import estimate_input_bytes, materialize

# Helper columns: slice ID, first/last row flags, and a slice ID that is null for boundary rows.
SLICE = "_slice"
IS_FIRST = "_is_first"
IS_LAST = "_is_last"
INNER_SLICE = "_inner_slice"

SLICE_SECONDS = 3_600

# Maximum number of rows that a single task should sort per key.
MAX_ROWS_SETTING = "spark.rimewatch.slices.maxRows"
DEFAULT_MAX_ROWS = 4_000_000
# Inputs up to this size are too small to cause serious skew, so sampling is skipped.
UNCHECKED_BYTES_SETTING = "spark.rimewatch.slices.uncheckedBytes"
DEFAULT_UNCHECKED_BYTES = 2**30

_SAMPLED_ROWS_PER_FULL_SLICE = 128
_MAX_CUTS = 100_000
_THINNING_SEED = 2**31
_BANDS_PER_LOG_UNIT = 256
_LOG_OF_LARGEST_DOUBLE = 710.0


def time_band(instant: Column) -> Column:
    """Return the hourly bucket number of a timestamp."""
    return period_number(instant, SLICE_SECONDS)


def magnitude_band(value: Column) -> Column:
    """Return a log-scale bucket number, with buckets about 0.4% wide.

    The scale suits both temperatures and time gaps ranging from milliseconds to days.
    """
    magnitude = F.least(F.log1p(F.abs(value)), F.lit(_LOG_OF_LARGEST_DOUBLE))
    return F.floor(F.signum(value) * magnitude * _BANDS_PER_LOG_UNIT)


@dataclass(frozen=True)
class Ordering:
    """A row ordering, partitioned by ``keys`` and sorted by the ``by`` columns.

    The first ``by`` column must be non-null, and ``band`` must map it to integer buckets while
    preserving order. Null keys also form partitions; with no keys, the table is a single partition.
    """

    keys: Sequence[str]
    by: Sequence[str]
    descending: bool = False
    band: Callable[[Column], Column] = time_band

    def sort_columns(self) -> list[Column]:
        """Return the sort expressions used within a partition."""
        return [F.desc(name) if self.descending else F.asc(name) for name in self.by]

    def inside_slice(self) -> WindowSpec:
        """Return an ordered window over the rows of a single slice."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.sort_columns())

    def across_slices(self) -> WindowSpec:
        """Return a window over each key's slice boundary rows; other rows partition by slice."""
        return Window.partitionBy(*self.keys, INNER_SLICE).orderBy(SLICE, IS_LAST)


def with_inner_slice(df: DataFrame) -> DataFrame:
    """Add the ``across_slices`` partition key as a column so that windows can share a shuffle."""
    return df.withColumn(
        INNER_SLICE, F.when(~F.col(IS_FIRST) & ~F.col(IS_LAST), F.col(SLICE))
    )


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to span from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def assign_slices(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add a ``SLICE`` ID that is non-decreasing in sort order, without shuffling the input.

    Fixed buckets are cheap to compute and are used wherever they are balanced enough. Bursts and
    stuck or erratic clocks cause skew, so large inputs are sampled and skewed keys are split at
    sampled range boundaries instead.
    """
    conf = df.sparkSession.conf
    sampling_threshold = int(
        conf.get(UNCHECKED_BYTES_SETTING, str(DEFAULT_UNCHECKED_BYTES))
    )
    max_rows = int(conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    slices = df.withColumn(SLICE, ordering.band(F.col(ordering.by[0])))
    if estimate_input_bytes(df) > sampling_threshold:
        slices = _rebalance_slices(slices, ordering, max_rows)
    return slices.withColumn(SLICE, -F.col(SLICE)) if ordering.descending else slices


def _rebalance_slices(
    bucketed: DataFrame, ordering: Ordering, max_rows: int
) -> DataFrame:
    """Split skewed keys into slices of about ``max_rows / 2`` rows."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_FULL_SLICE / max_rows)
    key = F.struct(F.lit(0), *ordering.keys).alias("key")
    sort_key = F.struct(key, F.struct(*ordering.by)).alias("place")
    sample = bucketed.sample(fraction, seed=0).select(key, sort_key, SLICE)

    skewed_keys = materialize(_find_skewed_keys(sample, fraction, max_rows))
    sampled_rows = skewed_keys.agg(F.sum("sampled_rows")).first()[0]
    if not sampled_rows:
        return bucketed

    # Downsample to limit the number of range boundaries. This also caps the rows sorted per task.
    step = math.ceil(fraction * max_rows / 2)
    bounds_df = materialize(
        sample.sample(min(1.0, step * _MAX_CUTS / sampled_rows), seed=_THINNING_SEED)
        .join(skewed_keys, "key", "left_semi")
        .withColumn(
            "number", F.row_number().over(Window.partitionBy("key").orderBy("place"))
        )
        .where(F.col("number") % step == 0)
        .agg(F.sort_array(F.collect_list("place")).alias("cuts"))
    )
    num_bounds = bounds_df.select(F.size("cuts")).first()[0]
    bounds = bounds_df.scalar()
    bucket = F.col("_passed")
    has_bounds = (F.get(bounds, bucket - 1)["key"] == key) | (
        F.get(bounds, bucket)["key"] == key
    )
    return (
        _with_range_bucket(bucketed, sort_key, bounds, num_bounds)
        .withColumn(SLICE, F.when(has_bounds, bucket).otherwise(F.col(SLICE)))
        .drop("_passed")
    )


def _find_skewed_keys(sample: DataFrame, fraction: float, max_rows: int) -> DataFrame:
    """Return keys with an oversized bucket, or with too many buckets for one task to sort."""
    row_count = F.col("count")
    # Scale up the buckets sampled exactly once to account for those that the sample missed.
    bucket_count = F.count_if(row_count > 1) + F.count_if(row_count == 1) / fraction
    is_skewed = F.greatest(F.max(row_count) / fraction, bucket_count) > max_rows
    return (
        sample.groupBy("key", SLICE)
        .count()
        .groupBy("key")
        .agg(F.sum(row_count).alias("sampled_rows"), is_skewed.alias("is_uneven"))
        .where("is_uneven")
    )


def _with_range_bucket(
    df: DataFrame, key: Column, bounds: Column, num_bounds: int
) -> DataFrame:
    """Count the sorted ``bounds`` <= each row's ``key``, with one projection per bisection step."""
    bucket = F.col("_passed")
    result = df.withColumns({"_place": key, "_passed": F.lit(0)})
    for bit in reversed(range(num_bounds.bit_length())):
        candidate = bucket + 2**bit
        can_advance = F.get(bounds, candidate - 1) <= F.col("_place")
        result = result.withColumn(
            "_passed", F.when(can_advance, candidate).otherwise(bucket)
        )
    return result.drop("_place")
