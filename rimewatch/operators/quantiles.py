"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. Here they
stay distributed across the cluster and are ranked by a sliced running count.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.numbers import interpolate
from rimewatch.operators.ordered import with_running_aggregate
from rimewatch.operators.slicing import Ordering, magnitude_band


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per key with a column for each named quantile of the non-null values.

    ``histogram_df`` has one row per key and value, with its frequency in ``count_col``. The
    quantile q is interpolated linearly at position ``(n - 1) * q`` of the n sorted values.
    """
    non_null_df = histogram_df.where(F.col(value_col).isNotNull()).select(
        *keys, value_col, count_col
    )
    by_value = Ordering(keys, (value_col,), band=magnitude_band)
    ranked_df = with_running_aggregate(
        non_null_df, by_value, "_up_to", F.col(count_col), F.sum, total_name="_size"
    )

    def compute_quantile(q: float) -> Column:
        position = (F.col("_size") - 1) * F.lit(Decimal(str(q)))
        lower_value = F.min(
            F.when(F.col("_up_to") > F.floor(position), F.col(value_col))
        )
        upper_value = F.min(
            F.when(F.col("_up_to") > F.ceil(position), F.col(value_col))
        )
        return interpolate(lower_value, upper_value, position % 1)

    return (
        ranked_df.groupBy(*keys, "_size")
        .agg(*(compute_quantile(q).alias(name) for name, q in quantiles.items()))
        .drop("_size")
    )
