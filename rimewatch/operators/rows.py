"""Helpers for row selection, repartitioning and small constant DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimewatch.session import estimate_input_bytes

# Spark's minimum file split is 4 MiB, but parsing just 128 KiB of compressed messages already
# outweighs the task startup overhead.
_MIN_FILE_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10
_SMALL_WRITE_BYTES = 16 * 2**20
MAX_LISTED_PARTITIONS = 1_000


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so a hot key stays cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelise expensive work; large inputs are already split."""
    size_bytes = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 2 * (size_bytes // _MIN_FILE_SPLIT_BYTES + 1)
        else df
    )


def repartition_for_write(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Repartition by the output partition columns to reduce the number of files written.

    Rebalancing also splits skewed partitions across tasks. It is skipped for small inputs, which
    it would coalesce into a single task that writes every partition sequentially.
    """
    if estimate_input_bytes(df) > _SMALL_WRITE_BYTES:
        return df.hint("rebalance", *partition_columns)
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_columns
    )


def build_partition_filter(
    df: DataFrame, column: str, limit: int | None = MAX_LISTED_PARTITIONS
) -> Column:
    """Build a filter on the partition values in ``df``; always true with more than ``limit``."""
    # Collect as strings, since a faulty clock can produce dates outside Python's supported range.
    distinct_df = df.select(F.col(column).cast("string")).distinct()
    partitions = distinct_df.collect() if limit is None else distinct_df.take(limit + 1)
    if limit is not None and len(partitions) > limit:
        return F.lit(True)
    data_type = df.schema[column].dataType
    predicate = F.col(column).isin(
        [F.lit(value).cast(data_type) for (value,) in partitions]
    )
    return predicate | F.col(column).isNull() if (None,) in partitions else predicate


def with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add a column that is evaluated once; a plain column is re-evaluated by each filter on it."""
    return df.withColumn(output_col, F.explode_outer(F.array(value)))


def constant_rows(spark: SparkSession, *records: Mapping[str, object]) -> DataFrame:
    """Build a small DataFrame of literals or scalar subqueries in the JVM; ints become bigint."""

    def to_literal(value: object) -> Column:
        return F.lit(value).cast("long") if type(value) is int else F.lit(value)

    structs = [
        F.struct(*(to_literal(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def max_subquery(df: DataFrame, column: str) -> Column:
    """Return the maximum value of a column as a scalar subquery."""
    return df.agg(F.max(column)).scalar()
