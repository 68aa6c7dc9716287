"""Mergeable sketches for datasets too large for exact quantiles or distinct counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.times import week_start, seconds_between, utc_date, utc_week
from rimewatch.plans.readings import filter_eligible

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2^15 HyperLogLog registers give distinct counts with a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def ingestion_delay_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 ingestion delay per site and across all sites."""
    delays = raw.select(
        "site_id", seconds_between("event_time", "received_at").alias("delay")
    )
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return (
        delays.rollup("site_id")
        .agg(
            F.when(F.grouping("site_id") == 1, "all").otherwise("site").alias("scope"),
            F.count("*").alias("reading_count"),
            *_approx_quantile_columns("delay", quantiles),
        )
        .select("scope", "site_id", "reading_count", *quantiles)
    )


def weekly_temperature_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate temperature quantiles per machine and week. Count, min and max are exact."""
    return (
        raw.where(F.col("temperature_c").isNotNull())
        .groupBy("machine_id", utc_week("event_time").alias("week_start"))
        .agg(
            F.count("*").alias("reading_count"),
            F.min("temperature_c").alias("minimum_c"),
            *_approx_quantile_columns(
                "temperature_c", {"p05_c": 0.05, "median_c": 0.5, "p95_c": 0.95}
            ),
            F.max("temperature_c").alias("maximum_c"),
        )
    )


def monitored_counts(qualified: DataFrame) -> DataFrame:
    """Estimate distinct counts of monitored machines and batches per day, per week and overall.

    HyperLogLog sketches are built per day, then merged for the weekly and overall counts.
    """

    def build_sketch(column: str) -> Column:
        # Add a prefix because hll_sketch_agg skips empty strings, and an empty ID must be counted.
        return F.hll_sketch_agg(
            F.concat(F.lit("#"), column), DISTINCT_SKETCH_BITS
        ).alias(column)

    def period(kind: str, start: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("period_kind"), start.cast("date").alias("period_start")
        )

    periods = F.array(
        period("day", F.col("day")),
        period("week", week_start("day")),
        period("all", F.lit(None)),
    )
    return (
        filter_eligible(qualified)
        .groupBy(utc_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("reading_count"),
            build_sketch("machine_id"),
            build_sketch("batch_id"),
        )
        .select(F.inline(periods), "reading_count", "machine_id", "batch_id")
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("machine_id")).alias(
                "machine_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("batch_id")).alias("batch_estimate"),
        )
    )


def _approx_quantile_columns(
    column: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Build aggregate expressions for the named quantiles, all sharing a single sketch."""
    percentiles = F.percentile_approx(
        column, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]
