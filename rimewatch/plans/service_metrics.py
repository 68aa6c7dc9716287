"""Throughput, latency, lag and health of the ingestion services, from their scraped metrics."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimewatch.functions.hashing import is_log_event_id, log_offset, log_partition
from rimewatch.functions.numbers import is_finite, parse_number
from rimewatch.functions.text import all_of
from rimewatch.functions.times import MICROS_PER_SECOND, period_number, utc_hour
from rimewatch.operators.asof import with_latest_observation
from rimewatch.operators.ordered import with_lag, with_trailing_sums
from rimewatch.operators.rows import max_subquery
from rimewatch.operators.slicing import Ordering
from rimewatch.session import materialize

SERIES = ("site_id", "job_name", "metric_name", "label_text")
JOBS = ("monitor", "bridge", "consumer")

# Metrics exposed by the services. Counters are listed in pipeline stage order.
FLOW_COUNTERS = {
    "received": "mqtt_messages_received_total",
    "rejected": "bridge_messages_rejected_total",
    "undelivered": "kafka_delivery_errors_total",
    "published": "kafka_messages_published_total",
    "consumed": "kafka_messages_consumed_total",
    "inserted": "rows_inserted_total",
    "duplicates": "duplicates_total",
    "dead_letters": "dlq_messages_total",
}
UP = "up"
CONSUMER_ERRORS = "consumer_errors_total"
CONSUMER_LAG = "kafka_consumer_lag"
LAST_EVENT = "last_event_timestamp_seconds"
PROCESSING_BUCKETS = "message_processing_seconds_bucket"

LAG_LIMIT = 100
STALE_SECONDS = 120
LATENCY_WINDOW_MINUTES = 5
LATENCY_PERCENTILE = 95

_LABEL_VALUE = r'(?:[^"\\]++|\\.)*+'


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a finite value. A stopped service produces null samples."""
    return samples.where(is_finite(F.col("sample_value")))


def is_metric(*names: str) -> Column:
    """Check whether a sample belongs to one of the given metrics."""
    return F.col("metric_name").isin(*names)


def label(name: str) -> Column:
    """Extract a label's value from ``label_text``, or null if the label is missing."""
    pattern = rf'^(?:[^=]*+="{_LABEL_VALUE}",)*?\s*{re.escape(name)}="({_LABEL_VALUE})"'
    return F.get(F.regexp_extract_all("label_text", F.lit(pattern), 1), 0)


def age_seconds(as_of: Column | str, unix_seconds: Column) -> Column:
    """Return the seconds elapsed from ``unix_seconds`` to ``as_of``, rounded to milliseconds."""
    micros = F.unix_micros(as_of) - F.round(unix_seconds * MICROS_PER_SECOND)
    return F.round(micros / MICROS_PER_SECOND, 3)


def counter_deltas(samples: DataFrame) -> DataFrame:
    """Deduplicate finite samples and compute ``step``, the delta from the series' previous sample.

    A decrease means the counter was reset to zero, so the delta is the sample's own value.
    """
    value = F.col("sample_value")
    previous = F.col("previous_value")
    deduped = (
        filter_finite_samples(samples)
        .select(*SERIES, "scraped_at", "sample_value")
        .distinct()
    )
    lagged = with_lag(
        deduped, Ordering(SERIES, ("scraped_at",)), "previous_value", value
    )
    delta = (
        F.when(previous.isNull(), 0.0)
        .when(value < previous, value)
        .otherwise(value - previous)
    )
    return lagged.select(*SERIES, "scraped_at", delta.alias("step"))


def final_counts(samples: DataFrame) -> DataFrame:
    """Return the latest value of each job's counters and histogram total (``+Inf`` bucket)."""
    is_count = F.col("metric_name").endswith("_total") | (label("le") == "+Inf")
    return (
        filter_finite_samples(samples)
        .where(is_count)
        .groupBy(*SERIES)
        .agg(F.max_by("sample_value", "scraped_at").cast("long").alias("final_value"))
    )


def counter_rates(samples: DataFrame) -> DataFrame:
    """Compute the trailing one-minute rate and five-minute increase at each counter sample.

    Each delta is attributed entirely to the sample that reports it, without extrapolation.
    """
    deltas = counter_deltas(samples.where(F.col("metric_name").endswith("_total")))
    window_seconds = {"increase_1m": 60, "increase_5m": 300}
    return with_trailing_sums(
        deltas, SERIES, "scraped_at", "step", window_seconds
    ).select(
        *SERIES,
        "scraped_at",
        (F.col("increase_1m") / 60).alias("rate_1m"),
        "increase_5m",
    )


def message_flow(samples: DataFrame) -> DataFrame:
    """Count each site's messages at every stage from receipt to insert and reconcile the totals."""
    deltas = counter_deltas(samples.where(is_metric(*FLOW_COUNTERS.values())))
    reporting_sites = filter_finite_samples(samples).select("site_id")
    totals = (
        F.sum(F.when(is_metric(metric), F.col("step")).otherwise(0.0)).alias(stage)
        for stage, metric in FLOW_COUNTERS.items()
    )
    consumed = F.col("consumed")
    return (
        deltas.unionByName(reporting_sites, allowMissingColumns=True)
        .groupBy("site_id")
        .agg(*totals)
        .withColumn("not_consumed", F.col("published") - consumed)
        .withColumn(
            "unaccounted",
            consumed - F.col("inserted") - F.col("duplicates") - F.col("dead_letters"),
        )
    )


def processing_latency(samples: DataFrame) -> DataFrame:
    """Estimate p95 processing latency per site over five-minute windows sliding every minute.

    The histogram only provides cumulative counts per upper bound, so the percentile is linearly
    interpolated within the first bucket that reaches the target rank.
    """
    infinity = float("inf")
    bound = F.col("bound")
    count = F.col("count")
    total = F.col("message_count")
    minute = period_number("scraped_at", 60)
    histograms = (
        counter_deltas(samples.where(is_metric(PROCESSING_BUCKETS)))
        .withColumn("le", label("le"))
        .withColumn(
            "bound",
            F.when(F.col("le") == "+Inf", infinity).otherwise(
                parse_number(F.col("le"), "double")
            ),
        )
        .where(bound.isNotNull())
        .withColumn(
            "end", F.explode(F.sequence(minute + 1, minute + LATENCY_WINDOW_MINUTES))
        )
        .groupBy(
            "site_id",
            F.timestamp_seconds(F.col("end") * 60).alias("window_end"),
            "bound",
        )
        .agg(F.sum("step").alias("count"))
    )
    bucket_window = Window.partitionBy("site_id", "window_end").orderBy("bound")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = histograms.withColumns(
        {
            "lower_bound": F.lag(bound).over(bucket_window),
            "lower_count": F.lag(count, default=0.0).over(bucket_window),
            "message_count": F.max(F.when(bound == infinity, count)).over(full_window),
        }
    )
    lower_bound = F.coalesce("lower_bound", F.lit(0.0))
    lower_count = F.col("lower_count")
    bucket_fraction = F.try_divide(
        total * LATENCY_PERCENTILE - lower_count * 100, (count - lower_count) * 100
    )
    estimate = F.when(bound == infinity, F.col("lower_bound")).otherwise(
        lower_bound + (bound - lower_bound) * bucket_fraction
    )
    return (
        buckets.where((total > 0) & (count * 100 >= total * LATENCY_PERCENTILE))
        .groupBy("site_id", "window_end", "message_count")
        .agg(F.min_by(estimate, bound).alias("p95_seconds"))
    )


def last_event_ages(samples: DataFrame, now: Column | None = None) -> DataFrame:
    """Return each component's last event age. ``now`` defaults to the latest scrape of any site."""
    now = max_subquery(samples, "scraped_at") if now is None else now
    return (
        filter_finite_samples(samples)
        .where(is_metric(LAST_EVENT))
        .groupBy("site_id", label("component").alias("component"))
        .agg(
            F.max("sample_value").alias("last_event"),
            F.max(age_seconds("scraped_at", F.col("sample_value"))).alias(
                "worst_age_seconds"
            ),
        )
        .select(
            "site_id",
            "component",
            age_seconds(now, F.col("last_event")).alias("age_seconds"),
            "worst_age_seconds",
        )
        .withColumn("is_stale", F.col("age_seconds") > STALE_SECONDS)
    )


def platform_health_checks(samples: DataFrame, raw: DataFrame) -> DataFrame:
    """Mark a site PASSED if its latest samples show all jobs up and lag below ``LAG_LIMIT``."""

    def metric_value(metric: str) -> Column:
        return F.when(is_metric(metric), F.col("value"))

    def is_up(job: str) -> Column:
        up_flag = F.when(F.col("job_name") == job, metric_value(UP) == 1)
        return F.coalesce(F.bool_and(up_flag), F.lit(False))

    stages = {
        stage: FLOW_COUNTERS[stage] for stage in ("received", "published", "inserted")
    }
    max_lag = F.max(metric_value(CONSUMER_LAG))
    raw_counts = raw.groupBy("site_id").agg(F.count("*").alias("raw_event_count"))
    return (
        filter_finite_samples(samples)
        .groupBy(*SERIES)
        .agg(F.max_by("sample_value", "scraped_at").alias("value"))
        .groupBy("site_id")
        .agg(
            all_of(map(is_up, JOBS)).alias("all_targets_up"),
            max_lag.alias("consumer_lag_max"),
            F.coalesce(max_lag < LAG_LIMIT, F.lit(False)).alias("lag_under_100"),
            *(
                F.sum(metric_value(metric)).alias(f"{stage}_total")
                for stage, metric in stages.items()
            ),
        )
        .join(raw_counts, "site_id", "left")
        .fillna(0, ["raw_event_count"])
        .withColumn(
            "status",
            F.when(
                F.col("all_targets_up") & F.col("lag_under_100"), "PASSED"
            ).otherwise("FAILED"),
        )
    )


def lag_history(raw: DataFrame) -> DataFrame:
    """Reconstruct consumer lag per Kafka partition and hour using only the stored offsets.

    The partition head is the most recently received record as of a reading's load time. It may not
    have the highest offset, because offsets reset when a topic is recreated.
    """
    event_id = F.col("source_event_id")
    offsets = materialize(
        raw.where(is_log_event_id(event_id)).select(
            log_partition(event_id).alias("kafka_partition"),
            log_offset(event_id).alias("offset"),
            "received_at",
            "loaded_at",
        )
    )
    loads = offsets.select("kafka_partition", "loaded_at", "offset")
    with_head = with_latest_observation(
        loads,
        offsets,
        ["kafka_partition"],
        "loaded_at",
        ("received_at", "offset"),
        "head",
    )
    lag = F.greatest(F.col("head.offset") - F.col("offset"), F.lit(0))
    return with_head.groupBy(
        "kafka_partition", utc_hour("loaded_at").alias("hour_start")
    ).agg(
        F.count("*").alias("loaded_count"),
        F.max(lag).alias("max_lag"),
        F.count_if(lag > LAG_LIMIT).alias("over_limit_count"),
    )
