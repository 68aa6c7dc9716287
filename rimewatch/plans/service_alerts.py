"""Evaluate alert rules on the ingestion services to find when they fired and resolved."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.times import seconds_between
from rimewatch.operators.runs import flagged_runs, next_time_after_run
from rimewatch.operators.slicing import Ordering
from rimewatch.plans.service_metrics import (
    CONSUMER_LAG,
    FLOW_COUNTERS,
    LAG_LIMIT,
    LAST_EVENT,
    SERIES,
    STALE_SECONDS,
    UP,
    age_seconds,
    counter_rates,
    is_metric,
    filter_finite_samples,
)


@dataclass(frozen=True)
class SustainedAlert:
    """Fires once a metric condition holds for ``hold_seconds``. Empty ``jobs`` matches all jobs."""

    name: str
    severity: str
    metric: str
    condition: Callable[[Column], Column]
    hold_seconds: int
    jobs: Sequence[str] = ()


@dataclass(frozen=True)
class ErrorAlert:
    """Fires while an error counter has increased within the last five minutes."""

    name: str
    severity: str
    metric: str


SUSTAINED_ALERTS = (
    SustainedAlert(
        "component_down", "critical", UP, lambda up: up == 0, 60, ("bridge", "consumer")
    ),
    SustainedAlert(
        "no_recent_event",
        "warning",
        LAST_EVENT,
        lambda last_event: age_seconds("scraped_at", last_event) > STALE_SECONDS,
        60,
        ("bridge",),
    ),
    SustainedAlert(
        "consumer_lag_high", "warning", CONSUMER_LAG, lambda lag: lag > LAG_LIMIT, 120
    ),
)
ERROR_ALERTS = (
    ErrorAlert("delivery_error", "critical", FLOW_COUNTERS["undelivered"]),
    ErrorAlert("dead_letter_activity", "warning", FLOW_COUNTERS["dead_letters"]),
)


def sustained_firings(
    samples_df: DataFrame, alerts: Sequence[SustainedAlert] = SUSTAINED_ALERTS
) -> DataFrame:
    """Return one row per sustained alert, site, job and firing interval.

    Missed scrapes are not evaluated, so they neither reset a pending alert nor resolve a firing one.
    """

    def evaluate_alert(alert: SustainedAlert) -> Column:
        in_scope = F.col("job_name").isin(*alert.jobs) if alert.jobs else F.lit(True)
        evaluation = F.struct(
            F.lit(alert.name).alias("alert_name"),
            F.lit(alert.severity).alias("severity"),
            F.lit(alert.hold_seconds).alias("hold_seconds"),
            alert.condition(F.col("sample_value")).alias("holds"),
        )
        return F.when(is_metric(alert.metric) & in_scope, evaluation)

    keys = ("alert_name", "site_id", "job_name")
    evaluations_df = (
        filter_finite_samples(samples_df)
        .where(is_metric(*(alert.metric for alert in alerts)))
        .select(
            "site_id",
            "job_name",
            "scraped_at",
            F.inline(F.array(*map(evaluate_alert, alerts))),
        )
        .where(F.col("alert_name").isNotNull())
        .groupBy(*keys, "severity", "hold_seconds", "scraped_at")
        .agg(F.bool_or("holds").alias("holds"))
    )
    is_firing = seconds_between("run_started_at", "scraped_at") >= F.col("hold_seconds")
    return (
        flagged_runs(evaluations_df, Ordering(keys, ("scraped_at",)), F.col("holds"))
        .groupBy(*keys, F.col("run_started_at").alias("pending_since"), "severity")
        .agg(
            F.min(F.when(is_firing, F.col("scraped_at"))).alias("fired_at"),
            next_time_after_run().alias("resolved_at"),
        )
        .where(F.col("fired_at").isNotNull())
        .select(*keys, "pending_since", "fired_at", "resolved_at", "severity")
    )


def error_firings(
    samples_df: DataFrame, alerts: Sequence[ErrorAlert] = ERROR_ALERTS
) -> DataFrame:
    """Return one row per error alert, time series and firing interval."""

    def match_alert(alert: ErrorAlert) -> Column:
        labels = F.struct(
            F.lit(alert.name).alias("name"), F.lit(alert.severity).alias("severity")
        )
        return F.when(is_metric(alert.metric), labels)

    increases_df = counter_rates(
        samples_df.where(is_metric(*(alert.metric for alert in alerts)))
    )
    return (
        flagged_runs(
            increases_df, Ordering(SERIES, ("scraped_at",)), F.col("increase_5m") > 0
        )
        .groupBy(*SERIES, F.col("run_started_at").alias("fired_at"))
        .agg(
            next_time_after_run().alias("resolved_at"),
            F.max("increase_5m").alias("peak_increase"),
        )
        .withColumn(
            "alert", F.explode(F.array_compact(F.array(*map(match_alert, alerts))))
        )
        .select(
            F.col("alert.name").alias("alert_name"),
            "site_id",
            "job_name",
            "label_text",
            "fired_at",
            "resolved_at",
            "peak_increase",
            "alert.severity",
        )
    )
