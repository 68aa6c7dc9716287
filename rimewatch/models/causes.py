"""Attribute a likely cause to each episode from its temperature profile, telemetry and weather.

There are no ground-truth labels, so attribution uses explicit rules ordered from strongest to
weakest evidence. Each episode gets the cause and evidence of the first matching rule. The result
is a starting point for investigation, not proof of the root cause.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.thermal import HIGH_VIBRATION_MM_S, TOO_COLD
from rimewatch.functions.times import SECONDS_PER_HOUR, seconds_between
from rimewatch.operators.joins import join_groups
from rimewatch.plans.excursions import (
    CONFIRMING_ALARM,
    EPISODE_SPLIT,
    run_end_reason,
    episodes,
)
from rimewatch.plans.readings import measured_in_range, flag_implausible_readings
from rimewatch.plans.weather import with_outside_temperature
from rimewatch.session import materialize

DOOR_ALARM = "DOOR_AJAR"
# Z-score threshold at which machine load or site weather is considered anomalous.
ANOMALY_Z_SCORE = 1.0
MAX_WEATHER_AGE_SECONDS = 6 * SECONDS_PER_HOUR

_LOAD_SIGNALS = ("vibration_mm_s", "motor_current_a")


def attribute_causes(readings_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return one row per episode with its ``likely_cause``, ``evidence`` and exposure."""
    weather_df = materialize(snapshots_df)
    load_baseline_df = (
        measured_in_range(readings_df)
        .where(~F.col("state").eqNullSafe("IDLE"))
        .groupBy("machine_id")
        .agg(*(_baseline_stats(name) for name in _LOAD_SIGNALS))
    )
    weather_baseline_df = weather_df.groupBy("site_id").agg(
        _baseline_stats("temperature_c")
    )
    episodes_df = materialize(
        episodes(
            flag_implausible_readings(readings_df), extra_measures=_symptom_aggregates()
        )
    )
    with_weather_df = with_outside_temperature(
        episodes_df, weather_df, "excursion_started_at"
    )
    weather_age = seconds_between("outside_observed_at", "excursion_started_at")
    with_load_df = join_groups(
        with_weather_df, load_baseline_df, ["machine_id"], "left"
    )
    scored_df = join_groups(
        with_load_df, weather_baseline_df, ["site_id"], "left"
    ).withColumns(
        {
            "load_score": F.greatest(
                *(_z_score(name, f"normal_{name}") for name in _LOAD_SIGNALS)
            ),
            "weather_score": F.when(
                weather_age <= MAX_WEATHER_AGE_SECONDS,
                _z_score("outside_c", "normal_temperature_c"),
            ),
        }
    )
    rule_results = (
        F.when(
            matches,
            F.struct(
                F.lit(cause).alias("likely_cause"), F.lit(evidence).alias("evidence")
            ),
        )
        for cause, evidence, matches in _cause_rules()
    )
    return scored_df.withColumn("verdict", F.coalesce(*rule_results)).select(
        "first_raw_hash",
        "machine_id",
        *EPISODE_SPLIT,
        "excursion_number",
        "excursion_started_at",
        "reading_count",
        "excursion_degree_minutes",
        "verdict.*",
        "load_score",
        "outside_c",
        "weather_score",
    )


def _cause_rules() -> list[tuple[str, str, Column]]:
    is_cold = F.col("is_too_cold")
    is_hot = ~F.col("is_too_cold")
    weather_z = F.col("weather_score")
    outside_c = F.col("outside_c")
    is_isolated_spike = (
        F.col("is_confirmed").isNull()
        & F.col("opens_run")
        & (run_end_reason() == "in_range")
    )
    spikes_then_recovers = (
        F.col("opens_run") & F.col("peaks_at_start") & (F.col("reading_count") > 1)
    )
    is_hot_outside = (weather_z >= ANOMALY_Z_SCORE) & (
        outside_c > F.col("maximum_temperature_c")
    )
    is_cold_outside = (weather_z <= -ANOMALY_Z_SCORE) & (
        outside_c < F.col("minimum_temperature_c")
    )
    has_high_load = (F.col("load_score") >= ANOMALY_Z_SCORE) | (
        F.col("vibration_mm_s") >= HIGH_VIBRATION_MM_S
    )
    return [
        ("sensor_fault", "impossible temperature", F.col("is_implausible")),
        ("open_door", "door alarm", F.col("has_door_alarm")),
        ("cooling_failure", "equipment alarm", is_hot & F.col("has_equipment_alarm")),
        ("sensor_fault", "lone spike without an alarm", is_isolated_spike),
        ("open_door", "sudden rise, then recovery", is_hot & spikes_then_recovers),
        ("cooling_failure", "cooling stood idle", is_hot & (F.col("idle_share") > 0.5)),
        ("weather", "unusual heat outside", is_hot & is_hot_outside),
        ("weather", "unusual cold outside", is_cold & is_cold_outside),
        ("cooling_failure", "unusual vibration or current", is_hot & has_high_load),
        ("overcooling", "below the range", is_cold),
        ("undetermined", "no distinctive sign", F.lit(True)),
    ]


def _symptom_aggregates() -> list[Column]:
    alarm = F.col("alarm_code")
    deviation = F.col("temperature_deviation_c")
    first_deviation = F.min_by(deviation, F.struct("event_time", "raw_hash"))
    return [
        F.max("site_id").alias("site_id"),
        F.bool_or("starts_run").alias("opens_run"),
        F.bool_and(F.col("temperature_status") == TOO_COLD).alias("is_too_cold"),
        F.bool_or(F.col("reject_reason").isNotNull()).alias("is_implausible"),
        F.bool_or(alarm == DOOR_ALARM).alias("has_door_alarm"),
        F.bool_or(~alarm.isin(DOOR_ALARM, CONFIRMING_ALARM)).alias(
            "has_equipment_alarm"
        ),
        (
            (first_deviation == F.max(deviation)) & (first_deviation > F.min(deviation))
        ).alias("peaks_at_start"),
        F.avg(F.col("state").eqNullSafe("IDLE").cast("int")).alias("idle_share"),
        *(F.avg(name).alias(name) for name in _LOAD_SIGNALS),
    ]


def _baseline_stats(col_name: str) -> Column:
    """Aggregate a column into a struct of its mean and population standard deviation."""
    stats = F.struct(
        F.avg(col_name).alias("mean"), F.stddev_pop(col_name).alias("deviation")
    )
    return stats.alias(f"normal_{col_name}")


def _z_score(col_name: str, baseline_col: str) -> Column:
    """Return a column's z-score relative to the statistics in ``baseline_col``."""
    centered = (F.col(col_name) - F.col(baseline_col)["mean"]).cast("double")
    return F.round(F.try_divide(centered, F.col(baseline_col)["deviation"]), 3)
