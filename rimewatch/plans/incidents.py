"""Group each site's alerts into incidents by merging overlapping or adjacent time intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.operators.asof import with_latest_observation
from rimewatch.operators.intervals import union_boundaries
from rimewatch.operators.joins import broadcast_if_measured_small, join_groups
from rimewatch.plans.service_alerts import error_firings, sustained_firings
from rimewatch.session import materialize

_SITE = ("site_id",)
_INCIDENT = ("site_id", "started_at")
# Sentinel end time for unresolved alerts, later than any possible scrape timestamp.
_NEVER_MICROS = 2**62


def incident_timeline(samples: DataFrame) -> DataFrame:
    """Return every alert firing with the ``started_at`` of its incident."""
    firings = materialize(
        sustained_firings(samples).unionByName(
            error_firings(samples), allowMissingColumns=True
        )
    )
    starts = union_boundaries(_with_end(firings), _SITE, "fired_at", "ends_at").where(
        "opens"
    )
    joined = with_latest_observation(
        firings, starts, _SITE, "fired_at", ("at",), "incident"
    )
    return joined.select(F.col("incident.at").alias("started_at"), *firings.columns)


def incident_summaries(firings: DataFrame, raw: DataFrame) -> DataFrame:
    """Aggregate a timeline to one row per incident, with its alerts and potential impact."""
    first_firing = F.min(F.struct("fired_at", "alert_name", "job_name"))
    all_resolved = F.count("resolved_at") == F.count("*")
    incidents = materialize(
        firings.groupBy(*_INCIDENT).agg(
            F.when(all_resolved, F.max("resolved_at")).alias("resolved_at"),
            F.count("*").alias("firing_count"),
            first_firing["alert_name"].alias("first_alert_name"),
            first_firing["job_name"].alias("first_job_name"),
            F.sort_array(F.collect_set("alert_name")).alias("alert_names"),
            F.when(F.bool_or(F.col("severity") == "critical"), "critical")
            .otherwise("warning")
            .alias("severity"),
        )
    )
    site_incident_bounds = (
        _with_end(incidents)
        .groupBy(*_SITE)
        .agg(
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
            F.max("ends_at").alias("last_end"),
        )
    )
    readings = join_groups(
        raw, broadcast_if_measured_small(site_incident_bounds), _SITE
    )
    return (
        incidents.join(_last_healthy_loads(incidents, readings), list(_INCIDENT))
        .join(_affected_readings(incidents, readings), list(_INCIDENT), "left")
        .fillna(0, ["reading_count", "batch_count"])
    )


def _last_healthy_loads(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Find the latest load strictly before each incident.

    Loads before a site's first incident are reduced to the latest one ahead of the as-of join.
    """
    loaded_at = F.col("loaded_at")
    loads = (
        readings.where(loaded_at < F.col("last_start"))
        .groupBy(*_SITE, F.when(loaded_at >= F.col("first_start"), loaded_at))
        .agg(F.max(loaded_at).alias("loaded_at"))
    )
    cutoff_time = F.timestamp_micros(F.unix_micros("started_at") - 1).alias(
        "just_before"
    )
    starts = incidents.select(*_INCIDENT, cutoff_time)
    return with_latest_observation(
        starts, loads, _SITE, "just_before", ("loaded_at",), "load"
    ).select(*_INCIDENT, F.col("load.loaded_at").alias("last_healthy_load_at"))


def _affected_readings(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the readings and distinct batches within each incident, by event time."""
    in_range = readings.where(
        F.col("event_time").between(F.col("first_start"), F.col("last_end"))
    )
    events = in_range.select(*_SITE, "event_time", "batch_id")
    span = ("started_at", "ends_at")
    return (
        with_latest_observation(
            events, _with_end(incidents), _SITE, "event_time", span, "incident"
        )
        .where(F.col("event_time") <= F.col("incident.ends_at"))
        .groupBy(*_SITE, "incident.started_at")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("batch_id").alias("batch_count"),
        )
    )


def _with_end(df: DataFrame) -> DataFrame:
    sentinel_end = F.timestamp_micros(F.lit(_NEVER_MICROS))
    return df.withColumn("ends_at", F.coalesce("resolved_at", sentinel_end))
