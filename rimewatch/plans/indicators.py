"""Business KPIs for excursion episodes: frequency, duration, severity and batch exposure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimewatch.functions.numbers import percent
from rimewatch.functions.text import is_non_empty
from rimewatch.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    total_micros,
    utc_date,
    utc_week,
)
from rimewatch.operators.components import connected_components
from rimewatch.operators.joins import broadcast_if_small, join_groups
from rimewatch.operators.quantiles import exact_quantiles
from rimewatch.plans.excursions import degree_minutes
from rimewatch.plans.guardrails import data_coverage
from rimewatch.plans.readings import filter_eligible
from rimewatch.session import materialize

MOST_SEVERE_COUNT = 10


def daily_excursion_counts(episodes: DataFrame) -> DataFrame:
    """Count episodes, confirmed episodes and distinct machines per start date and zone."""
    return episodes.groupBy(
        utc_date("excursion_started_at").alias("start_date"), "zone"
    ).agg(
        F.count("*").alias("excursion_count"),
        F.count_if("is_confirmed").alias("confirmed_count"),
        F.count_distinct("machine_id").alias("machine_count"),
    )


def weekly_excursion_durations(episodes: DataFrame) -> DataFrame:
    """Compute the exact median, mean and maximum episode duration per start week and zone."""
    keys = ["week_start", "zone"]
    micros = micros_between("excursion_started_at", "excursion_ended_at")
    histogram = materialize(
        episodes.groupBy(
            utc_week("excursion_started_at").alias("week_start"),
            "zone",
            micros.alias("micros"),
        ).count()
    ).withColumn("seconds", F.col("micros") / MICROS_PER_SECOND)
    total_duration = F.sum(F.col("micros").cast("decimal(19,0)") * F.col("count")).cast(
        "double"
    )
    stats = histogram.groupBy(*keys).agg(
        F.sum("count").alias("excursion_count"),
        (total_duration / F.sum("count") / MICROS_PER_MINUTE).alias(
            "mean_duration_minutes"
        ),
        (F.max("micros") / MICROS_PER_MINUTE).alias("maximum_duration_minutes"),
    )
    medians = exact_quantiles(
        histogram, keys, "seconds", "count", {"median_seconds": 0.5}
    )
    return join_groups(stats, medians, keys).select(
        *keys,
        "excursion_count",
        (F.col("median_seconds") / 60).alias("median_duration_minutes"),
        "mean_duration_minutes",
        "maximum_duration_minutes",
    )


def most_severe_episodes(
    episodes: DataFrame, top_n: int = MOST_SEVERE_COUNT
) -> DataFrame:
    """Return each zone's top episodes by degree-minutes, including ties, with the zone total."""
    output_columns = (
        "zone",
        "machine_id",
        "room_id",
        "batch_id",
        "excursion_number",
        "excursion_started_at",
        "excursion_degree_minutes",
    )
    scored = materialize(
        episodes.where(F.col("degree_micros").isNotNull()).select(
            *output_columns, "degree_micros"
        )
    )
    rank = F.rank().over(Window.partitionBy("zone").orderBy(F.desc("degree_micros")))
    ranked = scored.select(*output_columns, rank.alias("severity_rank"))
    zone_totals = scored.groupBy("zone").agg(
        degree_minutes(F.sum("degree_micros")).alias("zone_degree_minutes")
    )
    return join_groups(
        ranked.where(F.col("severity_rank") <= top_n), zone_totals, ["zone"]
    )


def weekly_exposed_batch_rate(
    qualified: DataFrame, episodes: DataFrame, batches: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the weekly share of monitored batches with a confirmed episode per product family."""
    monitored = filter_eligible(qualified).select(
        utc_week("event_time").alias("week_start"),
        "batch_id",
        F.lit(False).alias("is_exposed"),
    )
    exposed = episodes.where("is_confirmed").select(
        utc_week("excursion_started_at"), "batch_id", F.lit(True)
    )
    return (
        monitored.union(exposed)
        .groupBy("week_start", "batch_id")
        .agg(F.bool_or("is_exposed").alias("is_exposed"))
        .join(batches, "batch_id")
        .join(broadcast_if_small(products), "product_code", "left")
        .groupBy("week_start", "product_family")
        .agg(
            F.count("*").alias("monitored_batch_count"),
            F.count_if("is_exposed").alias("exposed_batch_count"),
            percent(F.count_if("is_exposed"), F.count("*")).alias(
                "exposed_batch_rate_pct"
            ),
        )
    )


def machine_monitoring_summary(qualified: DataFrame, episodes: DataFrame) -> DataFrame:
    """Summarize reading counts, ingestion latency, episodes and affected batches per machine."""
    total_delay = (
        total_micros("event_time", "received_at").cast("double") / MICROS_PER_SECOND
    )
    reading_stats = qualified.groupBy("machine_id").agg(
        F.count("*").alias("reading_count"),
        (total_delay / F.count("*")).alias("mean_delay_seconds"),
        F.max("ingestion_delay_seconds").alias("max_delay_seconds"),
    )
    total_duration = total_micros("excursion_started_at", "excursion_ended_at").cast(
        "double"
    )
    episode_stats = episodes.groupBy("machine_id").agg(
        F.count("*").alias("excursion_count"),
        F.count_distinct("batch_id").alias("affected_batch_count"),
        (total_duration / F.count("*") / MICROS_PER_MINUTE).alias(
            "mean_excursion_minutes"
        ),
    )
    return reading_stats.join(episode_stats, "machine_id", "left").fillna(
        0, ["excursion_count", "affected_batch_count"]
    )


def daily_alert_levels(qualified: DataFrame, episodes: DataFrame) -> DataFrame:
    """Count findings per machine, day and alert level.

    The level is ``investigate`` for confirmed episodes, ``watch`` for other episodes, and
    ``data_quality`` for monitored machines that miss their coverage target.
    """
    excursion_alerts = episodes.select(
        "machine_id",
        utc_date("excursion_started_at").alias("alert_date"),
        F.when(F.col("is_confirmed"), "investigate")
        .otherwise("watch")
        .alias("alert_level"),
    )
    coverage_alerts = (
        data_coverage(filter_eligible(qualified))
        .where(~F.col("meets_target"))
        .select("machine_id", "observation_date", F.lit("data_quality"))
    )
    return (
        excursion_alerts.union(coverage_alerts)
        .groupBy("machine_id", "alert_date", "alert_level")
        .agg(F.count("*").alias("finding_count"))
    )


def investigation_groups(episodes: DataFrame) -> DataFrame:
    """Group batches into connected components, linked by confirmed episodes on shared machines.

    The ``group_id`` is the smallest batch id in the component.
    """
    batch_machine_pairs = materialize(
        episodes.where(F.col("is_confirmed") & is_non_empty(F.col("batch_id")))
        .groupBy("batch_id", "machine_id")
        .agg(F.count("*").alias("episode_count"))
    )
    # Represent each machine by its smallest batch id so that the graph contains only batch nodes.
    anchors = batch_machine_pairs.groupBy("machine_id").agg(
        F.min("batch_id").alias("anchor")
    )
    edges = join_groups(batch_machine_pairs, anchors, ["machine_id"])
    roots = connected_components(edges, "batch_id", "anchor").withColumnRenamed(
        "node", "batch_id"
    )
    members = materialize(
        edges.groupBy("batch_id")
        .agg(
            F.count_if(F.col("batch_id") == F.col("anchor")).alias("machine_count"),
            F.sum("episode_count").alias("episode_count"),
        )
        .join(roots, "batch_id", "left")
        .withColumn("group_id", F.coalesce("root", "batch_id"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_batch_count"),
        F.sum("machine_count").alias("group_machine_count"),
        F.sum("episode_count").alias("group_episode_count"),
    )
    return join_groups(members.select("batch_id", "group_id"), groups, ["group_id"])
