"""Compare thermal compliance across temperature rules and between rooms.

These analyses follow the audit convention: an event with a null temperature is not proven
compliant and counts as out of range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.fisher import fisher_two_sided
from rimewatch.functions.numbers import percent
from rimewatch.functions.text import is_non_empty
from rimewatch.functions.thermal import COLD_MAX_C, COLD_MIN_C, is_proven_in_range
from rimewatch.operators.repeats import find_duplicate_values
from rimewatch.plans.readings import filter_eligible, with_rule

SIGNIFICANCE_LEVEL = 0.05
_ROOM_BLOCKS = 16


def require_one_rule_per_type(rules_df: DataFrame) -> None:
    """Raise if a machine type has multiple rules, which would duplicate its events in the join."""
    duplicate = find_duplicate_values(rules_df, "machine_type").first()
    if duplicate:
        raise ValueError(
            f"machine type {duplicate.machine_type!r} has more than one rule"
        )


def compare_uniform_and_type_rules(
    events_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Count out-of-range events under a uniform cold-chain range and under per-type rules."""
    require_one_rule_per_type(rules_df)

    def count_events(
        method: str, is_considered: Column, is_compliant: Column
    ) -> Column:
        return F.struct(
            F.lit(method).alias("method"),
            F.count_if(is_considered).alias("considered_count"),
            F.count_if(is_considered & ~is_compliant).alias("out_of_range_count"),
        )

    in_cold_range = is_proven_in_range(F.col("temperature_c"), COLD_MIN_C, COLD_MAX_C)
    methods = F.array(
        count_events("uniform", F.lit(True), in_cold_range),
        count_events("qualified", F.col("temperature_rule_eligible"), _is_compliant()),
    )
    return (
        with_rule(events_df, rules_df)
        .agg(methods.alias("methods"))
        .select(F.inline("methods"))
    )


def room_contingency_table(
    events_df: DataFrame, rules_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return compliant and out-of-range counts and the out-of-range rate per registered room."""
    rooms_df = locations_df.select("room_id").dropna().distinct()
    out_count = F.coalesce("out", F.lit(0))
    ok_count = F.coalesce("ok", F.lit(0))
    return rooms_df.join(
        _status_counts(events_df, rules_df, "room_id"), "room_id", "left"
    ).select(
        "room_id",
        ok_count.alias("compliant_count"),
        out_count.alias("out_of_range_count"),
        percent(out_count, out_count + ok_count).alias("out_of_range_pct"),
    )


def room_pair_tests(
    events_df: DataFrame, rules_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run Fisher's exact test of status against room for each pair of rooms within a site.

    Events are aggregated to two counts per room before pairing. Rooms are then hashed into blocks
    and self-joined on block pairs, which distributes a large site's tests across many tasks.
    """
    room_events_df = events_df.where(
        is_non_empty(F.col("site_id")) & is_non_empty(F.col("room_id"))
    )
    room_counts_df = _status_counts(room_events_df, rules_df, "site_id", "room_id")
    room_block = F.pmod(F.hash("room_id"), _ROOM_BLOCKS)
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(_ROOM_BLOCKS - 1)))
    join_keys = ["site_id", "block_a", "block_b"]
    spark = events_df.sparkSession
    # Repartition explicitly: the input is so small that Spark would run the self-join in one task.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return room_counts_df.select(
            "site_id",
            room_block.alias(f"block_{suffix}"),
            all_blocks.alias(f"block_{other_suffix}"),
            F.col("room_id").alias(f"room_{suffix}"),
            F.col("out").alias(f"out_{suffix}"),
            F.col("ok").alias(f"ok_{suffix}"),
        ).repartition(num_partitions, *join_keys)

    counts = out_a, ok_a, out_b, ok_b = [
        F.col(name) for name in ("out_a", "ok_a", "out_b", "ok_b")
    ]
    risk_difference = percent(out_a, out_a + ok_a) - percent(out_b, out_b + ok_b)
    odds_ratio = F.try_divide(out_a.cast("double") * ok_b, ok_a.cast("double") * out_b)
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), join_keys)
        .where(F.col("room_a") < F.col("room_b"))
        .select(
            "site_id",
            "room_a",
            "room_b",
            *counts,
            risk_difference.alias("risk_difference_points"),
            odds_ratio.alias("odds_ratio"),
            fisher_two_sided(*counts).alias("p_value"),
        )
        .withColumn("reject_independence", F.col("p_value") < alpha)
    )


def _is_compliant() -> Column:
    return is_proven_in_range(
        F.col("temperature_c"), F.col("threshold_min_c"), F.col("threshold_max_c")
    )


def _status_counts(events_df: DataFrame, rules_df: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_eligible(with_rule(events_df, rules_df))
        .groupBy(*keys)
        .agg(
            F.count_if(~_is_compliant()).alias("out"),
            F.count_if(_is_compliant()).alias("ok"),
        )
    )
