"""Join helpers that choose a join strategy based on input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.text import all_of
from rimewatch.session import estimate_input_bytes

BROADCAST_FILE_BYTES = 4 * 2**20
BROADCAST_ROW_BYTES = 32 * 2**20
BROADCAST_FINGERPRINTS = 2_000_000


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Mark a lookup table for broadcast if its files are small; otherwise use a shuffle join."""
    return (
        F.broadcast(lookup_df)
        if estimate_input_bytes(lookup_df) <= BROADCAST_FILE_BYTES
        else lookup_df
    )


def broadcast_if_measured_small(lookup_df: DataFrame) -> DataFrame:
    """Measure a materialised DataFrame and mark it for broadcast if it is small.

    Spark overestimates the size of derived DataFrames and would shuffle the other side before
    runtime statistics are available.
    """
    size_bytes = lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    return (
        F.broadcast(lookup_df)
        if (size_bytes or 0) <= BROADCAST_ROW_BYTES
        else lookup_df
    )


def join_groups(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys with null-safe equality, keeping one copy of the key columns.

    Null-safe keys also force a separate shuffle of an aggregated side, which adaptive query
    execution needs in order to split a skewed key on the other side.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    joined_df = left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def keys_to_check(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    max_row_count: int | None,
) -> DataFrame:
    """Prefilter existing keys for an anti-join, keeping at least all those in ``incoming_df``.

    An anti-join cannot broadcast its left side, so each small load would shuffle every existing
    key. If ``max_row_count`` shows that the load is small, 64-bit hashes of its keys are broadcast
    instead, and only existing keys with a matching hash are returned.
    """
    existing_keys_df = existing_df.select(*keys)
    if max_row_count is None or max_row_count > BROADCAST_FINGERPRINTS:
        return existing_keys_df
    key_hash = F.xxhash64(*keys)
    incoming_hashes_df = F.broadcast(incoming_df.select(key_hash.alias("_wanted")))
    return existing_keys_df.join(
        incoming_hashes_df, key_hash == F.col("_wanted"), "left_semi"
    )


def anti_join(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on all columns of ``excluded_df``, which are assumed to be non-null."""
    return df.join(excluded_df, excluded_df.columns, "left_anti").select(*df.columns)


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose rows differ, with ``old`` and ``new`` row structs (null if missing)."""
    columns = new_df.columns
    before_df = old_df.select(*keys, F.struct(*columns).alias("old"))
    after_df = new_df.select(*keys, F.struct(*columns).alias("new"))
    return join_groups(before_df, after_df, keys, "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
