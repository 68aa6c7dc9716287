"""Duplicate detection for columns that should be unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.operators.joins import broadcast_if_measured_small
from rimewatch.session import estimate_input_bytes, materialize

DIRECT_COUNT_BYTES = 256 * 2**20


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, each with its ``count``.

    Grouping by a nearly unique column shuffles all of it. Large inputs are therefore counted by
    64-bit hash first, and only values with a duplicate hash are counted exactly.
    """
    values = rows.select(column).where(F.col(column).isNotNull())
    if estimate_input_bytes(values) > DIRECT_COUNT_BYTES:
        value_hash = F.xxhash64(column)
        duplicate_hashes_df = materialize(
            _count_duplicates(values.select(value_hash.alias("_suspect")))
        )
        values = values.join(
            broadcast_if_measured_small(duplicate_hashes_df),
            value_hash == F.col("_suspect"),
            "left_semi",
        )
    return _count_duplicates(values)


def _count_duplicates(values: DataFrame) -> DataFrame:
    return values.groupBy(*values.columns).count().where(F.col("count") > 1)
