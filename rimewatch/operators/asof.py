"""As-of join: match each row to the latest observation at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.operators.ordered import with_running_aggregate
from rimewatch.operators.slicing import Ordering


def with_latest_observation(
    df: DataFrame,
    observations_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    fields: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct with the ``fields`` of the key's latest observation as of ``time_col``.

    The first field is the observation's timestamp; the others break ties, highest first. The
    struct is null if no observation matches, and null keys never match. Both sides are unioned
    into one sequence, so each row matches at most one observation.
    """
    right_df = observations_df.dropna(subset=[*keys, fields[0]]).select(
        *keys, F.col(fields[0]).alias("_time"), F.struct(*fields).alias(output_col)
    )
    # Observations have a null _turn and sort first; the hash lets a hot timestamp span slices.
    left_df = df.withColumns({"_time": F.col(time_col), "_turn": F.hash(*df.columns)})
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return (
        with_running_aggregate(
            combined_df,
            Ordering(keys, ("_time", "_turn")),
            output_col,
            F.col(output_col),
            F.max,
        )
        .where(F.col("_turn").isNotNull())
        .drop("_time", "_turn")
    )
