"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes takes about log n iterations. Neighbourhoods are aggregated and joined
back, so the edges of a high-degree node are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.operators.joins import join_groups
from rimewatch.session import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component."""
    current_df = materialize(_canonicalize_edges(edges_df, src_col, dst_col))
    while not _is_star_forest(current_df):
        current_df = materialize(_small_star(_large_star(current_df)))
    return current_df.withColumnRenamed("neighbour", "root")


def _canonicalize_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from higher ``node`` to lower ``neighbour``; drop self-loops and duplicates."""
    return (
        edges_df.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("neighbour"),
        )
        .distinct()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("neighbour", "node"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node of its neighbourhood."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    next_hop_df = min_neighbour_df.withColumnRenamed("node", "neighbour")
    return (
        join_groups(edges_df, next_hop_df, ["neighbour"], "left")
        .select("node", F.coalesce("lowest", "neighbour").alias("neighbour"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    src_node = F.when(F.col("neighbour") == F.col("lowest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        join_groups(edges_df, min_neighbour_df, ["node"])
        .select(src_node.alias("node"), F.col("lowest").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    return (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("has_lower"),
        )
        .where(F.col("has_lower") & (F.col("degree") > 1))
        .isEmpty()
    )
