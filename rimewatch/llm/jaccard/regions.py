"""Recursively split regions until each fits in one task, then self-join each region.

A region member is a distinct shingle set whose ``doc_id`` and ``digest`` represent all its
``copies``. Its ``marks`` prevent double counting: a pair that shares a mark is counted elsewhere.
A mark is either the id of one of the member's earlier regions or a small integer defined below.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.llm.arrays.ragged import Ragged
from rimewatch.llm.corpus import stored
from rimewatch.llm.jaccard import space
from rimewatch.llm.jaccard.space import JoinSettings
from rimewatch.operators.joins import broadcast_if_small, join_groups
from rimewatch.operators.rows import top_per_key

_MEMBER_COLUMNS = ("region", "doc_id", "digest", "copies", "marks", "shingles")
_CELL_SCHEMA = """region string, doc_id long, digest binary, copies long, marks array<long>,
    shingles array<long>, novelty double, load long, cell long, is_guest boolean, in_core boolean"""
# Marks for the two buckets of a tile, and for members replicated from other cells (one per depth).
_LOW_LANE_MARK, _HIGH_LANE_MARK, _FIRST_GUEST_MARK = range(3)


def find_region_edges(
    members: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return edges as a set's doc_id and digest, a ``neighbour`` and a partial ``links`` count.

    The edges span every connected component. With ``count_links``, a set's ``links`` sum to the
    number of linked rows that have a different set. The matching pairs are never materialized.
    """
    ready_dfs, core_edge_dfs = [], []
    members = members.withColumns({"in_core": F.lit(False), "parent_load": F.lit(None)})
    for depth in count():
        oversized = stored(
            _find_oversized_regions(members, settings), "crowded-regions"
        )
        dense_flags = {
            is_dense
            for (is_dense,) in oversized.select("is_dense").distinct().collect()
        }
        with_load = join_groups(
            members, broadcast_if_small(oversized), ["region"], "left"
        )
        ready_dfs.append(
            with_load.where(F.col("load").isNull()).select(*_MEMBER_COLUMNS)
        )
        if True in dense_flags:
            ready_dfs.append(_tiles(with_load.where("is_dense"), settings))
            core_edge_dfs.append(_infer_core_edges(with_load.where("is_dense")))
        if False not in dense_flags:
            break
        cell_members = _split_regions(
            with_load.where("NOT is_dense"), settings, depth, count_links
        )
        members = stored(cell_members, "cells")

    def join_region(region: pa.Table) -> pa.Table:
        return _find_local_edges(region, settings)

    local_edges = (
        reduce(DataFrame.union, ready_dfs)
        .groupBy("region")
        .applyInArrow(
            join_region, "doc_id long, digest binary, neighbour long, links long"
        )
    )
    return reduce(DataFrame.union, core_edge_dfs, local_edges)


def _find_oversized_regions(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find regions too large for one task, flagging those nearly as large as their parent as dense.

    A set's load is its size, clamped. The lower bound caps the number of sets per task, and the
    upper bound ensures that any two sets fit in one task.
    """
    min_load = settings.region_shingles // settings.region_sets
    max_load = settings.region_shingles // 2
    load = F.least(F.greatest(F.size("shingles"), F.lit(min_load)), F.lit(max_load))
    in_core = F.col("in_core")
    is_dense = F.sum(load) > space.MAX_SPLIT_RATIO * F.max("parent_load")
    return (
        members.groupBy("region")
        .agg(
            F.sum(load).alias("load"),
            F.sum(F.when(in_core, load).otherwise(0)).alias("core_load"),
            F.sum(F.when(_is_outlier(settings), load).otherwise(0)).alias(
                "fringe_load"
            ),
            F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
            F.min(F.when(in_core, F.col("doc_id"))).alias("core_id"),
            F.coalesce(is_dense, F.lit(False)).alias("is_dense"),
        )
        .where(F.col("load") > settings.region_shingles)
    )


def _split_regions(
    members: DataFrame, settings: JoinSettings, depth: int, count_links: bool
) -> DataFrame:
    """Split oversized regions into Voronoi cells, replicating members in the boundary windows.

    Each region is salted into task-sized partitions that all receive the same candidate pivots:
    the members with the lowest novelty, which are the most likely to be near a cluster's center.
    """
    members = members.select(*_MEMBER_COLUMNS, "novelty", "load")
    num_parts = F.ceil(F.col("load") / settings.region_shingles)
    candidate_order = ["novelty", F.desc("copies"), "digest"]
    fits_in_task = (F.col("choice") - 1).cast("long") * F.size(
        "shingles"
    ) <= settings.region_shingles
    candidates = top_per_key(
        members, ["region"], candidate_order, settings.pivots, "choice"
    )
    salted = members.withColumn(
        "part", F.pmod(F.xxhash64("digest"), num_parts)
    ).unionByName(
        candidates.where(fits_in_task).withColumn(
            "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
        ),
        allowMissingColumns=True,
    )

    def assign_partition_cells(part: pa.Table) -> pa.Table:
        return _assign_cells(part, settings, count_links)

    return (
        salted.groupBy("region", "part")
        .applyInArrow(assign_partition_cells, _CELL_SCHEMA)
        .withColumns(
            {
                "region": F.concat_ws("/", "region", "cell"),
                "marks": _marked(F.col("is_guest"), F.lit(_FIRST_GUEST_MARK + depth)),
            }
        )
        .select(
            *_MEMBER_COLUMNS, "novelty", "in_core", F.col("load").alias("parent_load")
        )
    )


def _assign_cells(
    part: pa.Table, settings: JoinSettings, count_links: bool
) -> pa.Table:
    """Return one row per member and assigned cell, flagging members in that cell's core.

    By the triangle inequality, sets within half a radius of one point form a clique. These sets are
    the core, excluding any with marks, since some of their pairs are counted elsewhere. Without
    ``count_links`` only connectivity matters, so a link to the pivot is sufficient.
    """
    candidate_rows = part.filter(pc.field("choice").is_valid()).sort_by("choice")
    candidates = Ragged.of_lists(candidate_rows["shingles"])
    pivots = candidates.take(space.choose_pivots(candidates, settings.radius))
    members = part.filter(pc.field("choice").is_null()).drop_columns(["choice", "part"])
    sets = Ragged.of_lists(members["shingles"])
    nearest_cells, membership = space.assign_voronoi_cells(
        space.pivot_distances(sets, pivots), settings.radius
    )

    in_core = np.zeros(len(sets), bool)
    for cell in range(len(pivots)):
        center = pivots[cell]
        core_threshold = settings.similarity
        if count_links:
            center = space.compute_consensus_set(candidates, center, settings.radius)
            core_threshold = (1 + core_threshold) / 2
        cell_sets = sets.take(np.flatnonzero(nearest_cells == cell))
        overlaps = space.intersection_sizes(cell_sets, center)
        in_core[nearest_cells == cell] = space.are_similar(
            overlaps, cell_sets.sizes + len(center), core_threshold
        )
    if count_links:
        in_core &= Ragged.of_lists(members["marks"]).sizes == 0

    rows, cells = np.nonzero(membership)
    is_replica = nearest_cells[rows] != cells
    return (
        members.take(rows)
        .append_column("cell", pa.array(cells))
        .append_column("is_guest", pa.array(is_replica))
        .append_column("in_core", pa.array(in_core[rows] & ~is_replica))
    )


def _tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash regions that pivots cannot split into buckets, and create a tile per pair of buckets.

    Core members (always linked to each other) and outliers (never linked to each other) get
    separate buckets, so core-core and outlier-outlier tiles can be skipped.
    """
    core_load = F.col("core_load")
    outlier_load = F.col("fringe_load")
    core_buckets, outlier_buckets, regular_buckets = (
        F.ceil(2 * load / settings.region_shingles)
        for load in (core_load, outlier_load, F.col("load") - core_load - outlier_load)
    )

    def select_by_type(
        if_core: Column | int, if_outlier: Column, otherwise: Column | int
    ) -> Column:
        return (
            F.when(F.col("in_core"), if_core)
            .when(_is_outlier(settings), if_outlier)
            .otherwise(otherwise)
        )

    offset = select_by_type(0, core_buckets, core_buckets + outlier_buckets)
    num_skipped = select_by_type(core_buckets, outlier_buckets, 0)
    num_tiles = core_buckets + outlier_buckets + regular_buckets - num_skipped
    tile_index = F.col("turn")
    bucket = offset + F.pmod(
        F.xxhash64("digest"),
        select_by_type(core_buckets, outlier_buckets, regular_buckets),
    )
    paired_bucket = F.when(tile_index < offset, tile_index).otherwise(
        tile_index + num_skipped
    )
    side_mark = F.when(bucket < paired_bucket, _LOW_LANE_MARK).otherwise(
        _HIGH_LANE_MARK
    )
    return (
        members.where(num_tiles > 0)
        .withColumn("turn", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "region": F.concat_ws(
                    ":",
                    "region",
                    F.least(bucket, paired_bucket),
                    F.greatest(bucket, paired_bucket),
                ),
                "marks": _marked(bucket != paired_bucket, side_mark),
            }
        )
        .select(*_MEMBER_COLUMNS)
    )


def _infer_core_edges(members: DataFrame) -> DataFrame:
    """Return the edges within each core, deriving link counts from its size without comparisons."""
    return members.where("in_core").select(
        "doc_id", "digest", "core_id", F.col("core_copies") - F.col("copies")
    )


def _find_local_edges(region: pa.Table, settings: JoinSettings) -> pa.Table:
    adjacency = space.build_adjacency_matrix(
        Ragged.of_lists(region["shingles"]), settings
    )
    doc_ids = region["doc_id"].to_numpy()
    copies = region["copies"].to_numpy()
    labels = space.label_connected_components(adjacency)
    min_ids = doc_ids.copy()
    np.minimum.at(min_ids, labels, doc_ids)
    has_link = adjacency.any(axis=1)
    marks = Ragged.of_lists(region["marks"])
    if len(marks.values):
        adjacency &= space.pairwise_intersection_sizes(marks) == 0
    link_counts = np.einsum("ij,j->i", adjacency, copies)
    return pa.table(
        {
            "doc_id": doc_ids,
            "digest": region["digest"],
            "neighbour": min_ids[labels],
            "links": link_counts,
        }
    ).filter(has_link)


def _is_outlier(settings: JoinSettings) -> Column:
    return ~F.col("in_core") & (F.col("novelty") > settings.fringe_novelty)


def _marked(condition: Column, mark: Column) -> Column:
    return F.when(condition, F.array_append("marks", mark.cast("long"))).otherwise(
        F.col("marks")
    )
