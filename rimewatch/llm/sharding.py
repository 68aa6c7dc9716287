"""Assign rows to shards using consistent hashing with bounded loads.

See Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each shard
owns many virtual nodes on a ring of 64-bit hashes. A key maps to the next node clockwise, skipping
nodes whose shard is at capacity. Keys between the same two nodes follow the same probe sequence, so
overflow is resolved from per-arc row counts rather than from individual keys.
"""

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.llm.arrays.ragged import sizes_to_offsets
from rimewatch.llm.corpus import unwrap_row
from rimewatch.operators.ordered import with_row_number
from rimewatch.operators.slicing import Ordering
from rimewatch.sources.folders import Folder

VIRTUAL_NODES = 256

_ROWS_PER_BAND = 2**19
_MIN_BAND_BITS = 10


@dataclass(frozen=True)
class Ring:
    """A hash ring of sorted virtual node hashes (``points``) and their shards (``owners``)."""

    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, shards: int, virtual_nodes: int) -> "Ring":
        """Build a ring. Node hashes are independent of the shard count, limiting data movement."""
        if shards < 1 or virtual_nodes < 1:
            raise ValueError(
                "a ring needs at least one shard and one virtual node for each"
            )
        names = (
            f"{shard}:{node}"
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        hashes = (xxhash.xxh64_intdigest(name.encode()) for name in names)
        points = np.fromiter(hashes, np.uint64).view(np.int64)
        order = np.argsort(points, kind="stable")
        return cls(points[order], order // virtual_nodes)


def with_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's contiguous zero-based index within it.

    With no slack, shard sizes differ by at most one row. Otherwise a shard may exceed the mean by
    the fraction ``slack``, so fewer rows overflow their primary node or move when a shard is added.

    Null keys are treated like any other key. Rows with the same key hash to the same point and
    overflow as usual, in an order determined by the ``tie_break`` columns, so even a single hot key
    is distributed evenly. Empty input produces empty output.
    """
    ring = Ring.of(shards, virtual_nodes)
    hashed_df = rows.select(
        F.struct("*").alias("row"),
        F.xxhash64(key).alias("point"),
        F.xxhash64(F.lit(0), *tie_break).alias("tie"),
    )
    arc_sizes = np.zeros(len(ring.points) + 1, np.int64)
    for arc, count in (
        hashed_df.groupBy(_find_ring_node(ring, F.col("point"))).count().collect()
    ):
        arc_sizes[arc] = count
    n_rows = int(arc_sizes.sum())
    ranges = allocate_shard_ranges(
        ring, arc_sizes, compute_shard_capacities(n_rows, shards, slack)
    )

    band_bits = max(_MIN_BAND_BITS, (n_rows // _ROWS_PER_BAND).bit_length())
    ring_order = Ordering(
        [], ["point", "tie"], band=lambda pos: F.shiftright(pos, 64 - band_bits)
    )
    ranked_df = with_row_number(hashed_df, ring_order, "rank")
    sharded_df = ranked_df.select(
        "row", _assign_shard_slot(ranges, F.col("rank") - 1).alias("seat")
    )
    return unwrap_row(sharded_df.select("row", "seat.*"), "shard", "slot")


def write_shards(df: DataFrame, folder: Folder) -> DataFrame:
    """Write a new Parquet directory per shard, with files whose name order matches slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return folder.write_parquet(sorted_df, partition_by=["shard"])


def compute_shard_capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    if slack < 0:
        raise ValueError("slack must not be negative")
    if slack:
        return [math.ceil((1 + slack) * n_rows / shards)] * shards
    return [n_rows // shards + (shard < n_rows % shards) for shard in range(shards)]


def allocate_shard_ranges(
    ring: Ring, arc_sizes: np.ndarray, capacity: Sequence[int]
) -> np.ndarray:
    """Assign contiguous row ranges to shards, as (first rank on the ring, shard, first slot).

    Every row tries its primary node before any row probes the next one, so overflow never displaces
    a row from its primary node. The last arc lies past the last node and wraps around to the first.
    """
    loads = [0] * len(capacity)
    queue = deque(
        zip(
            range(len(arc_sizes)),
            sizes_to_offsets(arc_sizes).tolist(),
            arc_sizes.tolist(),
        )
    )
    ranges = []
    while queue:
        node, first_rank, count = queue.popleft()
        shard = ring.owners[node % len(ring.owners)]
        n_assigned = min(count, capacity[shard] - loads[shard])
        if n_assigned:
            ranges.append((first_rank, shard, loads[shard]))
            loads[shard] += n_assigned
        if n_assigned < count:
            queue.append((node + 1, first_rank + n_assigned, count - n_assigned))
    return np.array(sorted(ranges), np.int64).reshape(-1, 3)


def _find_ring_node(ring: Ring, point: Column) -> Column:
    node_hashes = ring.points

    def find_next_node(points: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_hashes, points.to_numpy()))

    return F.arrow_udf(find_next_node, "long")(point)


def _assign_shard_slot(ranges: np.ndarray, rank: Column) -> Column:
    first_ranks, shards, first_slots = ranges.T.copy()

    def lookup_shard_slot(ranks: pa.Array) -> pa.Array:
        rank_values = ranks.to_numpy()
        range_indices = np.searchsorted(first_ranks, rank_values, side="right") - 1
        slots = first_slots[range_indices] + rank_values - first_ranks[range_indices]
        return pa.StructArray.from_arrays(
            [shards[range_indices].astype(np.int32), slots], names=["shard", "slot"]
        )

    return F.arrow_udf(lookup_shard_slot, "shard int, slot long")(rank)
