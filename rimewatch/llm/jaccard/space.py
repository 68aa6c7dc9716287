"""Pivot selection, Voronoi partitioning and similarity joins for the sets within a single task.

See Jacox and Samet, "Metric Space Similarity Joins" (2008), and Silva and Reed, "Exploiting
MapReduce-based Similarity Joins" (2012). Jaccard distance (1 - similarity) is a metric. If x is
nearest to pivot p, y to pivot q, and x and y are at most r apart, the triangle inequality gives
d(y, p) - d(y, q) <= 2r. Only sets within that boundary window need replicating to the cell of p.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from rimewatch.llm.arrays.ragged import Ragged, group_equal_runs

# Further splitting is worthwhile if no cell retains more than this fraction of its region.
MAX_SPLIT_RATIO = 0.8

# Floating-point tolerance. Cases this close to a threshold are resolved with integer arithmetic.
_ROUNDING_MARGIN = 1e-6
_COLUMN_BLOCK_SIZE = 2048
_ROW_BLOCK_SIZE = 256


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, plus tuning parameters that affect performance but not the result."""

    threshold: float = 0.75
    shingle_words: int = 5
    # Number of candidate pivots per region.
    pivots: int = 16
    # Maximum number of shingles and sets joined in one task.
    region_shingles: int = 2**21
    region_sets: int = 2048
    # Maximum number of common shingles to broadcast, at 17 bytes each.
    common_shingles: int = 2**20

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.pivots, self.common_shingles) < 1:
            raise ValueError("sizes must be positive")
        if not 2 <= self.region_sets <= self.region_shingles:
            raise ValueError(
                "a region needs room for two sets, and a shingle for each set"
            )

    @property
    def similarity(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return float(1 - self.similarity)

    @property
    def fringe_novelty(self) -> float:
        """The unique-shingle ratio for outliers: two sets that both exceed it cannot be linked."""
        return float((1 - self.similarity) / (1 + self.similarity)) + _ROUNDING_MARGIN


def intersection_sizes(sets: Ragged, pivot: np.ndarray) -> np.ndarray:
    """Return the size of each set's intersection with ``pivot``, which must be sorted."""
    positions = np.minimum(np.searchsorted(pivot, sets.values), len(pivot) - 1)
    return sets.sums(pivot[positions] == sets.values)


def jaccard_distances(sets: Ragged, pivot: np.ndarray) -> np.ndarray:
    """Return each set's Jaccard distance to ``pivot``, which must be sorted and non-empty."""
    overlaps = intersection_sizes(sets, pivot)
    return 1 - overlaps / (sets.sizes + len(pivot) - overlaps)


def are_similar(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check which pairs meet the Jaccard threshold, using exact integer arithmetic."""
    overlaps = overlaps.astype(np.int64)
    return threshold.denominator * overlaps >= threshold.numerator * (
        size_sums - overlaps
    )


def choose_pivots(candidates: Ragged, radius: float) -> np.ndarray:
    """Greedily select candidates more than ``2 * radius`` apart and return their indices.

    Closer pivots would not split the region, since their window would contain every set.
    """
    is_eligible = np.ones(len(candidates), bool)
    pivot_indices = []
    while is_eligible.any():
        pivot_indices.append(is_eligible.argmax())
        is_eligible &= (
            jaccard_distances(candidates, candidates[pivot_indices[-1]]) > 2 * radius
        )
    return np.array(pivot_indices)


def compute_consensus_set(sets: Ragged, pivot: np.ndarray, radius: float) -> np.ndarray:
    """Estimate a cluster's center as the elements in at least half of the sets near ``pivot``.

    Near-duplicates are closer to this set than to each other, even if their original is absent.
    """
    nearby_sets = sets.take(
        np.flatnonzero(jaccard_distances(sets, pivot) <= 2 * radius)
    )
    elements, counts = np.unique(nearby_sets.values, return_counts=True)
    in_consensus = 2 * counts >= len(nearby_sets)
    return elements[in_consensus] if in_consensus.any() else pivot


def pivot_distances(sets: Ragged, pivots: Ragged) -> np.ndarray:
    """Return a distance matrix with one row per set and one column per pivot."""
    return np.column_stack(
        [jaccard_distances(sets, pivots[cell]) for cell in range(len(pivots))]
    )


def assign_voronoi_cells(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest pivot and a boolean set-by-cell membership matrix.

    A set belongs to its nearest pivot's cell and to any lower-indexed cell whose window contains it.
    A linked pair is therefore colocated in the lower-indexed of its two nearest cells.
    """
    nearest_cells = distances.argmin(axis=1)
    in_window = (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * radius + _ROUNDING_MARGIN
    )
    return nearest_cells, in_window & (
        np.arange(distances.shape[1]) <= nearest_cells[:, None]
    )


def build_adjacency_matrix(sets: Ragged, settings: JoinSettings) -> np.ndarray:
    """Build the adjacency matrix: split into cells while that lowers cost, then self-join each."""
    adjacency = np.zeros((len(sets), len(sets)), bool)
    pending = [np.arange(len(sets))]
    while pending:
        rows = pending.pop()
        region = sets.take(rows)
        candidates = region.take(
            np.arange(0, len(rows), -(-len(rows) // settings.pivots))
        )
        pivots = candidates.take(choose_pivots(candidates, settings.radius))
        distances = pivot_distances(region, pivots)
        _, membership = assign_voronoi_cells(distances, settings.radius)
        # Join cost is quadratic in cell size, and sets in a window count toward multiple cells.
        if (membership.sum(axis=0) ** 2).sum() <= (MAX_SPLIT_RATIO * len(rows)) ** 2:
            pending += [
                rows[cell_mask] for cell_mask in membership.T if cell_mask.sum() > 1
            ]
        else:
            adjacency[np.ix_(rows, rows)] = _build_cell_adjacency(
                region, distances, settings
            )
    np.fill_diagonal(adjacency, False)
    return adjacency


def pairwise_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with zeros on the diagonal."""
    order = np.argsort(sets.values)
    runs = group_equal_runs(sets.values[order])
    inverted_index = Ragged(sets.row_numbers()[order], runs.offsets)
    shared_indices = np.flatnonzero(runs.sizes > 1)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, len(shared_indices), _COLUMN_BLOCK_SIZE):
        columns = inverted_index.take(
            shared_indices[start : start + _COLUMN_BLOCK_SIZE]
        )
        incidence = np.zeros((len(sets), len(columns)), np.float32)
        incidence[columns.values, columns.row_numbers()] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, 0)
    return overlaps


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    is_unvisited = adjacency.any(axis=1)
    while is_unvisited.any():
        root = is_unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            labels[frontier], is_unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return labels


def _build_cell_adjacency(
    cell: Ragged, distances: np.ndarray, settings: JoinSettings
) -> np.ndarray:
    """Resolve pairs with the triangle inequality, computing intersections only where inconclusive.

    The distance between two sets is bounded by the difference and sum of their distances to a pivot.
    """
    adjacency = np.eye(len(cell), dtype=bool)
    is_pruned = np.zeros((len(cell), len(cell)), bool)
    for pivot_dist in distances.T.astype(np.float32):
        adjacency |= (
            pivot_dist[:, None] + pivot_dist < settings.radius - _ROUNDING_MARGIN
        )
        is_pruned |= (
            np.abs(pivot_dist[:, None] - pivot_dist)
            > settings.radius + _ROUNDING_MARGIN
        )
    unresolved = np.flatnonzero(~(adjacency | is_pruned).all(axis=1))
    if len(unresolved):
        overlaps = pairwise_intersection_sizes(cell.take(unresolved))
        sizes = cell.sizes[unresolved]
        for start in range(0, len(unresolved), _ROW_BLOCK_SIZE):
            block = slice(start, start + _ROW_BLOCK_SIZE)
            adjacency[np.ix_(unresolved[block], unresolved)] = are_similar(
                overlaps[block], sizes[block, None] + sizes, settings.similarity
            )
    return adjacency
