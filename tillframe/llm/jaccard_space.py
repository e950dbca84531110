"""Shingling, Jaccard distances and Voronoi partitioning: the NumPy routines run inside the join's tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

NUM_PIVOTS = 8
# A cell that retains more than this fraction of its region is dense: further pivots would only replicate it.
DENSE_FRACTION = 0.75
# Distance bounds are shifted by this much in the conservative direction to absorb floating-point error.
FLOAT_TOLERANCE = 1e-9

_COLUMNS_PER_BATCH = 2048
_SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ShingleSets = Sequence[np.ndarray]


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct ``width``-word shingles; a shorter text is one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _SHINGLE_MULTIPLIER + hashes[offset : offset + n_shingles]
    ordered = np.sort(shingles.view(np.int64))
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the size of the intersection of each left set with each right set."""
    (left_rows, left_items), (right_rows, right_items) = _build_postings(
        left
    ), _build_postings(right)
    common = np.intersect1d(left_items, right_items)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        columns = common[start : start + _COLUMNS_PER_BATCH]
        left_matrix = _build_incidence_matrix(len(left), left_rows, left_items, columns)
        right_matrix = _build_incidence_matrix(
            len(right), right_rows, right_items, columns
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def intersection_and_union_sizes(
    left: ShingleSets, right: ShingleSets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerators and denominators of the pairwise Jaccard similarities."""
    intersection = intersection_sizes(left, right)
    return (
        intersection,
        np.add.outer([len(x) for x in left], [len(x) for x in right]) - intersection,
    )


def voronoi_partition(
    sets: ShingleSets, pivots: ShingleSets, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest cell, and a mask of the cells in whose window it lies, including the nearest.

    If x is within ``radius`` of a set whose nearest pivot is p, then by the triangle inequality p is at most
    twice the radius farther from x than x's own nearest pivot. Pivots that close to an earlier one would
    separate nothing, and are skipped.
    """
    pivot_distances = _jaccard_distances(pivots, pivots)
    selected: list[int] = []
    for candidate in range(len(pivots)):
        if (pivot_distances[candidate, selected] > 2 * radius).all():
            selected.append(candidate)
    distances = _jaccard_distances(sets, [pivots[i] for i in selected])
    return (
        distances.argmin(axis=1),
        distances
        <= distances.min(axis=1, keepdims=True) + 2 * radius + FLOAT_TOLERANCE,
    )


def iter_leaf_cells(
    sets: np.ndarray, is_primary: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition a region until each cell is dense or so small that all its members would be pivots.

    Yields (primaries, members) indices. Each primary is in exactly one cell, with all sets within the radius of it.
    """
    stack = [(np.arange(len(sets)), is_primary, np.inf)]
    while stack:
        members, primary_mask, parent_size = stack.pop()
        if not primary_mask.any():
            continue
        if len(members) <= NUM_PIVOTS or len(members) > DENSE_FRACTION * parent_size:
            yield members[primary_mask], members
            continue
        nearest_cell, windows = voronoi_partition(
            sets[members],
            sets[members[:: len(members) // NUM_PIVOTS][:NUM_PIVOTS]],
            radius,
        )
        for cell, in_window in enumerate(windows.T):
            stack.append(
                (
                    members[in_window],
                    (primary_mask & (nearest_cell == cell))[in_window],
                    len(members),
                )
            )


def _jaccard_distances(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    return 1 - np.divide(*intersection_and_union_sizes(left, right))


def _build_postings(sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
    items = np.concatenate(list(sets))
    order = items.argsort()
    return np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order], items[order]


def _build_incidence_matrix(
    n_sets: int, rows: np.ndarray, items: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    span = slice(
        items.searchsorted(columns[0]), items.searchsorted(columns[-1], "right")
    )
    column_indices = columns.searchsorted(items[span])
    is_present = columns[column_indices] == items[span]
    matrix = np.zeros((n_sets, len(columns)), np.float32)
    matrix[rows[span][is_present], column_indices[is_present]] = 1
    return matrix
