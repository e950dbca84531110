"""NumPy routines for the clustering operators, applied to one block of points at a time.

A block has one row per coordinate and one column per point.
"""

import numpy as np

_CHUNK_POINTS = 256
# Each sample holds a sampling key and three coordinates.
_DRAW_WIDTH = 4
# Round before hashing: the last digits of scaled features depend on summation order and must not affect sampling.
_IDENTITY_DECIMALS = 8


def squared_distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, with a row per point in ``some`` and a column per point in ``others``."""
    sq_distances = np.zeros((some.shape[1], others.shape[1]))
    for coords, other_coords in zip(some, others):
        diffs = np.subtract.outer(coords, other_coords)
        diffs *= diffs
        sq_distances += diffs
    return sq_distances


def compute_cluster_sums(
    block: np.ndarray, centres: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Sum the weights, weighted squared distances and weighted coordinates by nearest centre, one row per centre."""
    sq_distances = squared_distances(centres.T, block)
    labels = sq_distances.argmin(axis=0)
    terms = (np.ones(len(labels)), sq_distances.min(axis=0), *block)
    return np.column_stack(
        [np.bincount(labels, term * weights, len(centres)) for term in terms]
    )


def moved(centres: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return new centres and squared shifts from ``compute_cluster_sums`` output. Empty clusters keep their centre."""
    means = np.divide(
        sums[:, 2:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
    )
    return means, ((means - centres) ** 2).sum(axis=1)


def derive_salt(*seed_parts: int) -> np.uint64:
    """Derive a well-mixed 64-bit salt for one random draw."""
    return np.random.SeedSequence([abs(part) for part in seed_parts]).generate_state(
        1, np.uint64
    )[0]


def sample_distant_points(
    block: np.ndarray, weights: np.ndarray, draws: list[tuple[np.ndarray, np.uint64]]
) -> np.ndarray:
    """Sample one point per (centres, salt), proportionally to weight times squared distance to the nearest centre.

    Each point gets an exponentially distributed key with that rate, and each output row holds the smallest key
    and its point's coordinates. Randomness comes only from hashing the point and the salt, so the sample is
    independent of partitioning. A point that is already a centre gets an infinite key.
    """
    point_hashes = np.zeros(len(weights), np.uint64)
    for coordinate in block:
        point_hashes = _splitmix64(
            point_hashes ^ (coordinate.round(_IDENTITY_DECIMALS) + 0.0).view(np.uint64)
        )
    samples = []
    for centres, salt in draws:
        rates = weights * (
            squared_distances(centres.T, block).min(axis=0) if len(centres) else 1
        )
        exponentials = -np.log(((_splitmix64(point_hashes ^ salt) >> 12) + 0.5) / 2**52)
        keys = np.divide(
            exponentials, rates, out=np.full(len(rates), np.inf), where=rates > 0
        )
        samples.append([keys.min(), *block[:, keys.argmin()]])
    return np.array(samples)


def earlier_draws(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two flattened ``sample_distant_points`` results, keeping the sample with the smaller key per draw."""
    one = one.reshape(-1, _DRAW_WIDTH)
    other = other.reshape(-1, _DRAW_WIDTH)
    return np.where(one[:, :1] <= other[:, :1], one, other).ravel()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator (Steele et al. 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def distance_sums(
    some: np.ndarray,
    others: np.ndarray,
    own_weights: np.ndarray,
    other_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted sums of distances from each point in ``some`` to all ``others``, and vice versa.

    The last row of both blocks holds the variance of the members each point represents. Distances are
    materialised one chunk at a time and reused for both sums.
    """
    # One matrix product gives |x|^2 + |y|^2 - 2xy. Reducing the norms by more than its rounding error makes
    # the distance between equal points exactly 0 after clipping.
    own_norms, other_norms = (
        (block[:-1] ** 2).sum(axis=0) * (1 - 2e-15) + block[-1]
        for block in (some, others)
    )
    left = np.column_stack([*some[:-1], own_norms, np.ones(len(own_norms))])
    right = np.vstack([-2 * others[:-1], np.ones(len(other_norms)), other_norms])
    own_sums = np.zeros(len(own_norms))
    other_sums = np.zeros(len(other_norms))
    for col_slice in _chunk_slices(len(other_sums)):
        right_chunk = np.ascontiguousarray(right[:, col_slice])
        for row_slice in _chunk_slices(len(own_sums)):
            distances = left[row_slice] @ right_chunk
            if distances.min() < 0:
                np.maximum(distances, 0, out=distances)
            np.sqrt(distances, out=distances)
            own_sums[row_slice] += distances @ other_weights[col_slice]
            other_sums[col_slice] += own_weights[row_slice] @ distances
    return own_sums, other_sums


def get_provably_nearest_masks(
    block: np.ndarray, grids: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Return a mask per cluster of the points whose mean distance to it is provably lower than to any other.

    A cluster's grid has a column per cell: its weight, mean and variance. The mean distance to a cell's members
    is at least the distance to their mean and at most the root mean square, both by Jensen's inequality.
    """
    lower_bounds, upper_bounds = {}, {}
    for cluster, cells in grids.items():
        weights = cells[0] / cells[0].sum()
        sq_distances = squared_distances(block, cells[1:-1])
        lower_bounds[cluster], upper_bounds[cluster] = (
            np.sqrt(sq_distances) @ weights,
            np.sqrt(sq_distances + cells[-1]) @ weights,
        )
    return {
        cluster: upper
        < np.min(
            [lower_bounds[other] for other in grids if other != cluster],
            axis=0,
            initial=np.inf,
        )
        for cluster, upper in upper_bounds.items()
    }


def compute_silhouettes(
    sums: dict[int, np.ndarray], sizes: dict[int, float], cluster: int
) -> np.ndarray:
    """Compute silhouette scores in ``cluster`` from ``distance_sums`` to two or more clusters. Singletons score 0."""
    n_peers = sizes[cluster] - 1
    intra_dist = sums[cluster] / max(n_peers, 1)
    inter_dist = np.min(
        [sums[other] / sizes[other] for other in sums if other != cluster], axis=0
    )
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(intra_dist)),
        where=(n_peers > 0) & (max_dist > 0),
    )


def _chunk_slices(length: int) -> list[slice]:
    """Return slices small enough for their distance matrix to fit in the CPU cache."""
    return [
        slice(start, start + _CHUNK_POINTS) for start in range(0, length, _CHUNK_POINTS)
    ]
