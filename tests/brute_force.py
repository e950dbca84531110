"""Brute-force, single-machine reference implementations of the clustering and itemset mining steps."""

from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

TIERS = [
    "Champions",
    "Loyal",
    "Potential",
    "At Risk",
    "Hibernating",
    "Lost",
    "Segment 7",
    "Segment 8",
]


def rfm_matrix(rows: Sequence) -> np.ndarray:
    return np.array([[row.recency, row.frequency, float(row.monetary)] for row in rows])


def features(values: np.ndarray, scaler: str = "standard") -> np.ndarray:
    log_values = np.copysign(np.log(1 + np.abs(values)), values)
    if scaler == "standard":
        return (log_values - log_values.mean(axis=0)) / log_values.std(axis=0)
    q1, median, q3 = np.percentile(log_values, [25, 50, 75], axis=0)
    return (log_values - median) / (q3 - q1)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        points[:, None, :] - np.asarray(other_points)[None, :, :], axis=2
    )


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == cluster].var(axis=0).sum() * (labels == cluster).sum()
        for cluster in set(labels)
    )


def run_lloyd(points: np.ndarray, centroids: Sequence) -> tuple[np.ndarray, int]:
    """Run Lloyd's k-means algorithm and return the final centroids and the iteration count."""
    centroids = np.array(centroids, dtype=float)
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        prev_centroids = centroids.copy()
        centroids[np.unique(labels)] = cluster_means(points, labels)
        if ((centroids - prev_centroids) ** 2).sum() <= 1e-4:
            break
    return centroids, iteration


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for label, distances in zip(labels, pairwise_distances(points, points)):
        n_peers = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(n_peers, 1)
        b = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append((b - a) / max(a, b) if n_peers and max(a, b) else 0.0)
    return np.array(scores)


def tiers(values: np.ndarray, labels: np.ndarray) -> list[str]:
    """Return each customer's tier, based on the rank of their cluster's RFM score."""
    means = cluster_means(values, labels)
    scores = ((means - means.mean(axis=0)) / means.std(axis=0)) @ [-1, 1, 1]
    ranked_clusters = list(np.unique(labels)[np.argsort(-scores, kind="stable")])
    return [TIERS[ranked_clusters.index(cluster)] for cluster in labels]


def count_frequent_itemsets(
    baskets: Sequence[Iterable[str]], min_support: str
) -> dict[tuple[str, ...], int]:
    """Return the number of baskets containing each frequent itemset."""
    transactions = [sorted(set(basket)) for basket in baskets]
    counts = Counter(
        itemset
        for items in transactions
        for size in range(len(items))
        for itemset in combinations(items, size + 1)
    )
    return {
        itemset: freq
        for itemset, freq in counts.items()
        if freq >= Fraction(min_support) * len(baskets)
    }
