"""Euclidean K-Means with restarts, on the three customer features.

MLlib executes one run at a time, so comparing nine values of k with ten runs each would scan all
customers thousands of times. Here all runs of all fits share the same passes over the data: one per centre
for k-means++ initialisation (Arthur and Vassilvitskii 2007), then one per iteration of Lloyd's algorithm.
The best run is selected only after all runs have finished.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.operators import geometry
from tillframe.runtime import checkpoint, create_literal_df, register_pickle_by_value
from tillframe.schemas import FEATURES, MEASURES
from tillframe.settings import Clustering

register_pickle_by_value(geometry.__name__)

Centres = Sequence[Sequence[float]]

# Above this many partitions, partial results are merged on the executors before being collected to the driver.
_MOST_PARTS_COLLECTED = 256


@dataclass(frozen=True)
class Fit:
    """Fitted centres in scaled units, indexed by cluster ID, and the number of iterations run.

    ``sizes`` and ``inertia`` describe the clusters of the last iteration. The centres are those clusters' means.
    """

    centres: tuple[tuple[float, ...], ...]
    sizes: tuple[int, ...]
    inertia: float
    iterations: int


def nearest_centre(centres: Centres) -> Column:
    """Return a struct of the nearest centre's ``squared_distance`` and ``cluster``, breaking ties by lowest ID."""
    if not centres:
        return F.lit(None).cast("struct<squared_distance: double, cluster: int>")
    candidates = []
    for cluster, centre in enumerate(centres):
        diffs = [
            f"({name} - {float(value)!r}D)"
            for name, value in zip(FEATURES, centre, strict=True)
        ]
        sq_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(
            f"struct({sq_distance} AS squared_distance, {cluster} AS cluster)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def assign(points_df: DataFrame, centres: Centres) -> DataFrame:
    """Add the ID of the nearest centre as ``cluster``, without a join or shuffle."""
    return points_df.withColumn("cluster", nearest_centre(centres)["cluster"])


def describe_centres(points_df: DataFrame, centres: Centres) -> DataFrame:
    """Return one row per centre, with the number of ``customers`` assigned to it and their ``inertia``."""
    schema = ", ".join(["cluster int", *[f"{name}_centre double" for name in MEASURES]])
    centre_rows = [
        (cluster, *map(float, centre)) for cluster, centre in enumerate(centres)
    ]
    stats_df = (
        points_df.select(nearest_centre(centres).alias("nearest"))
        .groupBy("nearest.cluster")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("sum(nearest.squared_distance) AS inertia"),
        )
    )
    return (
        create_literal_df(points_df.sparkSession, centre_rows, schema)
        .join(stats_df, "cluster", "left")
        .fillna(0)
    )


def refine_centres(
    points_df: DataFrame, centres: Centres, clustering: Clustering = Clustering()
) -> Fit:
    """Run Lloyd's algorithm from the given centres. Empty clusters keep their centre."""
    with _cache_points(
        points_df.select(*FEATURES, F.lit(1).alias("weight"))
    ) as cached_points:
        (result,) = _run_lloyd_iterations(cached_points, [centres], clustering)
    return result


def fit(points_df: DataFrame, clustering: Clustering = Clustering()) -> Fit:
    """Fit K-Means and return the best run. It has fewer than k centres only with fewer than k distinct points."""
    (result,) = fit_many(points_df, [(clustering.k, clustering.seed)], clustering)
    return result


def fit_each_k(
    points_df: DataFrame, k_values: Iterable[int], clustering: Clustering = Clustering()
) -> dict[int, Fit]:
    """Fit K-Means for each distinct k in ``k_values``."""
    sorted_ks = sorted(set(k_values))
    return dict(
        zip(
            sorted_ks,
            fit_many(points_df, [(k, clustering.seed) for k in sorted_ks], clustering),
        )
    )


def fit_many(
    points_df: DataFrame,
    trials: Sequence[tuple[int, int]],
    clustering: Clustering = Clustering(),
) -> list[Fit]:
    """Fit K-Means for each (k, seed) in shared passes. Each trial's result is independent of the others.

    ``points_df`` is read several times, so it should come from a stored table or a checkpoint.
    """
    with _cache_points(
        checkpoint(points_df.groupBy(*FEATURES).agg(F.expr("count(*) AS weight")))
    ) as cached_points:
        initial_centres = _seeds(
            cached_points,
            [(k, seed, run) for k, seed in trials for run in range(clustering.starts)],
        )
        if not any(initial_centres):
            return [Fit((), (), 0.0, 0) for _ in trials]
        results_by_trial = batched(
            _run_lloyd_iterations(cached_points, initial_centres, clustering),
            clustering.starts,
        )
    best_results = [
        min(results, key=_comparable_inertia) for results in results_by_trial
    ]
    return [
        _reseed_empty_clusters(points_df, result, k, clustering)
        for result, (k, _) in zip(best_results, trials)
    ]


@dataclass(frozen=True)
class _Cloud:
    """Cached points, each with a ``weight`` equal to the number of customers it represents."""

    rows: DataFrame
    tasks: int

    def summarise(
        self,
        map_func: Callable[..., np.ndarray],
        reduce_func: Callable[..., np.ndarray],
    ) -> np.ndarray | None:
        """Map blocks of points and weights to flat summaries and reduce them in one pass. Return None if empty."""

        def reduce_summaries(
            summaries: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            if (first := next(summaries, None)) is not None:
                yield pa.record_batch(
                    {"summary": [reduce(reduce_func, summaries, first).tobytes()]}
                )

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                np.array([column.to_numpy() for column in batch.columns])
                for batch in batches
            )
            return reduce_summaries(map_func(block[:-1], block[-1]) for block in blocks)

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_summaries(
                np.frombuffer(partial.as_py())
                for batch in batches
                for partial in batch["summary"]
            )

        partials_df = self.rows.mapInArrow(summarise_partition, "summary binary")
        if self.tasks > _MOST_PARTS_COLLECTED:
            partials_df = partials_df.repartition(_MOST_PARTS_COLLECTED).mapInArrow(
                merge_partials, "summary binary"
            )
        summaries = [np.frombuffer(row.summary) for row in partials_df.collect()]
        return reduce(reduce_func, summaries) if summaries else None


@contextmanager
def _cache_points(weighted: DataFrame) -> Iterator[_Cloud]:
    weighted.persist()
    try:
        yield _Cloud(weighted, weighted.rdd.getNumPartitions())
    finally:
        weighted.unpersist()


def _seeds(cloud: _Cloud, starts: Sequence[tuple[int, int, int]]) -> list[Centres]:
    """Select k-means++ initial centres for each (k, seed, run index), capped by the number of distinct points."""
    initial_centres: list[list[list[float]]] = [[] for _ in starts]
    for centre_index in range(max(k for k, _, _ in starts)):
        active_runs = [
            run
            for run, (k, _, _) in enumerate(starts)
            if len(initial_centres[run]) == centre_index < k
        ]
        draws = [
            (
                np.array(initial_centres[run]),
                geometry.derive_salt(*starts[run], centre_index),
            )
            for run in active_runs
        ]

        def sample_block(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return geometry.sample_distant_points(block, weights, draws).ravel()

        samples = (
            cloud.summarise(sample_block, geometry.earlier_draws)
            if active_runs
            else None
        )
        if samples is None:
            break
        for run, (sampling_key, *point) in zip(
            active_runs, samples.reshape(len(active_runs), -1).tolist()
        ):
            if sampling_key < np.inf:
                initial_centres[run].append(point)
    return [sorted(centres) for centres in initial_centres]


def _comparable_inertia(fitted: Fit) -> float:
    """Round the inertia to remove floating-point noise that depends on task completion order."""
    return float(f"{fitted.inertia:.9e}")


def _run_lloyd_iterations(
    cloud: _Cloud, starts: Sequence[Centres], clustering: Clustering
) -> list[Fit]:
    """Run Lloyd's algorithm from each set of initial centres, sharing one pass per iteration across active runs."""
    active_centres = {
        run: np.array(centres, dtype=float) for run, centres in enumerate(starts)
    }
    results, iteration = {}, 0
    while active_centres:
        iteration += 1
        for run, sums in zip(
            list(active_centres),
            _aggregate_cluster_sums(cloud, list(active_centres.values())),
        ):
            active_centres[run], squared_shifts = geometry.moved(
                active_centres[run], sums
            )
            if (
                squared_shifts.sum() <= clustering.tolerance
                or iteration == clustering.max_iterations
            ):
                sizes, squared_distances = sums[:, 0], sums[:, 1]
                inertia = max(
                    0.0, float(squared_distances.sum() - sizes @ squared_shifts)
                )
                centres = tuple(map(tuple, active_centres.pop(run).tolist()))
                results[run] = Fit(centres, tuple(map(int, sizes)), inertia, iteration)
    return [results[run] for run in range(len(starts))]


def _aggregate_cluster_sums(
    cloud: _Cloud, centre_sets: list[np.ndarray]
) -> list[np.ndarray]:
    """Aggregate ``geometry.compute_cluster_sums`` over all points for several sets of centres in one Spark job."""
    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    shape = (end_offsets[-1], 2 + len(FEATURES))

    def sum_block(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                geometry.compute_cluster_sums(block, centres, weights)
                for centres in centre_sets
            ]
        ).ravel()

    totals = cloud.summarise(sum_block, np.add)
    return np.split(
        np.zeros(shape) if totals is None else totals.reshape(shape), end_offsets[:-1]
    )


def _reseed_empty_clusters(
    points_df: DataFrame, fitted: Fit, k: int, clustering: Clustering
) -> Fit:
    """Reseed each empty cluster with the point farthest from its nearest centre, then refit.

    Stop once k clusters are non-empty or every distinct point has its own centre.
    """
    for _ in range(2 * k):
        used_centres = [
            centre for centre, size in zip(fitted.centres, fitted.sizes) if size
        ]
        if len(used_centres) == k or len(used_centres) == count_distinct_points(
            points_df, up_to=k
        ):
            break
        farthest_point = points_df.orderBy(
            nearest_centre(used_centres)["squared_distance"].desc(), *FEATURES
        ).first()
        fitted = refine_centres(
            points_df, [*used_centres, tuple(farthest_point)], clustering
        )
    return fitted


def count_distinct_points(points_df: DataFrame, up_to: int) -> int:
    """Return the number of distinct points, capped at ``up_to``."""
    return len(points_df.select(*FEATURES).distinct().take(up_to))
