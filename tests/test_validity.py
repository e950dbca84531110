"""Tests for cluster quality metrics and cluster count selection."""

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, collect_queries_concurrently
from tillframe.operators import geometry, kmeans, silhouette, validity
from tillframe.runtime import create_literal_df
from tillframe.schemas import FEATURES


def _make_clustered_df(spark, points, labels):
    rows = [(*map(float, point), int(label)) for point, label in zip(points, labels)]
    return create_literal_df(
        spark,
        rows,
        ", ".join([*[f"{name} double" for name in FEATURES], "cluster int"]),
    )


def _make_1d_clusters_df(spark, *clusters):
    labelled_points = [
        ((x, 0, 0), label) for label, members in enumerate(clusters) for x in members
    ]
    return _make_clustered_df(spark, *zip(*labelled_points))


def _expected_silhouettes(points, labels):
    scores = brute_force.silhouette_scores(points, labels)
    return [
        (c, (labels == c).sum(), scores[labels == c].mean(), scores.mean())
        for c in sorted(set(labels))
    ]


def test_quality_metrics_for_four_points(spark):
    clustered_df = _make_1d_clusters_df(spark, [0, 2], [10, 14])
    assert_same_rows(
        validity.cluster_quality(clustered_df), [(4, 2, 50.0, 10.0, 3 / 11, 24.2)]
    )
    assert silhouette.compute_exact_silhouette(
        clustered_df
    ).first().overall_silhouette == pytest.approx(0.720299, abs=1e-6)


def test_undefined_metrics_are_null(spark):
    def compute_metrics(*clusters):
        return tuple(
            validity.cluster_quality(_make_1d_clusters_df(spark, *clusters)).first()[
                -3:
            ]
        )

    assert compute_metrics([0, 2]) == (2.0, None, None)
    assert compute_metrics([0], [2]) == (0.0, None, None)
    assert compute_metrics([0.1] * 3, [0.7] * 3) == (0.0, 0.0, None)
    assert_same_rows(
        silhouette.compute_exact_silhouette(_make_1d_clusters_df(spark, [0, 2])),
        [(0, 2, None, None)],
    )


def test_coincident_clusters_have_zero_silhouette(spark):
    scores_df = silhouette.compute_exact_silhouette(
        _make_1d_clusters_df(spark, [0.7] * 2, [0.7] * 2, [9.1])
    )
    assert {row.silhouette for row in scores_df.collect()} == {0.0}


@pytest.mark.parametrize("block_size", [40, 10_000])
def test_exact_silhouette_across_blocks(spark, as_on_a_cluster, block_size):
    points = np.random.default_rng(4).normal(size=(600, 3)).round(1)
    points[:200] = points[0]
    labels = np.append((points[:-1, 0] > 0) + 2 * (points[:-1, 1] > 1), 7)
    scores_df = silhouette.compute_exact_silhouette(
        _make_clustered_df(spark, points, labels), block_size=block_size
    )
    assert_same_rows(scores_df, _expected_silhouettes(points, labels))


@pytest.mark.parametrize("sizes", [(150, 150), (150, 100, 99)])
def test_block_pairs_are_compared_only_once(spark, monkeypatch, sizes):
    distance_count = spark.sparkContext.accumulator(0)
    original_distance_sums = geometry.distance_sums

    def count_distances(left, right, *weights):
        distance_count.add(left.shape[1] * right.shape[1])
        return original_distance_sums(left, right, *weights)

    monkeypatch.setattr(geometry, "distance_sums", count_distances)
    points = np.random.default_rng(7).normal(size=(sum(sizes), 3))
    labels = np.arange(len(sizes)).repeat(sizes)
    scores_df = silhouette.compute_exact_silhouette(
        _make_clustered_df(spark, points, labels), block_size=50
    )
    assert_same_rows(scores_df, _expected_silhouettes(points, labels))
    assert 0.5 < distance_count.value / len(points) ** 2 < 0.6


def test_exact_silhouette_prunes_distant_cluster_pairs(spark, monkeypatch):
    distance_count = spark.sparkContext.accumulator(0)
    original_distance_sums = geometry.distance_sums

    def count_distances(left, right, *weights):
        distance_count.add(left.shape[1] * right.shape[1])
        return original_distance_sums(left, right, *weights)

    monkeypatch.setattr(geometry, "distance_sums", count_distances)
    centres = np.array([(0, 0, 0), (3, 0, 0), (0, 20, 0), (3, 20, 0)])
    labels = np.arange(4).repeat(150)
    points = centres[labels] + np.random.default_rng(9).normal(size=(len(labels), 3))
    scores_df = silhouette.compute_exact_silhouette(
        _make_clustered_df(spark, points, labels), block_size=50
    )
    assert_same_rows(scores_df, _expected_silhouettes(points, labels))
    assert distance_count.value / len(points) ** 2 < 0.3


def test_exact_silhouette_handles_near_ties_duplicates_and_null_cluster(spark):
    points = np.random.default_rng(10).standard_t(3, (900, 3)).round(1)
    points[:150] = points[0]
    labels = np.append((points[:-1] > 0) @ [1, 2, 4], 8)
    clustered_df = _make_clustered_df(spark, points, labels).replace(3, None, "cluster")
    scores_df = silhouette.compute_exact_silhouette(clustered_df, block_size=30).fillna(
        3, "cluster"
    )
    assert np.allclose(
        sorted(scores_df.collect()),
        _expected_silhouettes(points, labels),
        rtol=0,
        atol=1e-12,
    )


def test_no_cluster_is_provably_nearest_when_bounds_overlap():
    # Cluster 0 has points at -5 and 5: its centroid is closer to the origin than the singleton at 3, but its points are not.
    grids = {0: np.array([[2.0, 0, 0, 0, 25]]).T, 1: np.array([[1.0, 3, 0, 0, 0]]).T}
    nearest_masks = geometry.get_provably_nearest_masks(
        np.array([(0.0, 0, 0), (4, 0, 0), (-20, 0, 0)]).T, grids
    )
    assert (nearest_masks[0].tolist(), nearest_masks[1].tolist()) == (
        [False, False, True],
        [False, True, False],
    )


def test_exact_silhouette_plan_has_no_nested_loop_join(spark):
    scores_df = silhouette.compute_exact_silhouette(
        _make_1d_clusters_df(spark, [0, 2], [10, 14])
    )
    assert (
        "NestedLoopJoin"
        not in scores_df._jdf.queryExecution().executedPlan().toString()
    )


def test_exact_silhouette_returns_no_rows_for_empty_input(spark):
    assert (
        silhouette.compute_exact_silhouette(_make_clustered_df(spark, [], [])).collect()
        == []
    )


def test_groups_are_scored_independently_with_empty_blocks_and_null_key(spark):
    points = np.random.default_rng(8).normal(size=(12, 3))
    labels_by_k = {None: np.arange(12) % 2, 3: np.arange(12) % 3}
    null_k_df, k3_df = (
        _make_clustered_df(spark, points, labels).selectExpr(
            f"CAST({k or 'NULL'} AS int) AS k", "*"
        )
        for k, labels in labels_by_k.items()
    )
    scores_df = silhouette.compute_exact_silhouette(
        null_k_df.union(k3_df), ["k"], block_size=1
    )
    assert_same_rows(
        scores_df,
        [
            (k, *row)
            for k, labels in labels_by_k.items()
            for row in _expected_silhouettes(points, labels)
        ],
    )


@pytest.mark.parametrize(
    "shape", ["overlapping", "heavy tails", "tiny beside wide", "core with an outlier"]
)
def test_approx_silhouette_is_within_tolerance(spark, shape):
    rng = np.random.default_rng(5)
    points = (
        rng.standard_t(2, (2000, 3))
        if shape == "heavy tails"
        else rng.normal(size=(2000, 3))
    )
    labels = (points[:, 0] > 0) + 2 * (points[:, 1] > 0.5)
    if shape == "tiny beside wide":
        points[labels < 2] *= 0.001
    if shape == "core with an outlier":
        points[0] *= 300
    estimated = sorted(
        silhouette.approx_silhouette(
            _make_clustered_df(spark, points, labels)
        ).collect()
    )
    assert np.allclose(
        estimated, _expected_silhouettes(points, labels), rtol=0, atol=0.015
    )


def test_approx_silhouette_of_preset_clusters_is_within_tolerance(
    spark, awkward_folder
):
    exact, estimated = collect_queries_concurrently(
        spark, awkward_folder, "cluster_silhouette", "approx_silhouette"
    ).values()
    assert np.allclose(estimated, exact, rtol=0, atol=0.01)


def test_recommends_true_cluster_count_for_synthetic_data(spark):
    true_centres = np.array(
        [(0, 0, 0), (4, 0, 0), (0, 4, 0), (0, 0, 4), (4, 4, 4)]
    ).repeat(60, axis=0)
    points = true_centres + np.random.default_rng(6).normal(
        scale=0.4, size=true_centres.shape
    )
    points_df = _make_clustered_df(spark, points, [0] * len(points)).drop("cluster")
    fits = kmeans.fit_each_k(points_df, range(2, 9))
    candidates = validity.recommend_cluster_count(
        validity.compare_cluster_counts(points_df, fits)
    ).collect()
    assert [row.k for row in candidates if row.recommended] == [5]
    for row in candidates:
        labels = brute_force.pairwise_distances(points, fits[row.k].centres).argmin(
            axis=1
        )
        assert row.inertia == pytest.approx(brute_force.inertia(points, labels))
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_scores(points, labels).mean(), abs=0.01
        )


def test_compares_only_k_below_distinct_point_count(spark):
    points_df = _make_1d_clusters_df(spark, [0, 0, 1, 5, 9]).drop("cluster")
    comparison_df = validity.compare_cluster_counts(
        points_df, kmeans.fit_each_k(points_df, [2, 3, 4, 5])
    )
    assert sorted(row.k for row in comparison_df.collect()) == [2, 3]


def test_cluster_study_is_consistent_and_matches_recommendation_metrics(
    spark, small_folder
):
    results = collect_queries_concurrently(
        spark, small_folder, "job_cluster_study", "choose_cluster_count", "rfm_values"
    )
    study = results["job_cluster_study"]
    n = len(results["rfm_values"])
    assert [row.k for row in study] == list(range(2, 11))
    assert [row.k for row in study if row.chosen] == [4]
    assert [row for row in study if row.best_silhouette] == [
        max(study, key=lambda row: row.silhouette)
    ]
    for previous_inertia, row in zip([3 * n] + [row.inertia for row in study], study):
        assert 0 < row.inertia < previous_inertia
        assert row.calinski_harabasz == pytest.approx(
            (3 * n - row.inertia) / (row.k - 1) / row.inertia * (n - row.k)
        )

    candidates = results["choose_cluster_count"]
    assert_same_rows([row[:5] for row in candidates], [row[:5] for row in study])
    (recommended,) = [row for row in candidates if row.recommended]
    assert recommended == max(
        (row for row in candidates if row.usable), key=lambda row: row.score
    )
