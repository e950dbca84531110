"""Test scaling, K-Means, tier labels and PCA against brute-force reference implementations."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows, collect_queries_concurrently
from tillframe.functions.scores import tier_name, tier_rank
from tillframe.operators import features, geometry, kmeans, segmentation
from tillframe.operators.segmentation import PRESET_CENTRES, SegmentModel
from tillframe.runtime import create_literal_df
from tillframe.schemas import FEATURES, RFM
from tillframe.settings import Clustering


def _make_points_df(spark, coordinates):
    return create_literal_df(
        spark,
        np.array(coordinates, float).tolist(),
        ", ".join(f"{x} double" for x in FEATURES),
    )


def _customers(spark, values):
    return create_literal_df(
        spark, [(i, r, f, Decimal(m)) for i, (r, f, m) in enumerate(values)], RFM
    )


@pytest.fixture(scope="module")
def results(spark, small_folder) -> dict:
    fit_queries = (
        "job_segment",
        "robust_segments",
        "kmeans_stability",
        "kmeans_fit",
        "kmeans_refine",
    )
    return collect_queries_concurrently(
        spark, small_folder, *fit_queries, "pca_projection", "rfm_values"
    )


@pytest.fixture(scope="module")
def values(results) -> np.ndarray:
    return brute_force.rfm_matrix(results["rfm_values"])


@pytest.fixture(scope="module")
def settled_inertia(values) -> float:
    points = brute_force.features(values)
    centres, _ = brute_force.run_lloyd(points, PRESET_CENTRES)
    return (brute_force.pairwise_distances(points, centres).min(axis=1) ** 2).sum()


def _assert_valid_clusters(
    points: np.ndarray, labels: np.ndarray, k: int, max_inertia: float
) -> None:
    assert sorted(set(labels)) == list(range(k))
    nearest = brute_force.pairwise_distances(
        points, brute_force.cluster_means(points, labels)
    ).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.99
    assert brute_force.inertia(points, labels) <= max_inertia


def test_scalers_use_population_stddev_and_interpolated_quartiles(spark):
    customers_df = _customers(
        spark, [(recency, 3, "0.1") for recency in (0, 2, 10, 14)]
    )
    standard = features.fit_scaling(customers_df, "standard", log_transform=False)
    assert standard.offsets == (6.5, 3.0, 0.1)
    assert standard.scales == pytest.approx((5.722762, 1, 1))
    robust = features.fit_scaling(customers_df, "robust", log_transform=False)
    assert (robust.offsets, robust.scales) == ((6.0, 3.0, 0.1), (9.5, 1.0, 1.0))


def test_rejects_unknown_scaler(spark):
    with pytest.raises(ValueError, match="minmax"):
        features.fit_scaling(_customers(spark, []), "minmax")
    with pytest.raises(ValueError, match="minmax"):
        Clustering(scaler="minmax")


def test_assign_breaks_ties_by_lowest_cluster_id(spark):
    assert (
        kmeans.assign(
            _make_points_df(spark, [(0, 0, 0)]), [(9, 9, 9), (0, 1, 0), (-1, 0, 0)]
        )
        .first()
        .cluster
        == 1
    )


def test_empty_cluster_keeps_its_centre(spark):
    points_df = _make_points_df(spark, [(0, 0, 0), (2, 0, 0)])
    refined = kmeans.refine_centres(points_df, [(50, 50, 50), (0, 0, 0)])
    assert (refined.centres, refined.iterations) == (((50, 50, 50), (1, 0, 0)), 2)
    expected = [(0, 50.0, 50.0, 50.0, 0, 0.0), (1, 1.0, 0.0, 0.0, 2, 2.0)]
    assert_same_rows(kmeans.describe_centres(points_df, refined.centres), expected)


def test_fit_matches_mllib_cost_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    points = (
        rng.normal(size=(4000, 3)) * [1, 0.5, 0.3]
        + rng.normal(size=(6, 3))[rng.integers(0, 6, 4000)]
    )
    points_df = _make_points_df(spark, points)
    fitted = kmeans.fit(points_df.repartition(7), Clustering(k=5))
    assert np.allclose(
        fitted.centres, kmeans.fit(points_df.coalesce(1), Clustering(k=5)).centres
    )
    vectors_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(points_df)
    mllib_cost = KMeans(k=5, seed=1, maxIter=300).fit(vectors_df).summary.trainingCost
    assert (
        brute_force.pairwise_distances(points, fitted.centres).min(axis=1) ** 2
    ).sum() <= 1.005 * mllib_cost


def test_fit_selects_best_initialisation_after_all_converge(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = (
        rng.normal(size=(900, 3)) * 0.6
        + 1.5 * rng.normal(size=(9, 3))[rng.integers(0, 9, 900)]
    )
    original_seeds, inits = kmeans._seeds, []
    monkeypatch.setattr(
        kmeans, "_seeds", lambda *args: inits.extend(original_seeds(*args)) or inits
    )
    fitted = kmeans.fit(_make_points_df(spark, points), Clustering(k=5))

    def compute_inertia(centres) -> float:
        return brute_force.inertia(
            points, brute_force.pairwise_distances(points, centres).argmin(axis=1)
        )

    converged_centres = [brute_force.run_lloyd(points, init)[0] for init in inits]
    initially_best_centres = converged_centres[
        np.argmin([compute_inertia(init) for init in inits])
    ]
    assert len({str(init) for init in inits}) == 10
    assert compute_inertia(fitted.centres) == pytest.approx(
        min(map(compute_inertia, converged_centres))
    )
    assert compute_inertia(initially_best_centres) > 1.001 * compute_inertia(
        fitted.centres
    )


def test_seeds_are_sampled_by_weight_and_squared_distance():
    block = np.array([[0.0, 1, 2, -1], [0] * 4, [0] * 4])
    weights = np.array([9, 1, 1, 3])
    draws = [(np.zeros((1, 3)), geometry.derive_salt(i)) for i in range(4000)]
    samples = geometry.sample_distant_points(block, weights, draws)[:, 1]
    assert [(samples == x).mean() for x in block[0]] == pytest.approx(
        [0, 1 / 8, 4 / 8, 3 / 8], abs=0.025
    )


def test_executor_side_aggregation_does_not_change_fit(
    spark, as_on_a_cluster, monkeypatch
):
    points_df = _make_points_df(spark, [(i % 3 * 9, i / 50, 0) for i in range(30)])
    baseline = kmeans.fit(points_df, Clustering(k=3))
    monkeypatch.setattr(kmeans, "_MOST_PARTS_COLLECTED", 2)
    assert np.allclose(kmeans.fit(points_df, Clustering(k=3)).centres, baseline.centres)


def test_near_identical_points_get_separate_clusters(spark):
    points = [(0, 0, 0), (1e-6, 0, 0), (0, 1e-6, 0), (90, 90, 90)]
    assert sorted(kmeans.fit(_make_points_df(spark, points * 3)).sizes) == [3, 3, 3, 3]


def test_cluster_count_is_capped_by_distinct_points(spark):
    assert kmeans.fit(_make_points_df(spark, [(0.1, 0, 0), (0.7, 1, 1)] * 3)).sizes == (
        3,
        3,
    )
    assert kmeans.fit(_make_points_df(spark, [(0.1, 0.2, 0.3)])).centres == (
        (0.1, 0.2, 0.3),
    )
    assert kmeans.fit(_make_points_df(spark, [])).centres == ()


def test_tiers_fall_back_to_cluster_id_order_on_zero_variance(spark):
    customers_df = _customers(spark, [(90, 1, "0.1")] * 3 + [(1, 9, "0.1")])
    profile_df = segmentation.cluster_profile(
        customers_df.selectExpr("*", "CAST(frequency AS int) AS cluster")
    )
    labels_df = profile_df.select("cluster", "cluster_label", "value_score")
    assert_same_rows(labels_df, [(1, "Champions", None), (9, "Loyal", None)])


def test_tier_names_and_ranks_are_inverses(spark):
    name_col = tier_name(F.col("id").cast("int"))
    assert_same_rows(
        spark.range(1, 9).select(tier_rank(name_col), name_col),
        enumerate(brute_force.TIERS, start=1),
    )


def test_model_round_trips_through_table(spark):
    model = segmentation.build_preset_model(
        _customers(spark, [(300, 1, "5"), (1, 30, "9000")])
    )
    assert model.tiers == ("Loyal", None, "Champions", None)
    assert SegmentModel.from_table(model.to_table(spark)) == model


def test_model_built_from_empty_input_scores_no_rows(spark):
    model_df = segmentation.build_preset_model(_customers(spark, [])).to_table(spark)
    assert (
        SegmentModel.from_table(model_df)
        .score(_customers(spark, [(1, 1, "1")]))
        .collect()
        == []
    )


def test_refine_matches_lloyds_algorithm(results, values):
    points = brute_force.features(values)
    centres, iterations = brute_force.run_lloyd(points, PRESET_CENTRES)
    sq_distances = brute_force.pairwise_distances(points, centres) ** 2
    sq_errors = [
        sq_distances[sq_distances.argmin(axis=1) == cluster, cluster]
        for cluster in range(4)
    ]
    expected = [
        (i, *centres[i], len(sq_errors[i]), sq_errors[i].sum(), iterations)
        for i in range(4)
    ]
    assert_same_rows(results["kmeans_refine"], expected)


def test_fitted_centres_match_cluster_means(results, values, settled_inertia):
    rows = results["kmeans_fit"]
    points = brute_force.features(values)
    centres = [row[1:4] for row in rows]
    labels = brute_force.pairwise_distances(points, centres).argmin(axis=1)
    _assert_valid_clusters(points, labels, 4, 1.05 * settled_inertia)
    assert [row.customers for row in rows] == np.bincount(labels).tolist()
    assert np.allclose(centres, brute_force.cluster_means(points, labels), atol=0.02)
    assert sum(row.inertia for row in rows) == pytest.approx(
        brute_force.inertia(points, labels), rel=1e-3
    )


def test_robust_segments_produces_eight_valid_tiers(results, values):
    rows = results["robust_segments"]
    points = brute_force.features(values, "robust")
    labels = np.array([row.cluster for row in rows])
    preset_labels = brute_force.pairwise_distances(
        brute_force.features(values), PRESET_CENTRES
    ).argmin(axis=1)
    _assert_valid_clusters(
        points, labels, 8, brute_force.inertia(points, preset_labels)
    )
    assert [row.cluster_label for row in rows] == brute_force.tiers(values, labels)


def test_all_seeds_give_valid_tiers_and_first_matches_stored_segments(
    results, values, settled_inertia
):
    rows = results["kmeans_stability"]
    for column in ("tier_42", "tier_43", "tier_44"):
        tier_names = [row[column] for row in rows]
        labels = np.array([brute_force.TIERS.index(name) for name in tier_names])
        _assert_valid_clusters(
            brute_force.features(values), labels, 4, 1.05 * settled_inertia
        )
        assert tier_names == brute_force.tiers(values, labels)
    assert [row.stable for row in rows] == [len(set(row[1:4])) == 1 for row in rows]
    stored_rows = results["job_segment"]
    assert [row.cluster_label for row in stored_rows] == [row.tier_42 for row in rows]
    assert np.array_equal(brute_force.rfm_matrix(stored_rows), values)


def test_pca_projection_matches_numpy_svd(results, values):
    points = brute_force.features(values)
    _, sigma, components = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    components *= np.sign([max(component, key=abs) for component in components])[
        :, None
    ]
    rows = results["pca_projection"]
    assert np.allclose([(row.pc1, row.pc2) for row in rows], points @ components[:2].T)
    assert np.allclose(
        [(row.pc1_ratio, row.pc2_ratio) for row in rows],
        sigma[:2] ** 2 / (sigma**2).sum(),
    )


def test_pca_projection_handles_single_or_identical_points(spark):
    assert features.pca_projection(_make_points_df(spark, [(1, 2, 3)])).collect() == []
    projected_df = features.pca_projection(
        _make_points_df(spark, [(1, 2, 3)] * 2)
    ).drop(*FEATURES)
    assert_same_rows(projected_df, [(0.0, 0.0, None, None)] * 2)
