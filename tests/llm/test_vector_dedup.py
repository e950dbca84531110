"""Test the pivot-permutation index against brute-force pairwise cosine similarity."""

import numpy as np

from tests.llm.helpers import brute_force_components, sort_nulls_last, table
from tillframe.llm import queries
from tillframe.llm.vector_dedup import PivotIndexConfig, find_near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(7)
    base = l2_normalise(rng.normal(size=(2500, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:2000], 0.9501),
            rotate_vectors(rng, base[2000:], 0.9499),
        ]
    )
    actual = sort_nulls_last(
        find_near_duplicate_vectors(
            table(spark, list(enumerate(vectors.tolist())), SCHEMA)
        ),
        "vec_id",
    )
    assert (
        sum(
            row.component_id == row.vec_id - 2500 and row.n_links == 1
            for row in actual[2500:4500]
        )
        >= 0.97 * 2000
    )
    assert all(row.kept and not row.n_links for row in actual[4500:])


def test_splitting_long_posting_lists_preserves_results(spark):
    rng = np.random.default_rng(8)
    base = l2_normalise(rng.normal(size=(300, 32)))
    vectors = np.vstack([base, rotate_vectors(rng, base[[0] * 60], 0.974)])
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    baseline = sort_nulls_last(find_near_duplicate_vectors(vectors_df), "vec_id")
    assert (
        sort_nulls_last(
            find_near_duplicate_vectors(
                vectors_df, index=PivotIndexConfig(task_vectors=25)
            ),
            "vec_id",
        )
        == baseline
    )
    assert {row.component_id for row in baseline[300:]} == {0} and baseline[
        0
    ].n_links == 60


def test_component_exceeding_task_limit_has_exact_link_counts(spark):
    rng = np.random.default_rng(9)
    base = l2_normalise(rng.normal(size=(120, 32)))
    near_identical = rotate_vectors(rng, base[[0] * 80], 0.995)
    borderline = rotate_vectors(rng, base[[0] * 15], 0.956)
    vectors = np.vstack([base, near_identical, near_identical[:5], borderline]).astype(
        np.float32
    )
    extra_dim_row = (len(vectors), [*vectors[0].tolist(), 0.0])
    vectors_df = table(spark, [*enumerate(vectors.tolist()), extra_dim_row], SCHEMA)
    *actual, extra_dim_result = sort_nulls_last(
        find_near_duplicate_vectors(
            vectors_df, index=PivotIndexConfig(task_vectors=25)
        ),
        "vec_id",
    )
    component_ids, link_counts = brute_force_components(
        l2_normalise(vectors.astype(float)), lambda a, b: a @ b >= 0.95
    )
    assert [(row.component_id, row.n_links) for row in actual] == list(
        zip(component_ids, link_counts)
    )
    assert extra_dim_result.kept and not extra_dim_result.n_links


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows.append((None, [2.0, 4.1]))
    vectors_df = table(
        spark,
        [(*row, 1) for row in rows],
        "vec_id long, embedding array<double>, node int",
    )
    actual = list(
        map(tuple, sort_nulls_last(find_near_duplicate_vectors(vectors_df), "vec_id"))
    )
    assert actual[:12] == [(i, 0, i, True) for i in range(12)]
    assert actual[12:] == [(20, 3, 20, True)] * 2 + [
        (21, 3, 20, False),
        (22, 0, 22, True),
        (None, 3, 20, False),
    ]
    assert find_near_duplicate_vectors(vectors_df.where("vec_id = 0")).collect() == [
        (0, 0, 0, True)
    ]
    assert find_near_duplicate_vectors(vectors_df.limit(0)).collect() == []


def test_query_matches_brute_force(spark, small_folder):
    input_rows = sort_nulls_last(
        queries.read_table(spark, small_folder, "embeddings"), "vec_id"
    )
    component_ids, link_counts = brute_force_components(
        l2_normalise(np.array([row.embedding for row in input_rows])),
        lambda a, b: a @ b >= 0.95,
    )
    actual = sort_nulls_last(queries.similar_embeddings(spark, small_folder), "vec_id")
    assert [(row.component_id, row.n_links) for row in actual] == list(
        zip(component_ids, link_counts)
    )
