"""Tests for the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.helpers import (
    brute_force_components,
    sort_nulls_last,
    make_docs_df,
    random_text,
    table,
    split_words,
)
from tillframe.llm import jaccard_space, queries
from tillframe.llm.components import connected_components
from tillframe.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force_groups(texts, config):
    def get_shingles(text):
        words = split_words(text.encode().lower().decode())
        return {
            tuple(words[i : i + config.words])
            for i in range(max(len(words) - config.words, 0) + 1)
        } - {()}

    sets = [get_shingles(text) for text in texts]
    roots, degrees = brute_force_components(
        sets, lambda a, b: a and len(a & b) >= config.similarity * len(a | b)
    )
    return list(zip(range(len(texts)), map(len, sets), roots, degrees))


def make_mutation_chains(seed, sizes):
    """Generate chains of texts that diverge from a base text by one word edit at a time."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        chain = [random_text(rng, rng.randint(60, 120)).split()]
        while len(chain) < size:
            variant = list(rng.choice(chain[-4:]))
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = random_text(
                rng, rng.randint(0, 1)
            ).split()
            chain.append(variant)
        texts += map(" ".join, chain)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "likeness, task_documents",
    [(SimilarityConfig(), 1000), (SimilarityConfig(4, Fraction("0.85")), 12)],
)
def test_groups_and_degrees_match_brute_force(spark, likeness, task_documents):
    words = [f"w{i}" for i in range(100)]
    windows = [" ".join(words[start : start + 40]) for start in range(60)]
    prefixes = [" ".join(f"n{i}" for i in range(length)) for length in range(1, 30)]
    texts = (
        make_mutation_chains(4, [70, 20, 5, 2, 2, 1, 1])
        + windows
        + prefixes
        + ["Ab É", "aB\tÉ", "ab é", " "]
    )
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, texts), likeness, task_documents
    )
    assert list(map(tuple, sort_nulls_last(groups_df))) == brute_force_groups(
        texts, likeness
    )


def make_dense_clusters(seed):
    """Generate many variants of two base texts, from exact duplicates to some below the similarity threshold."""
    rng, texts = random.Random(seed), []
    for base_words in (random_text(rng, 250).split(), random_text(rng, 150).split()):
        for n_edits in [0, 0, *[1] * 30, *range(2, 12), *range(2, 7)]:
            edit_indices = set(rng.sample(range(len(base_words)), n_edits))
            texts.append(
                " ".join(
                    f"x{rng.random()}" if i in edit_indices else word
                    for i, word in enumerate(base_words)
                )
            )
    texts += texts[5:10]
    rng.shuffle(texts)
    return texts


def test_clusters_exceeding_task_size_match_brute_force(spark):
    texts = make_dense_clusters(11)
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, texts), task_documents=15
    )
    assert list(map(tuple, sort_nulls_last(groups_df))) == brute_force_groups(
        texts, SimilarityConfig()
    )


def test_clusters_exceeding_task_size_deduplicate_to_one_document_per_group(spark):
    texts = make_dense_clusters(12)
    deduped_df = drop_near_duplicates(make_docs_df(spark, texts), task_documents=15)
    assert [row.doc_id for row in sort_nulls_last(deduped_df)] == sorted(
        {root for _, _, root, _ in brute_force_groups(texts, SimilarityConfig())}
    )


def test_leaf_cells_cover_all_similar_pairs_and_prune_most_comparisons():
    sets = np.array(
        [
            jaccard_space.shingle_set(text.encode(), 4)
            for text in make_mutation_chains(5, [40] * 6)
        ],
        object,
    )
    is_similar = (
        np.divide(*jaccard_space.intersection_and_union_sizes(sets, sets)) >= 0.85
    )
    comparison_counts = np.zeros(is_similar.shape, int)
    for hosts, members in jaccard_space.iter_leaf_cells(
        sets, np.ones(len(sets), bool), 0.15
    ):
        comparison_counts[np.ix_(hosts, members)] += 1
    assert (comparison_counts[is_similar] == 1).all() and comparison_counts.mean() < 0.5


def test_handles_edge_case_rows(spark, as_on_a_cluster):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "a b"),
        (4, "a b"),
        (5, "A  b"),
        (6, long_text + " end"),
        (7, long_text),
    ]
    rows += [(None, "a b"), (None, "alone")]
    docs = table(
        spark,
        [(*row, "x") for row in rows],
        "doc_id long, text string, seniority string",
    )
    actual = sorted(map(tuple, find_near_duplicate_groups(docs).collect()), key=str)
    assert actual[:6] == [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 3),
        (4, 1, 4, 3),
        (5, 1, 4, 3),
    ]
    assert actual[6:] == [
        (6, 59_997, 6, 1),
        (7, 59_996, 6, 1),
        (None, 1, 4, 3),
        (None, 1, None, 0),
    ]
    deduped_rows = sort_nulls_last(drop_near_duplicates(docs))
    assert [(row.doc_id, row.seniority) for row in deduped_rows] == [
        (doc_id, "x") for doc_id in (1, 2, 3, 4, 6, None)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(6).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400))]
    roots = dict(
        connected_components(table(spark, edges, "node long, other long")).collect()
    )
    assert roots == dict.fromkeys(chain, 0) | dict.fromkeys(
        [999, *range(100, 400)], 100
    )


def test_query_matches_brute_force(spark, small_folder):
    texts = [
        row.text
        for row in sort_nulls_last(queries.read_table(spark, small_folder, "documents"))
    ]
    actual = sort_nulls_last(queries.similar_documents(spark, small_folder))
    assert list(map(tuple, actual)) == brute_force_groups(
        texts, SimilarityConfig(4, Fraction("0.85"))
    )
