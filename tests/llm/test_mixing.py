"""Tests for domain posteriors and for sampling rates whose expected token totals match the targets."""

import random

import numpy as np
import pytest

from tests.llm.helpers import sort_nulls_last, make_docs_df, random_text, table
from tillframe.llm import mixing, queries
from tillframe.llm.domains import DomainClassifier, fit_domain_classifier

LABELS_SCHEMA = "doc_id long, domain string"
LOW_CONFIDENCE_CLASSIFIER = DomainClassifier(
    ("a", "b"), [0.0, 0.0], {"x": [1.0, -1.0], "y": [-1.0, 1.0]}
)


def totals(rows, domains):
    return [
        sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        for domain in domains
    ]


def test_classifies_unseen_documents_and_mix_matches_target_weights(spark):
    rng = random.Random(9)
    labels = rng.choices(["code", "law", "web"], [1, 2, 7], k=1500)
    texts = [
        random_text(rng, 30)
        + " "
        + " ".join(f"{domain}{rng.randrange(8)}" for _ in range(4))
        for domain in labels
    ]
    docs = make_docs_df(spark, texts)
    classifier = fit_domain_classifier(
        docs,
        table(spark, list(enumerate(labels[:600])), LABELS_SCHEMA),
        max_documents=240,
    )
    rates_df = mixing.compute_mixing_rates(
        docs, classifier, {"code": 2, "law": 1, "web": 1}, total_tokens=30_000
    )
    rows = sort_nulls_last(rates_df)
    assert (
        np.mean(
            [
                row.posteriors[domain] > 0.5
                for row, domain in zip(rows[600:], labels[600:])
            ]
        )
        > 0.98
    )
    assert totals(rows, classifier.domains) == pytest.approx(
        [15_000, 7_500, 7_500], abs=30
    )
    sampled_labels = [
        labels[row.doc_id] for row in mixing.replicate_rows(rates_df).collect()
    ]
    proportions = [
        sampled_labels.count(domain) / len(sampled_labels)
        for domain in classifier.domains
    ]
    assert proportions == pytest.approx([0.5, 0.25, 0.25], abs=0.04)


def test_rates_account_for_soft_domain_memberships(spark):
    docs = make_docs_df(spark, ["x", "y"])
    rows = sort_nulls_last(
        mixing.compute_mixing_rates(
            docs,
            LOW_CONFIDENCE_CLASSIFIER,
            {"a": 0.7, "b": 0.3},
            total_tokens=2,
            tolerance=1e-5,
        )
    )
    memberships = [[row.posteriors[domain] for row in rows] for domain in "ab"]
    assert [row.rate for row in rows] == pytest.approx(
        np.linalg.solve(memberships, [1.4, 0.6]), abs=1e-3
    )


def test_rates_are_clipped_when_targets_are_infeasible(spark):
    rates_df = mixing.compute_mixing_rates(
        make_docs_df(spark, ["x", "y"]),
        LOW_CONFIDENCE_CLASSIFIER,
        {"a": 1},
        total_tokens=3,
        max_rate=2,
    )
    assert [(row.rate, row.copies) for row in sort_nulls_last(rates_df)] == [
        (2, 2),
        (0, 0),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "x " * 100_000),
        (4, "y y"),
        (4, "y y"),
        (None, "x"),
    ]
    docs = table(
        spark,
        [(*row, "own", "old") for row in rows],
        "doc_id long, text string, p string, rate string",
    )
    labels_df = table(
        spark, [(3, "a"), (4, "b"), (4, "c"), (1, None), (None, "d")], LABELS_SCHEMA
    )
    classifier = fit_domain_classifier(docs, labels_df)
    actual = sort_nulls_last(
        mixing.compute_mixing_rates(docs, classifier, {"a": 1, "unknown": 5})
    )
    assert classifier.domains == ("a", "b") and actual[3] == actual[4]
    assert [(row.n_tokens, row.p) for row in actual] == [
        (n_tokens, "own") for n_tokens in (0, 0, 100_000, 2, 2, 1)
    ]
    assert all(0 <= row.rate <= 4 for row in actual)
    assert (
        mixing.compute_mixing_rates(docs.limit(0), classifier, {"a": 1}).collect() == []
    )

    untrained_classifier = fit_domain_classifier(
        docs, table(spark, [(99, "a")], LABELS_SCHEMA)
    )
    assert {
        row.copies
        for row in mixing.compute_mixing_rates(
            docs, untrained_classifier, {"a": 1}
        ).collect()
    } == {1}


def test_query_matches_optimal_feasible_mix(spark, small_folder):
    rows = queries.document_mix(spark, small_folder).collect()
    weights = np.array(list(queries.MIX_WEIGHTS.values()))
    tokens = np.array(
        [
            [row.n_tokens * row[f"p_{domain}"] for domain in queries.MIX_WEIGHTS]
            for row in rows
        ]
    )
    available = tokens.sum(axis=0)
    targets = weights * available[0] / weights[0]
    best_rates = np.ones(len(rows))
    for _ in range(300):
        for i, doc_tokens in enumerate(tokens):
            best_rates[i] = np.clip(
                best_rates[i]
                - (doc_tokens / available)
                @ (best_rates @ tokens - targets)
                / (doc_tokens / available @ doc_tokens),
                0,
                4,
            )
    assert [row.rate for row in rows] @ tokens == pytest.approx(
        best_rates @ tokens, abs=0.003 * targets.sum()
    )
