"""Test quality signals against reference counts, and the label model against known accuracies and labels."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import (
    sort_nulls_last,
    make_docs_df,
    random_text,
    table,
    split_words,
)
from tillframe.llm import quality, queries


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_counts(spark):
    rng = random.Random(13)
    texts = [
        "".join(rng.choices("aab😀#   \n\n\t\x0b\r\xa0", k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    texts += [None, "a a a", "a a a a", "x " * 50_000, random_text(rng, 50_000)]
    signals = sort_nulls_last(quality.compute_text_signals(make_docs_df(spark, texts)))
    assert [row[1:6] for row in signals] == list(map(plain_counts, texts))


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(14)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.9]
    true_labels = rng.choice([-1, 1], size=(8000, 1))
    votes = (
        true_labels
        * np.where(rng.random((8000, 5)) < accuracies, 1, -1)
        * (rng.random((8000, 5)) < 0.7)
    )
    model = quality.LabelModel.fit(
        table(spark, [(row,) for row in votes.tolist()], "votes array<int>"), 5
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)


def test_handles_edge_case_rows_and_tolerates_one_failed_rule(spark):
    text_with_symbols = random_text(random.Random(15), 100) + " $$$" * 4
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (None, text_with_symbols, "x"),
        (None, text_with_symbols, None),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, words string")
    actual = sort_nulls_last(quality.assess_quality(docs_df))
    assert [(row.p_good, row.is_good) for row in actual[:2]] == [(0.5, False)] * 2
    assert (
        actual[2] == actual[3] and actual[2].votes.count(-1) == 1 and actual[2].is_good
    )
    assert quality.assess_quality(docs_df.limit(0)).collect() == []


def test_predictions_match_holdout_labels(spark, small_folder):
    labels_df = queries.read_table(spark, small_folder, "labels")
    rows = (
        queries.document_quality(spark, small_folder)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert not any(
        row.kept
        for row in rows
        if row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
    )
    assert (
        np.mean([row.kept == row.quality for row in rows if row.n_words >= 50]) >= 0.97
    )
