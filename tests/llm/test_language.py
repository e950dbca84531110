"""Tests for held-out accuracy and calibration of language identification. Languages aa and bb are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.helpers import sort_nulls_last, make_docs_df, random_text, table
from tillframe.llm import language, queries
from tillframe.llm.language import TrainingConfig

SYLLABLES = {"aa": "ka lo mi ren tu sha", "bb": "ka lo zü ber öst ach"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(11)
    return [
        (random_text(rng, 20, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    rows = [*examples, (None, "cc"), ("123", "cc"), ("qqq", None)]
    return language.fit_language_model(
        table(spark, rows, LABELLED_SCHEMA), TrainingConfig(max_documents=40)
    )


def test_predicts_language_of_held_out_documents(spark, small_folder):
    docs = sort_nulls_last(queries.read_table(spark, small_folder, "documents"))
    predictions = sort_nulls_last(queries.document_languages(spark, small_folder))
    assert [row.held_out for row in predictions] == [
        zlib.crc32(b"%d" % doc.doc_id) % 4 == 2 for doc in docs
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc.lang
                for row, doc in zip(predictions, docs)
                if row.held_out
            ]
        )
        >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, examples, tmp_path):
    rows = [
        (i, text, "leak" if zlib.crc32(b"%d" % i) % 4 == 2 else lang)
        for i, (text, lang) in enumerate(examples)
    ]
    table(spark, rows, f"doc_id long, {LABELLED_SCHEMA}").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = sort_nulls_last(queries.document_languages(spark, str(tmp_path)))
    assert [row.lang_pred for row in predictions] == [lang for _, lang in examples]


def test_idf_includes_documents_outside_training_sample(model, examples):
    ngram_ids = np.concatenate(
        [model.training.gram_counts(text)[0] for text, _ in examples]
    )
    assert np.allclose(
        model.idf,
        1 + np.log(81 / (1 + np.bincount(ngram_ids, minlength=len(model.idf)))),
    )


def test_l1_penalty_zeroes_uninformative_feature_weights():
    vectors = [
        (np.array([i % 2, 2 + i % 13]), np.array([1.0, 0.2], np.float32))
        for i in range(260)
    ]
    weights = language.fit_ftrl(
        vectors, np.arange(260) % 2, 2, TrainingConfig(hash_bits=4, l1=0.5)
    )
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(12)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 + 34 ²",
        "ren tu sha " * 500 + "zü ber öst " * 50_000,
        "mi",
        "mi",
    ]
    rows = [(i, text, 7, "old") for i, text in enumerate(texts)]
    docs = table(spark, rows, "n int, text string, prediction int, score string")
    predictions = sort_nulls_last(language.identify_language(docs, model), "n")
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "bb",
        "aa",
        "aa",
    ]
    assert all(
        row.prediction == 7 and (row.score == 0 if row.n < 3 else 0.5 < row.score <= 1)
        for row in predictions
    )
    assert language.identify_language(docs.limit(0), model).collect() == []


def test_handles_tied_scores_and_empty_training_set(spark, model):
    zero_weight_model = language.LanguageModel(
        model.training, model.languages, model.idf, 0 * model.weights, 1.0
    )
    assert zero_weight_model.predict("anything") == ("aa", 0.5)
    untrained_model = language.fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert language.identify_language(
        make_docs_df(spark, ["text"]), untrained_model
    ).first()[2:] == ("und", 0.0)
