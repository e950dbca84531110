"""Tests for the corpus pipeline stages, from raw documents to token IDs."""

import random

import pytest

import corpus_pipeline
from tests.llm.helpers import sort_nulls_last, random_text, table
from tillframe.llm import tokenizer
from tillframe.llm.vocabulary import Vocabulary

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write(spark, folder, documents, labels):
    table(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(10)
    clean_texts = {
        doc_id: random_text(rng, 30_000 if doc_id == 50 else 150)
        for doc_id in range(100)
    }
    # The insult is synthetic test data.
    toxic_texts = {
        doc_id: random_text(rng, 150) + " nitwit" for doc_id in range(100, 140)
    }
    texts = (
        clean_texts
        | toxic_texts
        | {doc_id: f"Share this page\n{clean_texts[doc_id]}" for doc_id in range(12)}
    )
    texts |= {
        200: clean_texts[20] + " more",
        201: clean_texts[21],
        202: None,
        203: "",
        204: "12 34",
        205: "share this page",
    }
    documents = [
        (doc_id, text, "xx" if doc_id % 9 else None, None, None, "extra")
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic_texts)) for doc_id in range(0, 140, 2)
    ] + [(1, None, None)]
    result_df = corpus_pipeline.run(
        spark, write(spark, tmp_path, documents + documents[30:33], labels)
    )

    rows = sort_nulls_last(tokenizer.decode(result_df, Vocabulary()))
    assert [(row.doc_id, row.text, row.n_chars, row.lang) for row in rows[:100]] == [
        (doc_id, text, len(text), "xx") for doc_id, text in clean_texts.items()
    ]
    assert {row.doc_id for row in rows[100:]} <= set(toxic_texts) and len(rows) < 112


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, None]),
        ("line_dedup", [3, 3, 4, None]),
        ("jaccard_join", [1, 2, 3, 4, None]),
        ("mixing", [1, 2, 3, 3, 4, None]),
        ("sentencepiece", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    texts = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(random.Random(17), 30_000)),
        (None, "no id"),
    ]
    docs_df = table(
        spark,
        [(doc_id, text, doc_id and "xx", None, None, "x") for doc_id, text in texts],
        DOCUMENTS_SCHEMA,
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write(spark, tmp_path, [], [(3, 1, 0), (None, 0, 1)])
    )
    assert [row.doc_id for row in sort_nulls_last(result_df)] == kept
    assert (
        name == "sentencepiece"
        or tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).collect() == []
