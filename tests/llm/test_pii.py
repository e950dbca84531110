"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import sort_nulls_last, make_docs_df, table
from tillframe.llm import boosting, pii, queries
from tillframe.llm.pii_examples import generate_synthetic_examples


def digits(value):
    return [int(d) for d in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_reference_spans(text):
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_synthetic_examples(spark))


def test_certain_spans_match_reference_patterns(spark, model):
    rng = random.Random(1)
    fragments = [
        "a@b.cc",
        "_x@y.z",
        "1.2.3.4",
        "0255.1.1.",
        "256",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    fragments += "@.-+ \n😀é7"
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(400)]
    for text, row in zip(
        texts,
        sort_nulls_last(pii.find_personal_data(make_docs_df(spark, texts), model)),
    ):
        assert [
            tuple(span[:3]) for span in row.spans if span.certain
        ] == find_reference_spans(text), text


def test_redacts_ambiguous_spans_based_on_context(spark, model):
    cases = {
        f'😀 set token = "{"9f3a" * 10}" now': '😀 set token = "[SECRET]" now',
        "please call 415-555-0134 today": "please call [LOCAL_PHONE] today",
        "or +1 (415) 555-0134 then": "or [PHONE] then",
        "SSN 219-09-9999.": "SSN [NATIONAL_ID].",
        "pay to account 31926819, thanks": "pay to account [ACCOUNT], thanks",
        "jo [at] example [dot] com": "[MASKED_EMAIL]",
        "from 2001:db8::8a2e today": "from [IPV6] today",
        "to jo@10.0.0.1 \N{BOM}and 10.0.0.2\N{BOM}": "to [EMAIL] \N{BOM}and [IP]\N{BOM}",
    }
    clean_texts = [
        f"see commit {'9f3a' * 10} now",
        "order 31926819 of 2011-03-14 at 12:30:45",
        "License, Version 2.0.",
    ]
    actual = sort_nulls_last(
        pii.find_personal_data(make_docs_df(spark, [*cases, *clean_texts]), model)
    )
    assert [row.redacted for row in actual] == [*cases.values(), *clean_texts]


def test_span_accuracy_on_holdout_examples(spark, model):
    holdout_df = (
        generate_synthetic_examples(spark, 4600)
        .subtract(generate_synthetic_examples(spark))
        .withColumnRenamed("spans", "truth")
    )
    rows = pii.find_personal_data(holdout_df, model).collect()
    n_correct = sum(
        [tuple(span[:3]) for span in row.spans] == list(map(tuple, row.truth))
        for row in rows
    )
    assert n_correct > 0.95 * len(rows) > 400


def test_handles_edge_case_rows(spark, model):
    repeated_emails = "é a@b.cc " * 3000
    rows = [
        (1, None, 5),
        (2, "", 5),
        (3, repeated_emails, 5),
        (4, "1" * 200_000 + " " + "a." * 100_000 + "@", 5),
    ]
    rows += [(None, "a@b.cc", 5)] * 2
    docs_df = table(spark, rows, "doc_id long, text string, spans int").withColumns(
        {"c": F.lit(1), "proposed": F.lit(2)}
    )
    actual = sort_nulls_last(pii.find_personal_data(docs_df, model))
    assert [len(row.spans) for row in actual] == [0, 0, 3000, 0, 1, 1]
    assert [row.redacted for row in actual[:3]] == ["", "", "é [EMAIL] " * 3000]
    assert {(row.c, row.proposed) for row in actual} == {(1, 2)}
    assert pii.find_personal_data(docs_df.limit(0), model).collect() == []


def test_untrained_model_redacts_only_certain_spans(spark):
    untrained_model = pii.fit_span_model(generate_synthetic_examples(spark, 0))
    row = pii.find_personal_data(
        make_docs_df(spark, ["a@b.cc, call 415-555-0134"]), untrained_model
    ).first()
    assert row.redacted == "[EMAIL], call 415-555-0134"


def test_boosted_trees_learn_interaction_and_match_generated_sql(spark):
    features = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    examples = boosting.Examples(
        features, np.array([400, 300, 200, 100]), np.array([40, 270, 180, 10])
    )
    trees = boosting.fit_boosted_trees(examples, 30, 2, 0.4)
    margins = boosting.predict_margins(trees, features)
    assert boosting.sigmoid(margins) == pytest.approx([0.1, 0.9, 0.9, 0.1], abs=0.01)
    assert boosting.fit_platt_scaling(3 * margins, examples) == pytest.approx(
        (1 / 3, 0), abs=0.01
    )
    features_df = table(
        spark, list(enumerate(features.tolist())), "doc_id long, f array<int>"
    )
    assert [
        row.m
        for row in sort_nulls_last(
            features_df.withColumn("m", F.expr(boosting.margin_sql(trees, "f")))
        )
    ] == list(margins)


def test_query_counts_and_hashes_certain_spans(spark, small_folder):
    docs = sort_nulls_last(queries.read_table(spark, small_folder, "documents"))
    for doc, row in zip(
        docs, sort_nulls_last(queries.personal_data(spark, small_folder)), strict=True
    ):
        spans = find_reference_spans(doc.text)
        serialised = ",".join("%s:%d:%d" % span for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and row.spans.startswith(serialised)
        assert re.findall(r"(\w+):\d+:", row.spans[len(serialised) :]) == [
            "secret"
        ] * doc.text.lower().count("token = ")
