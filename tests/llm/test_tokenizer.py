"""Test n-best segmentation against exhaustive search, and check that encode/decode round trips are lossless."""

import os
import random

import pytest
import sentencepiece

from tests.llm.helpers import sort_nulls_last, make_docs_df, random_text, table
from tillframe.llm import queries, tokenizer
from tillframe.llm.vocabulary import AS_BYTES, DEFAULT_MODEL, SCORE_UNIT, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def all_segmentations(text, processor, vocabulary):
    if not text:
        return {(): 0}
    segmentations = {}
    for length in range(1, len(text) + 1):
        piece_id = processor.piece_to_id(text[:length].replace(" ", "▁"))
        if piece_id or length == 1:
            prefix_ids = (
                (piece_id,)
                if piece_id
                else tuple(
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[0].encode()
                )
            )
            suffixes = all_segmentations(text[length:], processor, vocabulary)
            segmentations |= {
                prefix_ids + suffix_ids: vocabulary.scores[piece_id or AS_BYTES] + score
                for suffix_ids, score in suffixes.items()
            }
    return segmentations


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_segmentations_match_exhaustive_search(
    spark, vocabulary, library, n_best
):
    rng = random.Random(2)
    texts = ["the cat", "a a a a a", "to be or no", "in 𓀀in  é", "7", "aaaaaaa"]
    texts += [random_text(rng, 4)[:11] for _ in range(25)]
    ranked = sort_nulls_last(
        tokenizer.explode_segmentations(
            tokenizer.encode(make_docs_df(spark, texts), vocabulary, n_best)
        ),
        "rank",
    )
    for doc_id, text in enumerate(texts):
        candidates = all_segmentations(" " + text, library, vocabulary)
        actual = {
            tuple(row.token_ids): round(row.score / SCORE_UNIT)
            for row in ranked
            if row.doc_id == doc_id
        }
        assert actual.items() <= candidates.items()
        assert (
            list(actual.values()) == sorted(candidates.values(), reverse=True)[:n_best]
        ), text


def test_every_segmentation_decodes_to_original_text(spark, vocabulary, library):
    long_text = random_text(random.Random(3), 420_000)
    texts = [
        "  Hello,  wörld \r\n\t",
        " ",
        "<s>\x00</s>",
        "漢字とかな😀",
        "a ▁mark",
        "ab" * 3000,
        long_text,
        "after",
    ]
    encoded_df = tokenizer.encode(
        make_docs_df(spark, texts).coalesce(1), vocabulary, 2
    ).cache()
    assert encoded_df.where("NOT round_trip").isEmpty()
    for row in (
        tokenizer.decode(tokenizer.explode_segmentations(encoded_df), vocabulary)
        .toArrow()
        .to_pylist()
    ):
        assert row["text"] == texts[row["doc_id"]] == library.decode(row["token_ids"])


def test_decode_handles_arbitrary_token_ids(spark, vocabulary, library):
    token_ids = [
        library.encode("Plain  text ✓"),
        None,
        [],
        [1, None, -5, 10**6, *library.encode("ok"), 2],
        [3 + 0xFF],
    ]
    tokens_df = table(
        spark, list(enumerate(token_ids)), "doc_id long, token_ids array<int>"
    )
    decoded = sort_nulls_last(tokenizer.decode(tokens_df, vocabulary))
    assert [row.text for row in decoded] == ["Plain  text ✓", "", "", "ok", "�"]


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None, "x", "y"),
        (2, "", "x", None),
        (None, "the", "x", "y"),
        (None, "the", "x", "y"),
    ]
    docs_df = table(
        spark, rows, "doc_id long, text string, encoding string, score string"
    )
    actual = sort_nulls_last(tokenizer.encode(docs_df, vocabulary))
    assert [(row.n_tokens, len(row.alternatives)) for row in actual] == [(0, 0)] * 2 + [
        (1, 3)
    ] * 2
    assert actual[0].score == 0 and all(
        row.round_trip and row.encoding == "x" for row in actual
    )
    assert (
        tokenizer.encode(docs_df.where("doc_id = 1"), vocabulary).first().token_ids
        == []
    )
    assert tokenizer.encode(docs_df.limit(0), vocabulary).collect() == []


def test_query_encodes_every_document(spark, small_folder):
    encoded_df = queries.document_tokens(spark, small_folder).where(
        "round_trip AND size(alternatives) = 3"
    )
    assert (
        encoded_df.count()
        == queries.read_table(spark, small_folder, "documents").count()
    )
