"""SentencePiece n-best encoding of full texts, and decoding.

No piece crosses a word boundary, so a text's lattice is the concatenation of its word lattices. Each distinct
word in a batch is scored once. A text's n best paths can differ from its best path only in the n - 1 words with
the smallest second-best score gap, so searching only those words is still exact. No shuffle is required.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillframe.llm.batches import limit_batch_bytes
from tillframe.llm.columns import pack_passthrough, decodable_text, restore
from tillframe.llm.lattice import Lattice
from tillframe.llm.vocabulary import (
    IMPOSSIBLE_SCORE,
    SCORE_UNIT,
    Vocabulary,
    get_bytes_and_offsets,
)

_BYTES_PER_LATTICE = 1024 * 1024
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "token_ids": _TOKEN_IDS_TYPE}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "token_ids": _TOKEN_IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Replace ``text`` with its best segmentation and up to ``n_best - 1`` alternatives.

    ``token_ids``, ``n_tokens`` and ``score`` (a log probability) describe the best segmentation. ``alternatives``
    lists the next best in order, each as a score and a list of edits to the best; ``explode_segmentations``
    expands them into rows. ``round_trip`` is true if decoding the ids reproduces the text.

    Encoding is lossless: texts are not normalised, and out-of-vocabulary characters use byte fallback. With a
    BPE model the best path can differ from the merge-based result. A null or empty text has no tokens, a
    score of 0 and no alternatives. Ties go to the path with the shorter last piece.
    Duplicate rows are preserved, and texts are never truncated.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    limit_batch_bytes(docs.sparkSession)
    packed = pack_passthrough(
        docs, [name for name in docs.columns if name != "text"], text=decodable_text()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy())
                // _BYTES_PER_LATTICE
            )
            for start, end in itertools.pairwise(
                [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
            ):
                chunk = batch[start:end]
                yield chunk.drop_columns("text").append_column(
                    "encoding", _encode(chunk["text"], vocabulary, n_best)
                )

    encoded = packed.mapInArrow(
        encode_batches,
        packed.drop("text").schema.add("encoding", from_arrow_type(_ENCODING_TYPE)),
    )
    outputs = {field.name: F.col("encoding")[field.name] for field in _ENCODING_TYPE}
    return restore(
        encoded, n_tokens=F.size(outputs["token_ids"]).cast("long"), **outputs
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row per segmentation from ``encode``, with its 1-based ``rank``, ``score`` and ``token_ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return F.concat(
            F.slice(ids, 1, edit["start"]),
            edit["token_ids"],
            F.slice(ids, edit["end"] + 1, F.size(ids)),
        )

    passthrough_cols = [
        name
        for name in encoded.columns
        if name not in ("n_tokens", *_ENCODING_TYPE.names)
    ]
    best_path = F.struct(
        "score", F.array().cast(from_arrow_type(pa.list_(_EDIT_TYPE))).alias("edits")
    )
    packed = pack_passthrough(
        encoded,
        passthrough_cols,
        best_ids=F.col("token_ids"),
        paths=F.concat(F.array(best_path), "alternatives"),
    )
    return restore(
        packed.select("*", F.posexplode("paths").alias("place", "path")),
        rank=F.col("place") + 1,
        score=F.col("path.score"),
        token_ids=F.aggregate(F.reverse("path.edits"), "best_ids", apply_edit),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, regardless of which encoder produced them.

    A null or empty array decodes to an empty string. Null, special and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, vocabulary).cast(pa.binary())

    return encoded.withColumn(
        "text", F.make_valid_utf8(decode_udf("token_ids").cast("string"))
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> pa.StructArray:
    words, word_offsets = _pretokenize(texts, vocabulary.prefix)
    dict_encoded = words.dictionary_encode()
    lattice = Lattice(dict_encoded.dictionary, vocabulary)
    word_ids = dict_encoded.indices.to_numpy()
    word_tokens = lattice.best_ids.take(dict_encoded.indices)
    token_offsets = word_tokens.offsets.to_numpy()
    token_ids = pa.ListArray.from_arrays(
        token_offsets[word_offsets], word_tokens.values
    )
    scores = np.diff(
        np.concatenate([[0], np.cumsum(lattice.best_scores[word_ids])])[word_offsets]
    )
    alternatives = [
        _find_alternative_segmentations(
            lattice,
            word_ids[start:end],
            token_offsets[start : end + 1],
            score,
            n_best - 1,
        )
        for (start, end), score in zip(
            itertools.pairwise(word_offsets.tolist()), scores.tolist()
        )
    ]
    round_trip = pc.equal(_decode(token_ids, vocabulary), texts.cast(pa.large_binary()))
    columns = [
        token_ids,
        pa.array(scores * SCORE_UNIT),
        pa.array(alternatives, _ALTERNATIVES_TYPE),
        round_trip,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_ENCODING_TYPE))


def _pretokenize(texts: pa.Array, prefix: str) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and per-text word offsets ending with the total word count."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, prefix)
    )
    utf8, text_offsets = get_bytes_and_offsets(prefixed)
    is_space = utf8 == ord(" ")
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(utf8)
    )
    return words, boundaries.searchsorted(text_offsets)


def _find_alternative_segmentations(
    lattice: Lattice,
    word_ids: np.ndarray,
    token_offsets: np.ndarray,
    best_score: int,
    limit: int,
) -> list[dict]:
    if not limit or not len(word_ids):
        return []
    score_gaps = lattice.regrets[word_ids]
    kth = min(limit, len(word_ids)) - 1
    candidates = np.flatnonzero(
        score_gaps <= min(np.partition(score_gaps, kth)[kth], -IMPOSSIBLE_SCORE // 2)
    )
    positions = sorted(
        candidates[score_gaps[candidates].argsort(kind="stable")[:limit]].tolist()
    )
    if not positions:
        return []
    selected_words = word_ids[positions].tolist()
    base_offset = token_offsets.item(0)
    best_segmentation = [
        lattice.best_ids[word].values.to_numpy().tolist() for word in selected_words
    ]
    alternatives = []
    for score_gap, segmentation in lattice.spellings(selected_words):
        edits = [
            (
                token_offsets.item(position) - base_offset,
                token_offsets.item(position + 1) - base_offset,
                ids,
            )
            for position, ids, best_ids in zip(
                positions, segmentation, best_segmentation
            )
            if ids != best_ids
        ]
        if edits:
            alternatives.append(
                {"score": (best_score - score_gap) * SCORE_UNIT, "edits": edits}
            )
        if len(alternatives) == limit:
            break
    return alternatives


def _decode(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = token_ids.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.spellings))
    )
    utf8, byte_offsets = get_bytes_and_offsets(
        vocabulary.spellings.take(pc.if_else(in_vocabulary, ids, None))
    )
    token_offsets = np.concatenate(
        [[0], np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())]
    )
    buffers = [None, pa.py_buffer(byte_offsets[token_offsets]), pa.py_buffer(utf8)]
    decoded = pa.Array.from_buffers(pa.large_binary(), len(token_ids), buffers)
    unprefixed = pc.binary_replace_slice(decoded, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(decoded, vocabulary.prefix), unprefixed, decoded)
