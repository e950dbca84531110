"""The pieces of a SentencePiece model, as arrays that travel with the tasks."""

import os

import numpy as np
import pyarrow as pa
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"

SCORE_UNIT = 1e-6
# Stand-ins for piece ids, which index the last two entries of ``Vocabulary.scores``.
NO_PIECE, AS_BYTES = -1, -2
IMPOSSIBLE_SCORE = -(2**60)

_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000
# How far, in nats, SentencePiece puts an unknown character below the rarest piece.
_UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """Spellings, log probabilities and a trie of the reversed pieces. The size is that of the model file.

    A unigram model's scores are used as they are. A BPE model has merge ranks instead, which become
    probabilities by Zipf's law: the r-th piece gets a share of 1 / r.
    """

    def __init__(self, model_file: str | None = None):
        """Read a model with byte fallback, by default ``DEFAULT_MODEL`` in the folder ``TOKENIZER_DIR``."""
        model = sentencepiece.SentencePieceProcessor(
            model_file=model_file
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = range(model.vocab_size())
        byte_of = {
            at: int(model.id_to_piece(at)[1:-1], 16) for at in ids if model.is_byte(at)
        }
        is_special = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ordinary = [at for at in ids if not any(test(at) for test in is_special)]
        texts = {at: model.id_to_piece(at).replace(_SPACE_MARK, " ") for at in ordinary}
        if len(byte_of) != 256 or any(
            " " in text.lstrip(" ") for text in texts.values()
        ):
            raise ValueError(
                "the model must have byte fallback, and no piece that runs from one word into the next"
            )

        self.prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )
        self.byte_ids = np.array(sorted(byte_of, key=byte_of.get), np.int32)
        spellings = [
            bytes([byte_of[at]]) if at in byte_of else texts.get(at, "").encode()
            for at in ids
        ]
        self.spellings = pa.array(spellings, pa.large_binary())
        self.longest = max(map(len, texts.values()))

        log_probabilities = _log_probabilities(
            np.array([model.get_score(at) for at in texts])
        )
        self.scores = np.full(len(ids) + 2, IMPOSSIBLE_SCORE, np.int64)
        self.scores[list(texts)] = np.round(log_probabilities / SCORE_UNIT)
        self.scores[AS_BYTES] = round(
            (log_probabilities.min() - _UNKNOWN_PENALTY) / SCORE_UNIT
        )
        self._moves, self._targets, self.piece_at = _build_reversed_trie(texts)

    def step_back(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The trie states after one more character to the left. State 0 is both the start and failure."""
        moves = states * _CODE_POINTS + codes
        distinct = pa.array(moves).dictionary_encode()
        tried = distinct.dictionary.to_numpy()
        at = self._moves.searchsorted(tried).clip(max=len(self._moves) - 1)
        return np.where(self._moves[at] == tried, self._targets[at], 0)[
            distinct.indices.to_numpy()
        ]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings end to end, and where each value starts, followed by their total."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if (scores != scores.round()).any():
        return scores
    shares = 1 / np.arange(1, len(scores) + 1)
    return np.log(shares / shares.sum())


def _build_reversed_trie(
    texts: dict[int, str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    targets: dict[int, int] = {}
    ending = {}
    for piece, text in texts.items():
        state = 0
        for character in reversed(text):
            state = targets.setdefault(
                state * _CODE_POINTS + ord(character), len(targets) + 1
            )
        ending[state] = piece
    piece_at = np.full(len(targets) + 1, NO_PIECE, np.int32)
    piece_at[list(ending)] = list(ending.values())
    moves = sorted(targets)
    return np.array(moves), np.array([targets[move] for move in moves]), piece_at
