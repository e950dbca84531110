"""The segmentation lattice of a batch of distinct words: a forward Viterbi pass and a backward A* search.

Scores are integers in millionths of a nat, so sums and ties are exact regardless of the rest of the batch.
"""

import heapq
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillframe.llm.vocabulary import (
    AS_BYTES,
    IMPOSSIBLE_SCORE,
    NO_PIECE,
    Vocabulary,
    get_bytes_and_offsets,
)


class Lattice:
    """All segmentations of a batch of words into pieces. Positions are character offsets in the concatenated words.

    ``best_ids``, ``best_scores`` and ``regrets`` hold each word's best segmentation, its score, and its
    margin over the second best.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        utf8, _ = get_bytes_and_offsets(words)
        self._codes = np.frombuffer(
            utf8.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._bounds = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(words).to_numpy())]
        )
        self._pieces, split_points = self._find_pieces()
        self._forward, last_length, margins = self._viterbi(split_points)

        best_pieces = np.full(len(self._forward), NO_PIECE, np.int32)
        ends, starts = split_points[1:], split_points[:-1]
        while len(ends):
            best_pieces[ends] = self._pieces[last_length[ends] - 1, ends]
            ends = ends - last_length[ends]
            ends, starts = ends[ends > starts], starts[ends > starts]
        self.best_ids = self._spelled(best_pieces, utf8)
        self.best_scores = np.diff(self._forward[self._bounds])
        self.regrets = np.minimum.reduceat(
            np.where(best_pieces == NO_PIECE, -IMPOSSIBLE_SCORE, margins),
            self._bounds[:-1] + 1,
        )

    def spellings(self, words: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield every joint segmentation of ``words``, best first, as (loss relative to the best, ids per word).

        The A* search runs backwards. A partial path's priority is its score plus the forward score of the
        position it has reached, which is exactly the score of its best completion. So every path popped from
        the queue can be completed, and complete paths are yielded in order.
        """
        forward_score = self._forward.item
        piece_score = self._vocabulary.scores.item
        spans = [
            (self._bounds.item(word), self._bounds.item(word + 1)) for word in words
        ]
        tie_breaker = itertools.count()
        queue = [(0, len(spans) - 1, spans[-1][1], next(tie_breaker), None)]
        while queue:
            loss, word, position, _, path = heapq.heappop(queue)
            if position == spans[word][0]:
                if not word:
                    yield loss, self._read(path, len(spans))
                    continue
                word, position = word - 1, spans[word - 1][1]
            base_score = loss + forward_score(position)
            for length, piece in enumerate(
                self._pieces[: position - spans[word][0], position].tolist(), start=1
            ):
                if piece != NO_PIECE:
                    start = position - length
                    entry = (
                        base_score - forward_score(start) - piece_score(piece),
                        word,
                        start,
                        next(tie_breaker),
                    )
                    heapq.heappush(queue, (*entry, (word, start, piece, path)))

    def _read(self, path: tuple | None, n_words: int) -> list[list[int]]:
        ids: list[list[int]] = [[] for _ in range(n_words)]
        while path:
            word, start, piece, path = path
            if piece == AS_BYTES:
                ids[word] += self._vocabulary.byte_ids[
                    list(chr(self._codes[start]).encode())
                ].tolist()
            else:
                ids[word].append(piece)
        return ids

    def _find_pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece of each length that ends at each position, and the split points that no piece spans."""
        pieces = np.full(
            (self._vocabulary.longest, len(self._codes) + 1), NO_PIECE, np.int32
        )
        is_word_start = np.zeros(len(self._codes) + 1, bool)
        is_word_start[self._bounds] = True
        is_spanned = np.zeros_like(is_word_start)
        ends = np.arange(1, len(self._codes) + 1)
        states = np.zeros(len(ends), np.int64)
        for length in range(1, self._vocabulary.longest + 1):
            states = self._vocabulary.step_back(states, self._codes[ends - length])
            matches = self._vocabulary.piece_at[states]
            pieces[length - 1, ends] = matches
            is_spanned[ends[matches != NO_PIECE, None] - np.arange(1, length)] = True
            active = np.flatnonzero((states > 0) & ~is_word_start[ends - length])
            ends, states = ends[active], states[active]
        pieces[0, pieces[0] == NO_PIECE] = AS_BYTES
        return pieces, np.flatnonzero(~is_spanned)

    def _viterbi(
        self, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's best path score, last piece length, and margin over the next best last piece.

        The spans between split points are independent, so each step is vectorised across all of them.
        """
        forward, last_length, margins = np.zeros((3, split_points[-1] + 1), np.int64)
        sizes = np.diff(split_points)
        starts, active_sizes = split_points[:-1], sizes
        for step in range(1, sizes.max(initial=0) + 1):
            starts = starts[active_sizes >= step]
            active_sizes = active_sizes[active_sizes >= step]
            ends = starts + step
            width = min(step, len(self._pieces))
            path_scores = self._vocabulary.scores[
                self._pieces[:width].take(ends, axis=1)
            ]
            path_scores[: step - 1] += forward[
                ends - np.arange(1, min(step - 1, width) + 1)[:, None]
            ]
            best_rows = path_scores.argmax(axis=0)
            columns = np.arange(len(ends))
            best_scores = path_scores[best_rows, columns]
            path_scores[best_rows, columns] = IMPOSSIBLE_SCORE
            forward[ends], last_length[ends], margins[ends] = (
                best_scores,
                best_rows + 1,
                best_scores - path_scores.max(axis=0),
            )
        totals = forward[split_points[1:]]
        forward[1:] += np.repeat(np.cumsum(totals) - totals, sizes)
        return forward, last_length, margins

    def _spelled(self, best_pieces: np.ndarray, utf8: np.ndarray) -> pa.ListArray:
        """Return the token ids of each word, given the selected piece ending at each position."""
        is_char_start = (utf8 & 0xC0) != 0x80
        position = np.cumsum(is_char_start)
        piece = best_pieces[position]
        emit_offsets = np.flatnonzero(
            (piece == AS_BYTES) | (is_char_start & (piece >= 0))
        )
        ids = np.where(
            piece[emit_offsets] == AS_BYTES,
            self._vocabulary.byte_ids[utf8[emit_offsets]],
            piece[emit_offsets],
        )
        return pa.ListArray.from_arrays(
            position[emit_offsets].searchsorted(self._bounds, "right").astype(np.int32),
            ids,
        )
