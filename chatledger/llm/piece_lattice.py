"""Batch segmentation of text into vocabulary pieces by suffix-array matching and edge relaxation.

The text is indexed once, and a binary search finds the range of suffixes that start with each
piece. These occurrences form the edges of a lattice and are relaxed in order of end position.
Relaxation yields a backpointer for each position: the last edge of the best path that ends there.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from chatledger.llm.tasks import sizes_to_bounds, concat_ranges, run_bounds

# Word terminator. This byte never occurs in UTF-8, so no piece can span it.
SEPARATOR = 0xFF
# Piece id for an edge over a separator or an out-of-vocabulary character.
GAP = -1

_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 500_000


class Lattice:
    """Segments text with a unigram model by choosing the path with the highest total score (Viterbi)."""

    def __init__(self, pieces: Sequence[bytes], scores: Sequence[float]):
        self.pieces, self.scores = pieces, scores
        self._sizes = np.array([len(piece) for piece in pieces])
        self._starts = sizes_to_bounds(self._sizes)[:-1]
        self._eight_bytes = _eight_byte_sort_keys(
            np.frombuffer(b"".join(pieces), np.uint8)
        )

    def segment(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of each edge on the best path through separator-terminated words."""
        starts, ends, pieces = self._with_gaps(data, *self.occurrences(data))
        order = np.argsort(ends << 32 | starts)
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        starts_view = memoryview(starts)
        path = []
        pos = len(data)
        backpointers = self._relax(
            data, starts_view, memoryview(ends), memoryview(pieces)
        )
        while pos:
            path.append(backpointers[pos])
            pos = starts_view[path[-1]]
        path = np.array(path[::-1], np.int64)
        return starts[path], ends[path], pieces[path]

    def occurrences(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every vocabulary match.

        Each pass sorts the suffix array by a few more bytes and narrows each piece's range to match,
        until no longer piece has a non-empty range.
        """
        prefix_keys = _eight_byte_sort_keys(data)
        suffixes = np.arange(len(data))
        step = (64 - len(data).bit_length()) // 8
        step_bits = np.uint64(8 * step)
        unused_bits = np.uint64(64 - 8 * step)
        ranks = np.zeros(len(data), np.uint64)
        low = np.zeros_like(self._sizes)
        high = np.where(self._sizes > 0, len(data), 0)
        for depth in range(0, self._sizes.max(), step):
            active = np.flatnonzero((self._sizes > depth) & (low < high))
            if not len(active):
                break
            keys = (
                ranks << step_bits
                | prefix_keys[np.minimum(suffixes + depth, len(data))] >> unused_bits
            )
            order = np.argsort(keys)
            suffixes, keys = suffixes[order], keys[order]
            wildcard_mask = (
                (1 << 8 * np.maximum(depth + step - self._sizes[active], 0)) - 1
            ).astype(np.uint64)
            search_keys = (
                low[active].astype(np.uint64) << step_bits
                | self._eight_bytes[self._starts[active] + depth] >> unused_bits
            )
            low[active] = np.searchsorted(keys, search_keys & ~wildcard_mask)
            high[active] = np.searchsorted(
                keys, search_keys | wildcard_mask, side="right"
            )
            tie_bounds = run_bounds(keys)
            ranks = np.repeat(tie_bounds[:-1], np.diff(tie_bounds)).astype(np.uint64)
        return suffixes[concat_ranges(low, high - low)], np.repeat(
            np.arange(len(low)), high - low
        )

    def _with_gaps(self, data: np.ndarray, starts: np.ndarray, pieces: np.ndarray):
        """Add an edge over each character that isn't a piece, so that a path always exists."""
        char_bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        char_ends = np.zeros(len(data), np.int64)
        char_ends[char_bounds[:-1]] = char_bounds[1:]
        ends = starts + self._sizes[pieces]
        char_ends[starts[ends == char_ends[starts]]] = 0
        gaps = np.flatnonzero(char_ends)
        return (
            np.append(starts, gaps),
            np.append(ends, char_ends[gaps]),
            np.append(pieces, np.full(len(gaps), GAP)),
        )

    def _relax(
        self, data: np.ndarray, starts: memoryview, ends: memoryview, pieces: memoryview
    ) -> list[int]:
        scores = [*self.scores, min(self.scores) - _UNKNOWN_PENALTY]
        best_scores = [0.0] + [-math.inf] * len(data)
        backpointers = [0] * (len(data) + 1)
        is_separator = memoryview(data == SEPARATOR)
        for edge, (start, end, piece) in enumerate(zip(starts, ends, pieces)):
            path_score = (
                0.0 if is_separator[start] else best_scores[start] + scores[piece]
            )
            if path_score > best_scores[end]:
                best_scores[end], backpointers[end] = path_score, edge
        return backpointers


class MergeLattice(Lattice):
    """Segments text like a BPE model, which repeatedly merges the highest-scoring adjacent pair.

    The BPE segmentation is the only path on which every adjacent pair of pieces is compatible:
    encoding their characters in isolation gives the same two pieces (Berglund and van der Merwe,
    2023). An edge is therefore accepted if it is compatible with the incoming edge at its start.
    """

    def __init__(self, pieces: Sequence[bytes], scores: Sequence[float]):
        super().__init__(pieces, scores)
        self._score_of = {piece: score for piece, score in zip(pieces, scores) if piece}
        self._histories: dict[int, list | None] = {}
        self._fits: dict[int, bool] = {}

    def _relax(
        self, data: np.ndarray, starts: memoryview, ends: memoryview, pieces: memoryview
    ) -> list[int]:
        backpointers = [None] * (len(data) + 1)
        last_pieces = [GAP] * (len(data) + 1)
        pair_cache = self._fits
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        stride = len(self.pieces) + 1
        for edge, end in enumerate(ends):
            if backpointers[end] is None:
                prev_piece = last_pieces[starts[edge]]
                piece = pieces[edge]
                is_compatible = pair_cache.get(pair_key := prev_piece * stride + piece)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        prev_piece, piece
                    )
                if is_compatible:
                    backpointers[end], last_pieces[end] = edge, piece
        return backpointers

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay the merges of two adjacent pieces, and check that no cross-boundary merge takes priority."""
        if right == GAP:
            return True
        if (right_history := self._history(right)) is None or left == GAP:
            return right_history is not None
        left_history, i, j = self._history(left), 0, 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._score_of.get(tail + head, -math.inf)
            # Ties go to the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece: int) -> list[tuple[float, bytes, bytes]] | None:
        """Return (next merge score, first symbol, last symbol) per merge step, or None if the piece is unreachable."""
        if piece not in self._histories:
            symbols = [char.encode() for char in self.pieces[piece].decode()]
            history = []
            while True:
                merge_scores = [
                    self._score_of.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-math.inf)
                history.append((best_score, symbols[0], symbols[-1]))
                if best_score == -math.inf:
                    break
                pos = merge_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece] = history if len(symbols) == 1 else None
        return self._histories[piece]


def _eight_byte_sort_keys(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position into an integer that preserves their lexicographic order."""
    padded = np.append(data, np.full(8, SEPARATOR, np.uint8))
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,)).astype(np.uint64)
