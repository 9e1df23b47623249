"""Tokenize text by finding the best path through a lattice of piece occurrences.

A suffix array over the batch finds every occurrence of every piece, each an edge between two positions. The edges
are sorted by position and relaxed from left to right. A position that no edge spans lies on every path, so the
segments between these cut points are independent and are relaxed together in vectorized steps.

For a unigram model, the selected edge is the last one on the highest-scoring path (Viterbi). For a BPE model, a
sequence is the encoding if and only if each adjacent pair is compatible, meaning that BPE encodes its text as that
same pair (Berglund and van der Merwe, 2023). An edge is therefore selected if it is compatible with the selected edge
ending at its start, which holds for exactly one edge into each position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewatch.llm.arrays import bounds_from_lengths, concat_ranges, unpack_binary
from tidewatch.llm.piece_model import PieceModel
from tidewatch.llm.suffix_array import find_occurrences
from tidewatch.llm.words import decode_code_points

_MAX_CACHED_PAIRS = 500_000

_Step = tuple[np.ndarray, np.ndarray]


class PieceLattice:
    """Segments batches within one task. Pieces are indexed in model order, followed by a sentinel for "no piece"."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._texts = [*model.scores, ""]
        self._none = len(model.scores)
        self._patterns = np.array(self._texts[:-1]).view("<u4").reshape(self._none, -1)
        # An out-of-vocabulary character gets its own edge of length 1.
        self._lengths = np.array([*map(len, model.scores), 1], np.int32)
        self._scores = np.array([*model.scores.values(), 0.0])
        self._ids = np.array([*model.ids, -1], np.int32)
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._apart: dict[int, bool] = {}

    def segment(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty UTF-8 chunks and return their piece ids as a ragged array."""
        utf8 = unpack_binary(chunks, np.uint8)[0]
        code_points = decode_code_points(utf8)
        offsets = bounds_from_lengths(
            pc.utf8_length(chunks.cast(pa.string())).to_numpy()
        )
        starts, pieces = self._edges(code_points, offsets)
        cut_points = _find_cut_points(
            starts, starts + self._lengths[pieces], len(code_points)
        )
        relax = self._relax_by_merges if self._model.is_bpe else self._relax_by_scores
        best_pieces = relax(
            _edges_by_position(starts, pieces, cut_points), len(code_points)
        )
        path = self._trace_back(best_pieces, cut_points)

        # Use byte fallback for out-of-vocabulary characters.
        pieces = best_pieces[path[1:]]
        byte_offsets = np.append(np.flatnonzero(utf8 >> 6 != 0b10), len(utf8))
        is_unknown = pieces == self._none
        id_counts = np.where(is_unknown, np.diff(byte_offsets[path]), 1)
        ids = np.repeat(self._ids[pieces], id_counts)
        ids[ids < 0] = self._byte_ids[
            utf8[
                concat_ranges(
                    byte_offsets[path[:-1][is_unknown]], id_counts[is_unknown]
                )
            ]
        ]
        return ids, bounds_from_lengths(id_counts)[np.searchsorted(path, offsets)]

    def _edges(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, pieces = find_occurrences(
            code_points, self._patterns, self._lengths[:-1]
        )
        within_chunk = (
            starts + self._lengths[pieces]
            <= np.repeat(offsets[1:], np.diff(offsets))[starts]
        )
        starts = starts[within_chunk]
        pieces = pieces[within_chunk]
        unknown_starts = np.flatnonzero(
            np.bincount(starts[self._lengths[pieces] == 1], minlength=len(code_points))
            == 0
        )
        return np.append(starts, unknown_starts), np.append(
            pieces, np.full(len(unknown_starts), self._none, np.int32)
        )

    def _relax_by_scores(self, steps: Iterable[_Step], num_chars: int) -> np.ndarray:
        best_scores = np.full(num_chars + 1, -np.inf)
        best_pieces = np.full(num_chars + 1, self._none)
        for step, (starts, pieces) in enumerate(steps):
            ends = starts + self._lengths[pieces]
            scores = self._scores[pieces] + (best_scores[starts] if step else 0)
            is_better = scores > best_scores[ends]
            best_scores[ends[is_better]], best_pieces[ends[is_better]] = (
                scores[is_better],
                pieces[is_better],
            )
        return best_pieces

    def _relax_by_merges(self, steps: Iterable[_Step], num_chars: int) -> np.ndarray:
        if len(self._apart) > _MAX_CACHED_PAIRS:
            self._apart.clear()
        best_pieces = np.full(num_chars + 1, self._none)
        for step, (starts, pieces) in enumerate(steps):
            prev_pieces = (
                best_pieces[starts] if step else np.full(len(starts), self._none)
            )
            pairs = pa.array(
                prev_pieces * len(self._texts) + pieces
            ).dictionary_encode()
            is_compatible = np.fromiter(
                map(self._stay_apart, pairs.dictionary.to_numpy().tolist()), bool
            )[pairs.indices]
            best_pieces[
                starts[is_compatible] + self._lengths[pieces[is_compatible]]
            ] = pieces[is_compatible]
        return best_pieces

    def _stay_apart(self, pair_key: int) -> bool:
        if pair_key not in self._apart:
            texts = [
                self._texts[piece]
                for piece in divmod(pair_key, len(self._texts))
                if piece != self._none
            ]
            self._apart[pair_key] = _merged("".join(texts), self._model.scores) == texts
        return self._apart[pair_key]

    def _trace_back(
        self, best_pieces: np.ndarray, cut_points: np.ndarray
    ) -> np.ndarray:
        on_path = np.zeros(len(best_pieces), bool)
        on_path[cut_points] = True
        positions = cut_points[1:]
        while len(positions):
            positions = positions - self._lengths[best_pieces[positions]]
            positions = positions[~on_path[positions]]
            on_path[positions] = True
        return np.flatnonzero(on_path)


def _find_cut_points(
    starts: np.ndarray, ends: np.ndarray, num_chars: int
) -> np.ndarray:
    num_spanning = np.cumsum(
        np.bincount(starts + 1, minlength=num_chars + 1)
        - np.bincount(ends, minlength=num_chars + 1)
    )
    return np.flatnonzero(num_spanning == 0)


def _edges_by_position(
    starts: np.ndarray, pieces: np.ndarray, cut_points: np.ndarray
) -> Iterator[_Step]:
    """Yield edges grouped by start offset within their segment, in ascending order."""
    offsets = concat_ranges(
        np.zeros(len(cut_points) - 1, np.int64), np.diff(cut_points)
    )
    offsets = offsets.astype(np.min_scalar_type(offsets.max()))[starts]
    order = np.argsort(offsets, kind="stable")
    bounds = bounds_from_lengths(np.bincount(offsets))
    for start, end in zip(bounds, bounds[1:]):
        yield starts[order[start:end]], pieces[order[start:end]]


def _merged(text: str, scores: dict[str, float]) -> list[str]:
    """Apply BPE merges to a short string, highest score first, breaking ties by leftmost position."""
    pieces = list(text)
    while len(pieces) > 1:
        merge_scores = [
            scores.get(left + right, -np.inf) for left, right in zip(pieces, pieces[1:])
        ]
        best_index = merge_scores.index(max(merge_scores))
        if merge_scores[best_index] == -np.inf:
            break
        pieces[best_index : best_index + 2] = [
            pieces[best_index] + pieces[best_index + 1]
        ]
    return pieces
