"""Smith-Waterman local alignment of two word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MATCH, _MISMATCH, _GAP = 2, -1, -1
# Sentinels that mask the hashes of already aligned words so they cannot match again.
_USED_IN_ITEM, _USED_IN_PASSAGE = 0, 1


def best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and exclusive end offsets in item and passage. Ties go to the first.

    With a linear gap penalty, gaps within a matrix row reduce to a running maximum, so each row is vectorized.
    """
    gap_penalties = _GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, _MISMATCH), row[1:] + _GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), item_end, end)
    return best


def disjoint_alignments(
    item: np.ndarray, passage: np.ndarray, min_score: float
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(score, start, end)`` alignments in the passage, best first, masking the aligned words after each.

    Start offsets are recovered by aligning both sequences in reverse from the alignment's end.
    """
    item = item.copy()
    passage = passage.copy()
    min_score = max(min_score, MATCH)
    while MATCH * np.count_nonzero(item != _USED_IN_ITEM) >= min_score:
        score, item_end, end = best_alignment(item, passage)
        if score < min_score:
            return
        _, item_length, length = best_alignment(
            item[:item_end][::-1], passage[:end][::-1]
        )
        item[item_end - item_length : item_end], passage[end - length : end] = (
            _USED_IN_ITEM,
            _USED_IN_PASSAGE,
        )
        yield score, end - length, end
