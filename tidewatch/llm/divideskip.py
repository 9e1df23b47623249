"""DivideSkip T-occurrence search (Li, Lu and Lu, ICDE 2008): find sets in at least T of a query's posting lists."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from tidewatch.llm.arrays import bounds_from_lengths, row_indices

# Cost of a binary search probe relative to a heap operation, taken from the paper.
_PROBE_COST = 0.0085


class InvertedLists:
    """Inverted index from each token to the sorted ids of the sets containing it, built from a ragged array of sets."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        self._sets = len(bounds) - 1
        self._tokens, list_ids, lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._bounds = bounds_from_lengths(lengths)
        # Store all posting lists in one sorted array so probes can be vectorized. The last entry is a sentinel.
        self._postings = np.append(
            np.sort(list_ids * self._sets + row_indices(bounds)), np.iinfo(np.int64).max
        )

    def search(
        self, tokens: np.ndarray, min_overlaps: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the id and exact overlap of each set with at least ``min_overlaps[id]`` of the distinct ``tokens``."""
        list_ids = np.minimum(
            np.searchsorted(self._tokens, tokens), len(self._tokens) - 1
        )
        list_ids = list_ids[self._tokens[list_ids] == tokens]
        threshold = int(min_overlaps.min())
        if len(list_ids) < threshold:
            return
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        long_count = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        long_ids, short_ids = np.split(list_ids[np.argsort(-lengths)], [long_count])
        long_keys = np.sort(long_ids) * self._sets
        for set_id, overlap in merge_skip(
            [self._list(list_id) for list_id in short_ids.tolist()],
            threshold - long_count,
        ):
            if overlap + long_count >= min_overlaps[set_id]:
                probes = long_keys + set_id
                overlap += np.count_nonzero(
                    self._postings[self._postings.searchsorted(probes)] == probes
                )
                if overlap >= min_overlaps[set_id]:
                    yield set_id, overlap

    def _list(self, list_id: int) -> list[int]:
        return (
            self._postings[self._bounds[list_id] : self._bounds[list_id + 1]]
            - list_id * self._sets
        ).tolist()


def merge_skip(
    lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value in at least ``threshold`` of the ascending, non-empty lists.

    When the smallest value occurs in too few lists, skip to the ``threshold``-th smallest list head, since no
    smaller value can qualify.
    """
    heap = [(values[0], list_id, 0) for list_id, values in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            yield value, len(popped)
            target = value + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            position = bisect_left(lists[list_id], target, position)
            if position < len(lists[list_id]):
                heapq.heappush(heap, (lists[list_id][position], list_id, position))
