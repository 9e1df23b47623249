"""Suffix array search for all occurrences of a batch of short patterns."""

from __future__ import annotations

import numpy as np

from tidewatch.llm.arrays import concat_ranges

_MAX_SENTINEL = 0x7FFFFFFF


def find_occurrences(
    code_points: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern index of every match in ``code_points``.

    Row ``i`` of the ``patterns`` matrix holds a pattern in its first ``lengths[i]`` code points. The suffixes
    that start with a pattern form a contiguous range of the suffix array, located with two binary searches.
    """
    depth = patterns.shape[1]
    suffix_array = sort_suffixes(code_points, depth)
    # Add one to each code point to reserve 0 as the end-of-text sentinel.
    text = np.append(code_points + 1, np.zeros(depth, code_points.dtype))
    suffixes = np.ndarray(len(code_points), f"<U{depth}", text, strides=text.strides)
    pattern_mask = np.arange(depth) < lengths[:, None]

    def find_bounds(padding: int, side: str) -> np.ndarray:
        padded = (
            np.where(pattern_mask, patterns + 1, padding)
            .astype("<u4")
            .view(suffixes.dtype)
            .ravel()
        )
        return np.searchsorted(suffixes, padded, side, sorter=suffix_array)

    starts = find_bounds(0, "left")
    counts = find_bounds(_MAX_SENTINEL, "right") - starts
    return suffix_array[concat_ranges(starts, counts)], np.repeat(
        np.arange(len(patterns), dtype=np.int32), counts
    )


def sort_suffixes(code_points: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a non-empty text, sorted by at least the first ``depth`` code points.

    Uses a variant of prefix doubling in which each round packs as many ranks as fit into the sort key.
    """
    ranks = np.cumsum(np.bincount(code_points) > 0)[code_points]
    prefix_length = 1
    while True:
        bits_per_rank = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_length))
        keys = np.zeros(len(code_points), np.int64)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= bits_per_rank
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)
