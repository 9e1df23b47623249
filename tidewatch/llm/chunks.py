"""Cache token ids to avoid re-tokenizing repeated words.

Subword tokenizers never merge across certain whitespace boundaries. Splitting there yields chunks that mostly
repeat, and a text's token ids are the concatenation of its chunks' ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tidewatch.llm.arrays import (
    bounds_from_lengths,
    pack_binary,
    lookup_indices,
    concat_ranges,
)

_CACHE_BYTES = 16 << 20


class ChunkCache:
    """A size-bounded, per-task cache of ``tokenize`` results for UTF-8 chunks.

    ``tokenize`` takes a binary array and returns the token ids of its entries as a ragged array.
    """

    def __init__(
        self, tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self._tokenize = tokenize
        self._forget()

    def encode(
        self, utf8: np.ndarray, bounds: np.ndarray, can_split: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ragged texts to a ragged array of token ids. ``can_split`` marks bytes guaranteed to start a token."""
        is_split = np.append(can_split, True)
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        chunks = pack_binary(utf8, splits).dictionary_encode()
        cache_indices = self._entries(chunks.dictionary)[chunks.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            bounds_from_lengths(lengths)[np.searchsorted(splits, bounds)],
        )

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        if self._chunks.nbytes > _CACHE_BYTES:
            self._forget()
        # Look up cached chunks in the batch to avoid building a hash table over the entire cache.
        cache_indices = np.full(len(chunks), -1)
        batch_indices = lookup_indices(self._chunks, chunks)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            ids, bounds = self._tokenize(chunks.take(misses))
            self._chunks = pa.concat_arrays([self._chunks, chunks.take(misses)])
            self._bounds = np.concatenate([self._bounds, len(self._ids) + bounds[1:]])
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        return cache_indices

    def _forget(self) -> None:
        self._chunks, self._ids, self._bounds = (
            pa.array([], pa.binary()),
            np.zeros(0, np.int32),
            np.zeros(1, np.int64),
        )
