"""Exact substring deduplication: remove passages that occur verbatim earlier in the corpus.

A count-min sketch over all sliding word windows filters out the unique ones, which are the majority. The sketch
can only overestimate, so no duplicate is missed. The remaining candidates are grouped by a 128-bit fingerprint,
first within each block and then across blocks, so even a very frequent passage costs one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewatch.llm.arrays import (
    to_list_array,
    bounds_from_lengths,
    pack_binary,
    rolling_hashes,
    unpack_binary,
)
from tidewatch.llm.countmin import DocumentBlocks, Sharding
from tidewatch.llm.words import TokenizedTexts

# ``start`` is the word offset within the document; ``place`` is the word offset within the block.
_WINDOW_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<u4"),
        ("place", "<u4"),
    ]
)
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate passages, returning ``doc_id, n_words, n_removed, kept_text`` for each ``doc_id, text`` row.

    A word is removed if it is part of a sequence of ``window`` words that also occurs earlier in the input,
    ordered by id and then by word offset. Words are split on ASCII whitespace and compared exactly;
    ``kept_text`` joins the remaining words with single spaces.

    Null and empty texts have no words. Long texts are never truncated. A null id is treated as the largest id.
    Windows with the same id and offset do not count as duplicates of each other, so duplicate rows get identical
    results. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = DocumentBlocks.of(documents)
    sharding = blocks.sharding
    estimates = blocks.count(
        lambda block: _window_keys(TokenizedTexts.of(block["text"]), window)
    )
    candidates_df = blocks.revisit(
        estimates,
        lambda block, block_estimates: _find_candidate_windows(
            block, block_estimates, window, sharding
        ),
        "shard int, block int, windows binary, repeats binary",
    )
    duplicates_df = candidates_df.groupBy("shard").applyInArrow(
        _resolve_duplicates, "block int, repeats binary"
    )
    return blocks.describe(
        duplicates_df,
        lambda block, matches: _remove_repeated_words(
            block, unpack_binary(matches["repeats"], np.uint32)[0], window
        ),
        "doc_id long, n_words long, n_removed long, kept_text string",
    )


def _window_keys(words: TokenizedTexts, window: int) -> np.ndarray:
    return rolling_hashes(words.hashes(), window)[words.windows(window)[0]]


def _find_candidate_windows(
    block: pa.Table, estimates: pa.Table, window: int, sharding: Sharding
) -> pa.Table:
    """Group the block's first occurrences of candidate windows by shard, and append a row of in-block duplicates."""
    words = TokenizedTexts.of(block["text"])
    high, low = (
        rolling_hashes(hashes[words.codes], window)
        for hashes in words.vocabulary_hashes()
    )
    offsets = words.windows(window)[0]
    offsets = offsets[sharding.estimates(high[offsets], estimates) > 1]
    rows = np.searchsorted(words.bounds, offsets, "right") - 1
    doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    fields = [
        high[offsets],
        low[offsets],
        doc_ids[rows],
        offsets - words.bounds[rows],
        offsets,
    ]
    windows = np.rec.fromarrays(fields, dtype=_WINDOW_DTYPE)

    is_duplicate = _has_earlier_occurrence(windows)
    first_seen = windows[~is_duplicate]
    duplicates = windows["place"][is_duplicate]
    shard_ids = sharding.shard_of(first_seen["high"])
    shards, sizes = np.unique(shard_ids, return_counts=True)
    block_id = block["block"][0].as_py()
    return pa.table(
        {
            "shard": np.append(shards, block_id % sharding.shards).astype(np.int32),
            "block": np.full(len(shards) + 1, block_id, np.int32),
            "windows": _pack_windows(
                first_seen[np.argsort(shard_ids, kind="stable")],
                bounds_from_lengths(np.append(sizes, 0)),
            ),
            "repeats": pack_binary(
                duplicates,
                bounds_from_lengths(np.append(np.zeros_like(sizes), len(duplicates))),
            ),
        }
    )


def _resolve_duplicates(suspects: pa.Table) -> pa.Table:
    """Compare a shard's candidates across blocks and return the offsets of each block's duplicate windows."""
    windows, bounds = _unpack_windows(suspects["windows"])
    duplicate_indices = np.flatnonzero(_has_earlier_occurrence(windows))
    cross_block_offsets = pack_binary(
        windows["place"][duplicate_indices], np.searchsorted(duplicate_indices, bounds)
    )
    duplicates = pc.binary_join_element_wise(
        suspects["repeats"], cross_block_offsets, b""
    )
    return pa.table({"block": suspects["block"], "repeats": duplicates}).filter(
        pc.not_equal(duplicates, b"")
    )


def _pack_windows(windows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each row's windows in byte-transposed order so that the shuffle data compresses well."""
    matrix = np.asarray(windows).view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize)
    return pa.array(
        [row.tobytes("F") for row in np.split(matrix, bounds[1:-1])], pa.binary()
    )


def _unpack_windows(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = unpack_binary(column, np.uint8)
    byte_planes = np.hstack(
        [
            row.reshape(_WINDOW_DTYPE.itemsize, -1)
            for row in np.split(data, bounds[1:-1])
        ]
    )
    return (
        np.ascontiguousarray(byte_planes.T).view(_WINDOW_DTYPE).ravel(),
        bounds // _WINDOW_DTYPE.itemsize,
    )


def _has_earlier_occurrence(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose fingerprint also occurs at an earlier position."""
    order = np.lexsort([windows[field] for field in ("start", "doc_id", "low", "high")])
    high, low, doc_id, start = (
        windows[field][order] for field in ("high", "low", "doc_id", "start")
    )
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    first_in_group = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (doc_id != doc_id[first_in_group]) | (
        start != start[first_in_group]
    )
    return is_duplicate


def _remove_repeated_words(
    block: pa.Table, duplicate_offsets: np.ndarray, window: int
) -> pa.Table:
    words = TokenizedTexts.of(block["text"])
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
    coverage_deltas[duplicate_offsets] += 1
    coverage_deltas[duplicate_offsets + window] -= 1
    kept_offsets = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
    bounds = np.searchsorted(kept_offsets, words.bounds)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts(),
            "n_removed": words.counts() - np.diff(bounds),
            "kept_text": pc.binary_join(
                to_list_array(words.vocabulary.take(words.codes[kept_offsets]), bounds),
                " ",
            ),
        }
    )
