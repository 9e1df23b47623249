"""Greedily select non-overlapping intervals for each key.

Each selection depends on all earlier ones, which would normally require a single task per key. To
parallelize it, time is partitioned into blocks, which are merged into a hierarchy of larger blocks:

1. Bottom-up, each block computes when its last selected interval would end for every possible entry time.
   These transitions are intervals themselves, so the parent block is summarized from them in the same way.
2. Top-down, each block receives its actual entry time and propagates entry times to its children.
3. The leaf blocks select intervals starting from their entry times.

At most one interval per millisecond can be selected, so a leaf block's size is bounded by its duration. A parent
block reads only the transitions of its few children, so a key's rows per task stay bounded as its history grows.
"""

from __future__ import annotations

import sys
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    pmod,
    struct,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from tidewatch.functions.times import period_number
from tidewatch.session import task_count
from tidewatch.sources.sinks import materialize

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_SHARD = 500_000
_PARTS_PER_BLOCK = 16
_BLOCK_KEYS = ["key", "block"]


def select_disjoint_intervals(
    intervals_df: DataFrame, key_col: str, block: timedelta
) -> DataFrame:
    """Select each key's first interval, then repeatedly the next one starting at or after the last selected end.

    ``start_ts`` must precede ``end_ts``, and an interval that starts later must not end earlier. Intervals
    with the same start are deduplicated, keeping the first by ``end_ts`` and then ``event_id``.
    """
    candidates_df = materialize(
        intervals_df.groupBy(col(key_col).alias("key"), "start_ts")
        .agg(
            F.min(struct(unix_millis("end_ts").alias("end"), "event_id")).alias("first")
        )
        .withColumns(
            {
                "block": period_number("start_ts", block),
                "start": unix_millis("start_ts"),
            }
        )
        .select(*_BLOCK_KEYS, "start", "first.*"),
        "intervals",
    )
    row_count, first_block, last_block = candidates_df.agg(
        count("*"), F.min("block"), F.max("block")
    ).first()
    num_shards = task_count(candidates_df.sparkSession) + row_count // _ROWS_PER_SHARD

    def group_by_shard(rows: DataFrame) -> GroupedData:
        # Most blocks are tiny, so batch them into shards to amortize the Python call overhead.
        return rows.groupBy(pmod(xxhash64(*_BLOCK_KEYS), lit(num_shards)))

    levels = [
        candidates_df.withColumns(
            {"block": col("block") - (first_block or 0), "part": col("block")}
        )
    ]
    schema = levels[0].withColumn("free_from", col("start")).schema
    max_block_index = last_block - first_block if row_count else 0
    while max_block_index:
        transitions_df = group_by_shard(levels[-1]).applyInPandas(
            _compute_block_transitions, levels[-1].schema
        )
        parent_cols = {
            "block": floor(col("block") / _PARTS_PER_BLOCK),
            "part": col("block"),
        }
        max_block_index //= _PARTS_PER_BLOCK
        levels.append(
            (
                materialize(transitions_df, "crossings")
                if max_block_index
                else transitions_df
            ).withColumns(parent_cols)
        )

    selected_df = group_by_shard(levels[-1]).applyInPandas(
        lambda rows: _select_greedily(rows.assign(free_from=0)), schema
    )
    for level_df in reversed(levels[:-1]):
        entry_times_df = selected_df.select(
            "key", col("part").alias("block"), "free_from"
        )
        selected_df = (
            group_by_shard(level_df)
            .cogroup(group_by_shard(entry_times_df))
            .applyInPandas(_select_block_intervals, schema)
        )
    timestamp_cols = (
        timestamp_millis(bound).alias(f"{bound}_ts") for bound in ("start", "end")
    )
    return selected_df.select(col("key").alias(key_col), "event_id", *timestamp_cols)


def _compute_block_transitions(blocks: pd.DataFrame) -> pd.DataFrame:
    """Return rows that map a block's entry times in (previous row's ``start``, ``start``] to the exit time ``end``."""
    chains = _IntervalChains(blocks, _BLOCK_KEYS)
    last_selected = np.where(chains.has_successor, chains.successor, chains.rows.index)
    while not np.array_equal(last_selected, next_hop := last_selected[last_selected]):
        last_selected = next_hop
    # No earlier interval ends after a block's first one, so that interval's successor is the latest entry point.
    is_entry_point = chains.rows.index <= chains.successor[chains.heads][chains.number]
    transitions = chains.rows.assign(end=chains.rows["end"].to_numpy()[last_selected])[
        is_entry_point
    ]
    block_exits = transitions[[*_BLOCK_KEYS, "end"]].to_numpy()
    return transitions[
        np.append((block_exits[:-1] != block_exits[1:]).any(axis=1), True)
    ]


def _select_block_intervals(
    blocks: pd.DataFrame, entry_times: pd.DataFrame
) -> pd.DataFrame:
    return _select_greedily(blocks.merge(entry_times, on=_BLOCK_KEYS))


def _select_greedily(rows: pd.DataFrame) -> pd.DataFrame:
    """Select each block's intervals from ``free_from`` on, advancing ``free_from`` to the previous selected end."""
    selected = _IntervalChains(
        rows[rows["start"] >= rows["free_from"]], _BLOCK_KEYS
    ).walk()
    return selected.assign(
        free_from=np.maximum(
            selected["free_from"],
            selected.groupby(_BLOCK_KEYS)["end"].shift(fill_value=0),
        )
    )


class _IntervalChains:
    """Intervals sorted by group and start, each linked to the first one that starts at or after its end."""

    def __init__(self, rows: pd.DataFrame, group_cols: list[str]) -> None:
        self.rows = rows.sort_values([*group_cols, "start"], ignore_index=True)
        self.number = self.rows.groupby(group_cols, sort=False).ngroup().to_numpy()
        self.heads = np.flatnonzero(np.diff(self.number, prepend=-1))
        # NumPy orders complex numbers lexicographically, which makes this a search by (group, time).
        starts, ends = (
            self.number + 1j * self.rows[bound].to_numpy() for bound in ("start", "end")
        )
        self.successor = np.searchsorted(starts, ends)
        self.has_successor = np.append(self.number, -1)[self.successor] == self.number

    def walk(self) -> pd.DataFrame:
        """Return the rows reachable from the head of each group, traversing all groups at once."""
        is_visited = np.zeros(len(self.rows), dtype=bool)
        frontier = self.heads
        while len(frontier):
            is_visited[frontier] = True
            frontier = self.successor[frontier[self.has_successor[frontier]]]
        return self.rows[is_visited]
