"""Detect hot keys in a stream and split their rows across tasks.

Each task detects skew locally, from its current Arrow batch of a few thousand rows. This needs no shuffle, state
or list of known keys, so a key is split from the first batch in which it is hot, and only while it stays hot.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle the UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPRESENTATIVE_PACKET_ID = -1

_PACKET_ROWS = 256


def assign_hot_key_packet(
    key: Column, event_time: Column, shares: int, min_rows: int
) -> Column:
    """Return a packet ID if the row's ``key`` exceeds both ``min_rows`` and ``1 / shares`` of the batch, else null.

    The latest row of a hot key gets ``REPRESENTATIVE_PACKET_ID``. Its other rows are split into small packets,
    each with an ID that is unique within the task.
    """

    @arrow_udf("long")
    def assign_packet_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        row_offset = 0
        for keys, event_times in batches:
            sort_order = np.lexsort((-event_times.to_numpy(), keys.to_numpy()))
            _, group_starts, group_sizes = np.unique(
                keys.to_numpy()[sort_order], return_index=True, return_counts=True
            )
            positions = np.arange(len(sort_order))
            ranks = positions - np.repeat(group_starts, group_sizes)
            packet_ids = np.where(
                ranks > 0,
                row_offset + positions - ranks % _PACKET_ROWS,
                REPRESENTATIVE_PACKET_ID,
            )
            is_cold_key = np.repeat(
                group_sizes <= max(min_rows, len(sort_order) // shares), group_sizes
            )
            yield pa.array(packet_ids, mask=is_cold_key).take(np.argsort(sort_order))
            row_offset += len(sort_order)

    return assign_packet_ids.asNondeterministic()(key, event_time)
