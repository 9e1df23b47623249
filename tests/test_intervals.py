"""Tests that blockwise selection of disjoint intervals matches a sequential greedy scan."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import timestamp_seconds

from tests.support import collect_sorted_rows
from tidewatch.operators.intervals import select_disjoint_intervals


@pytest.mark.parametrize("block_seconds", [1, 17, 100, 10_000])
def test_matches_sequential_greedy_scan(spark, block_seconds):
    rng = random.Random(block_seconds)
    event_ids = itertools.count()
    intervals, expected = [], []
    for key in range(60):
        gaps = rng.choice([[1], [0, 1, 2], [0, 1, 3, 40], [5, 200]])
        start = end = last_selected_end = 0
        for _ in range(rng.randrange(120)):
            start += rng.choice(gaps)
            end = max(end, start + rng.choice([10, 10, 10, 11, 60]))
            intervals.append((key, next(event_ids), start, end))
            if start >= last_selected_end:
                expected.append(intervals[-1][:2])
                last_selected_end = end

    rng.shuffle(intervals)
    intervals_df = spark.createDataFrame(
        intervals, "owner bigint, event_id bigint, start bigint, end bigint"
    )
    timestamped_df = intervals_df.withColumns(
        {"start_ts": timestamp_seconds("start"), "end_ts": timestamp_seconds("end")}
    )
    assert (
        collect_sorted_rows(
            select_disjoint_intervals(
                timestamped_df, "owner", timedelta(seconds=block_seconds)
            ),
            "owner",
            "event_id",
        )
        == expected
    )
