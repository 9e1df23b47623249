"""Test sliding-window counts and rankings against a brute-force reference for various window lengths and slides."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_seconds

from tests.support import START_EPOCH_SECONDS, at, collect_sorted_rows
from tidewatch.operators.ranking import top_n_by_count, top_n
from tidewatch.operators.sliding import SlidingWindow, count_distinct_by_window

EVENTS = st.lists(
    st.tuples(st.integers(0, 4), st.none() | st.integers(0, 3), st.integers(0, 40)),
    min_size=30,
)
DENSE_EVENTS = [(i * i % 7, i % 5, i * 13 % 41) for i in range(300)]
WINDOW_PARAMS = pytest.mark.parametrize("length, slide", [(12, 3), (10, 4), (5, 5)])


def create_events_df(spark, events):
    df = spark.createDataFrame(events, "key int, member int, second int")
    return df.withColumn("ts", timestamp_seconds(col("second") + START_EPOCH_SECONDS))


def group_events_by_window(events, length, slide):
    members = defaultdict(list)
    for key, member, second in events:
        for window_end in range(second + 1, second + length + 1):
            if (START_EPOCH_SECONDS + window_end) % slide == 0:
                members[key, at(window_end)].append(member)
    return members


@WINDOW_PARAMS
@given(EVENTS)
@example(DENSE_EVENTS)
def test_counts_rows_and_distinct_members(spark, length, slide, events):
    window = SlidingWindow(timedelta(seconds=length), timedelta(seconds=slide))
    groups = group_events_by_window(events, length, slide).items()
    expected = [
        (*group, len(members), len(set(members) - {None})) for group, members in groups
    ]
    assert collect_sorted_rows(
        count_distinct_by_window(
            create_events_df(spark, events), ["key"], "member", window
        )
    ) == sorted(expected)


@WINDOW_PARAMS
@given(EVENTS)
@example(DENSE_EVENTS)
def test_long_tail_pruning_preserves_rankings(spark, length, slide, events):
    counts_by_window = defaultdict(Counter)
    for (key, window_end), members in group_events_by_window(
        events, length, slide
    ).items():
        counts_by_window[window_end][key] = len(members)
    expected = [
        (window_end, rank, key, key_counts[key])
        for window_end, key_counts in counts_by_window.items()
        for rank, key in enumerate(
            sorted(key_counts, key=lambda key: (-key_counts[key], key))[:2], 1
        )
    ]
    window = SlidingWindow(timedelta(seconds=length), timedelta(seconds=slide))
    assert collect_sorted_rows(
        top_n_by_count(create_events_df(spark, events), "key", window, 2)
    ) == sorted(expected)


@pytest.mark.parametrize("length, slide", [(5, 0), (5, 6), (-5, -5), (1, 0.0005)])
def test_rejects_invalid_window_parameters(length, slide):
    with pytest.raises(ValueError):
        SlidingWindow(timedelta(seconds=length), timedelta(seconds=slide))


def test_top_n_rejects_zero_limit(spark):
    with pytest.raises(ValueError):
        top_n(spark.range(1), "id", 0)
