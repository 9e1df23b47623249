"""Test that ``Timeline`` matches standard window functions regardless of how hot keys are split."""

import itertools

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import collect_sorted_rows
from tidewatch.operators.slicing import SLICE_COL, split_hot_keys
from tidewatch.operators.timeline import RunningAggregate, Timeline
from tidewatch.session import MIN_HOT_KEY_ROWS, session_settings

ROWS = st.lists(
    st.tuples(st.sampled_from([0, 0, 0, 1, 2]), st.integers(0, 5), st.integers(0, 9)),
    min_size=25,
)


@given(ROWS)
@example([(0, 0, i * 7 % 10) for i in range(40)])
def test_matches_brute_force(spark, tiny_slices, generated_rows):
    rows = sorted(
        (key, time, row_id, value)
        for row_id, (key, time, value) in enumerate(generated_rows)
    )
    value = col("value")
    result = (
        Timeline.of(
            spark.createDataFrame(rows, "key int, time int, id int, value int"),
            ["key"],
            ["time", "id"],
        )
        .running(
            most=RunningAggregate.max(value), odd=RunningAggregate.count(value % 2 == 1)
        )
        .reversed()
        .running(least_later=RunningAggregate.min(value))
        .reversed()
        .where(value > 2)
        .lead(5, ahead=value)
        .lag(behind=value)
        .rows()
    )

    expected = []
    for row in (row for row in rows if row[3] > 2):
        preceding = [other[3] for other in rows if other[0] == row[0] and other < row]
        following = [other[3] for other in rows if other[0] == row[0] and other > row]
        lead_value = [*(x for x in following if x > 2), *[None] * 5][4]
        lag_value = [None, *(x for x in preceding if x > 2)][-1]
        aggregates = (
            max(preceding, default=None),
            sum(x % 2 for x in preceding),
            min(following, default=None),
        )
        expected.append((*row, *aggregates, lead_value, lag_value))
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize("min_hot_rows", ["2", "100000"])
def test_distinct_removes_only_exact_duplicates(spark, min_hot_rows):
    unique_rows = list(itertools.product([None, 1], range(2000), [None, "", "a"]))
    df = spark.createDataFrame(
        unique_rows + unique_rows[::2], "key int, time int, word string"
    )
    with session_settings(spark, {MIN_HOT_KEY_ROWS: min_hot_rows}):
        assert (
            collect_sorted_rows(Timeline.of(df, ["key"], ["time"]).distinct().rows())
            == unique_rows
        )


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    df = spark.range(300_000).select(
        when(col("id") < 100_000, -1).otherwise(col("id")).alias("key"),
        lit(0).alias("time"),
        "id",
    )
    slice_sizes = (
        split_hot_keys(df, ["key"], ["time", "id"], shares=32, min_rows=1024)
        .rows.groupBy("key", SLICE_COL)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 2 * 300_000 / 32
    assert slice_sizes.where((col("key") >= 0) & (col(SLICE_COL) > 0)).isEmpty()


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(100_000).withColumn("key", col("id") % 1000)
    assert split_hot_keys(df, ["key"], ["id"], shares=16, min_rows=1024) is None


def test_repeatable_slice_boundaries_do_not_depend_on_partitioning(spark):
    def get_slice_boundaries(num_partitions):
        df = spark.range(50_000, numPartitions=num_partitions)
        sliced = split_hot_keys(df, [], ["id"], shares=8, min_rows=256, repeatable=True)
        return collect_sorted_rows(sliced.rows.groupBy(SLICE_COL).agg(F.min("id")))

    assert get_slice_boundaries(1) == get_slice_boundaries(7)
