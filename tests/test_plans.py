"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from tests.support import START_EPOCH_SECONDS
from tidewatch.operators.timeline import RunningAggregate, Timeline
from tidewatch.plans.ingest.loading import load_lines
from tidewatch.plans.inputs import (
    screen_access_lines,
    screen_actions,
    screen_logins,
    screen_orders,
)
from tidewatch.plans.items.ranking import rank_items
from tidewatch.plans.logins.accounts import find_takeovers
from tidewatch.plans.logins.alerts import burst_alerts, sequence_alerts
from tidewatch.plans.orders.payments import payment_status
from tidewatch.plans.traffic.ranking import find_spikes
from tidewatch.sources.tables import (
    ACCESS_LINES,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
)


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator counting the rows read from it across all queries."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_ranking_scans_three_columns_once_and_limits_rows_before_final_shuffle(
    spark, shop_tables, executed_plan
):
    plan = executed_plan(
        rank_items(
            screen_actions(BEHAVIOR_EVENTS.load(spark, shop_tables), "item_id").accepted
        )
    )

    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<item_id:bigint,behavior:string,event_time:bigint>"
    ]
    assert "PushedFilters: []" not in plan
    assert re.search(r"WindowGroupLimit \[window_end.*Partial", plan)
    assert not re.search("Expand|GlobalLimit|SinglePartition", plan)


def test_each_line_is_split_and_its_timestamp_parsed_once(
    spark, shop_tables, executed_plan
):
    plan = executed_plan(
        find_spikes(screen_access_lines(ACCESS_LINES.load(spark, shop_tables)).accepted)
    )
    assert plan.count("split(") == plan.count("RLIKE(") == 1


def test_payment_status_shuffles_once_without_hot_keys(
    spark, shop_tables, executed_plan
):
    plan = executed_plan(
        payment_status(screen_orders(ORDER_EVENTS.load(spark, shop_tables)).accepted)
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("rule", [burst_alerts, sequence_alerts, find_takeovers])
def test_sliced_rules_avoid_python_udfs_cross_joins_and_single_partition(
    spark, odd_tables, tiny_slices, executed_plan, rule
):
    plan = executed_plan(
        rule(screen_logins(LOGIN_EVENTS.load(spark, odd_tables)).accepted)
    )
    assert "_slice" in plan
    assert not re.search("Python|Pandas|NestedLoop|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "rule", [burst_alerts, sequence_alerts, find_takeovers, payment_status]
)
def test_sliced_rules_scan_their_input_at_most_three_times(
    spark, odd_tables, tiny_slices, rule
):
    table, validate = (
        (ORDER_EVENTS, screen_orders)
        if rule is payment_status
        else (LOGIN_EVENTS, screen_logins)
    )
    events_df = validate(table.load(spark, odd_tables)).accepted
    instrumented_df, rows_read = with_read_counter(events_df)
    assert rule(instrumented_df).collect()
    assert rows_read.value == 3 * events_df.count()


def test_load_parses_each_line_once(spark, odd_tables, tmp_path):
    lines_df = ACCESS_LINES.load(spark, odd_tables)
    instrumented_df, rows_read = with_read_counter(lines_df)
    load_result = load_lines(screen_access_lines(instrumented_df), str(tmp_path))
    assert (
        rows_read.value
        == load_result.accepted + load_result.rejected
        == lines_df.count()
    )


@pytest.mark.parametrize("copies, has_own_shuffle", [(10, False), (100_000, True)])
def test_deduplication_adds_shuffle_only_for_heavily_duplicated_rows(
    spark, executed_plan, copies, has_own_shuffle
):
    df = (
        spark.range(300_000)
        .selectExpr(f"greatest(id, {copies}) AS event_id")
        .selectExpr("*", "event_id % 2 AS key")
    )
    counts_df = (
        Timeline.of(df, ["key"], ["event_id"])
        .distinct()
        .running(before=RunningAggregate.count(lit(True)))
        .rows()
    )
    max_count_df = counts_df.agg(F.max("before"))

    assert (
        bool(re.search(r"hashpartitioning\(event_id", executed_plan(max_count_df)))
        == has_own_shuffle
    )
    assert max_count_df.first()[0] == (300_000 - copies) // 2 - 1


def test_deduplication_uses_single_sort_without_hash_aggregate(spark, executed_plan):
    df = spark.range(100).selectExpr(
        "id % 50 AS event_id", "id % 2 AS key", "id % 10 AS value"
    )
    counts_df = (
        Timeline.of(df, ["key"], ["event_id"])
        .distinct()
        .running(before=RunningAggregate.count(lit(True)))
        .rows()
    )
    plan = executed_plan(counts_df)

    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
    assert counts_df.count() == 50


def test_skewed_order_with_identical_timestamps_is_split_across_partitions(spark):
    is_hot_key = col("id") % 2 == 0
    events_df = spark.range(1_000_000).select(
        col("id").alias("event_id"),
        when(is_hot_key, -1).otherwise(col("id")).alias("order_id"),
        lit("create").alias("event_type"),
        when(is_hot_key, START_EPOCH_SECONDS)
        .otherwise(START_EPOCH_SECONDS + col("id"))
        .alias("event_time"),
    )
    timeout_count = count_if(col("status") == "timeout")
    partition_counts_df = (
        payment_status(screen_orders(events_df).accepted)
        .groupBy(spark_partition_id())
        .agg(timeout_count)
    )

    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 1_000_000 and max(sizes) < 300_000
