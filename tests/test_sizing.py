"""Test that the number of sort tasks scales with input size, regardless of the session's shuffle partition count."""

import math
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    LOW_HOT_KEY_THRESHOLD_CONF,
    collect_sorted_rows,
    collect_sql_rows,
)
from tidewatch.operators.sizing import TASK_INPUT_BYTES
from tidewatch.plans.items import variants
from tidewatch.plans.shoppers import conversion, journeys
from tidewatch.session import MIN_HOT_KEY_ROWS, session_settings
from tidewatch.sources.tables import BEHAVIOR_EVENTS

TASKS = 13


@pytest.fixture
def events(spark, odd_tables):
    """Yield behavior events with hot keys, with the per-task input size set to produce ``TASKS`` tasks."""
    size_bytes = Path(odd_tables, "behavior_events.parquet").stat().st_size
    with session_settings(
        spark,
        {
            **LOW_HOT_KEY_THRESHOLD_CONF,
            TASK_INPUT_BYTES: str(math.ceil(size_bytes / TASKS)),
        },
    ):
        yield BEHAVIOR_EVENTS.load(spark, odd_tables)


@pytest.fixture
def sized_shuffles(capsys):
    def get_leading_shuffle_keys(df):
        df.explain()
        return set(
            re.findall(
                rf"Exchange hashpartitioning\((\w+)#[^)]*, {TASKS}\)",
                capsys.readouterr().out,
            )
        )

    return get_leading_shuffle_keys


def test_funnel_partitions_scale_with_input_size(events, odd_tables, sized_shuffles):
    funnel = journeys.count_funnel(events)
    assert sized_shuffles(funnel) == {"event_date"}
    assert collect_sorted_rows(funnel) == collect_sql_rows(
        odd_tables, "view_cart_buy_funnel"
    )


def test_cart_feature_partitions_scale_with_input_size(spark, events, sized_shuffles):
    carts = conversion.build_cart_features(events)
    assert sized_shuffles(carts) == {"user_id", "scope", "event_id"}
    with session_settings(spark, {TASK_INPUT_BYTES: str(2**40)}):
        assert collect_sorted_rows(carts) == collect_sorted_rows(
            conversion.build_cart_features(events)
        )


def test_cart_features_are_distributed_across_all_partitions(events):
    carts = conversion.build_cart_features(events).withColumn(
        "task", spark_partition_id()
    )
    assert {cart.task for cart in carts.collect()} == set(range(TASKS))


def test_next_item_partitions_scale_with_input_size(events, odd_tables, sized_shuffles):
    ranking = journeys.rank_next_items(events)
    assert sized_shuffles(ranking) == {"user_id", "item_id"}
    assert collect_sorted_rows(ranking) == collect_sql_rows(
        odd_tables, "items_viewed_next"
    )


def test_next_item_ranking_uses_three_input_sized_shuffles(
    spark, events, odd_tables, capsys
):
    with session_settings(spark, {MIN_HOT_KEY_ROWS: str(2**30)}):
        ranking = journeys.rank_next_items(events)
    ranking.explain()
    assert (
        re.findall(r"Exchange .*, (\d+)\), [A-Z]", capsys.readouterr().out)
        == [str(TASKS)] * 3
    )
    assert collect_sorted_rows(ranking) == collect_sql_rows(
        odd_tables, "items_viewed_next"
    )


def test_trend_running_sum_partitions_scale_with_input_size(
    events, odd_tables, sized_shuffles
):
    ranking = variants.rank_by_gain(events)
    assert sized_shuffles(ranking) == {"item_id"}
    assert collect_sorted_rows(ranking) == collect_sql_rows(
        odd_tables, "trending_items"
    )


def test_rate_limit_partitions_scale_with_input_size(
    events, odd_tables, sized_shuffles, tmp_path
):
    assert sized_shuffles(variants.flag_excess_views(events)) == {"user_id"}
    ranking = variants.run_rate_limited_ranking(events, str(tmp_path))
    assert collect_sorted_rows(ranking) == collect_sql_rows(
        odd_tables, "hot_items_without_floods"
    )
