"""Shopper journey analyses: cart abandonment, conversion funnels and item-to-item transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from tidewatch.functions.times import HOUR, MINUTE, utc_date
from tidewatch.operators.patterns import count_transitions, find_follow_ups
from tidewatch.operators.ranking import top_n
from tidewatch.operators.timeline import RunningAggregate, Timeline
from tidewatch.plans.inputs import BUY, CART, VIEW, behavior_is, screen_actions

CART_LIMIT = HOUR


def item_actions(events: DataFrame, *behaviors: str) -> DataFrame:
    """Return the actions matching ``behaviors`` that have a user ID, an item ID and a valid timestamp."""
    return screen_actions(events, "user_id", "item_id").accepted.where(
        behavior_is(*behaviors)
    )


def label_cart_outcomes(events: DataFrame, limit: timedelta = CART_LIMIT) -> DataFrame:
    """Label each distinct cart event ``bought`` if the user buys the item within ``limit``, else ``abandoned``."""
    timeline = Timeline.of(
        item_actions(events, CART, BUY).drop("category_id"), ["user_id", "item_id"]
    ).distinct()
    return find_follow_ups(timeline, behavior_is(CART), behavior_is(BUY), limit).select(
        "event_id",
        "user_id",
        "item_id",
        col("ts").alias("cart_ts"),
        when(col("follow_ts").isNull(), "abandoned")
        .otherwise("bought")
        .alias("status"),
        col("follow_ts").alias("buy_ts"),
    )


def count_funnel(events: DataFrame) -> DataFrame:
    """Count the users who reach each stage of the ordered view-cart-buy funnel, per day and item."""
    actions = (
        item_actions(events, VIEW, CART, BUY)
        .drop("category_id")
        .withColumn("event_date", utc_date("ts"))
    )
    funnel_keys = ["event_date", "item_id", "user_id"]
    sort_key = struct("ts", "event_id")
    stage = (
        when(behavior_is(VIEW), 1)
        .when(behavior_is(CART) & col("first_view").isNotNull(), 2)
        .when(behavior_is(BUY) & (col("last_cart") > col("first_view")), 3)
    )
    return (
        Timeline.of(actions, funnel_keys)
        .distinct()
        .running(
            first_view=RunningAggregate.min(when(behavior_is(VIEW), sort_key)),
            last_cart=RunningAggregate.max(when(behavior_is(CART), sort_key)),
        )
        .rows()
        .where(stage.isNotNull())
        .groupBy(funnel_keys)
        .agg(F.max(stage).alias("stage"))
        .groupBy("event_date", "item_id")
        .agg(
            *(
                count_if(col("stage") >= n).alias(name)
                for n, name in enumerate(["viewed", "carted", "bought"], 1)
            )
        )
    )


def rank_next_items(
    events: DataFrame, n: int = 3, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """For each item, return the ``n`` other items that shoppers most often view directly after it."""
    views = item_actions(events, VIEW).select("user_id", "ts", "event_id", "item_id")
    timeline = Timeline.of(views, ["user_id"]).distinct()
    transitions = count_transitions(timeline, "item_id", max_gap).toDF(
        "item_id", "next_item_id", "move_count"
    )
    return top_n(
        transitions, "next_item_id", n, "move_count", ["item_id"], timeline.tasks
    )
