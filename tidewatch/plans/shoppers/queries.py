"""Entry points that run the shopper analyses on the tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.inputs import screen_actions
from tidewatch.plans.shoppers import activity, journeys
from tidewatch.plans.shoppers.conversion import run_conversion_model
from tidewatch.plans.shoppers.forecast import run_view_forecast
from tidewatch.plans.shoppers.recommendations import run_recommendations
from tidewatch.plans.shoppers.segments import run_segmentation
from tidewatch.sources.folders import new_workspace
from tidewatch.sources.tables import BEHAVIOR_EVENTS
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.replay import replay_table

ACTIONS_HOLDOUT_START = datetime(2025, 2, 28, tzinfo=timezone.utc)


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart events, favorites, purchases and distinct visitors per hour, per day and overall."""
    return activity.aggregate_traffic(BEHAVIOR_EVENTS.load(spark, data_dir))


def approx_category_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct viewers per day and over the trailing seven days."""
    sketches = activity.write_viewer_sketches(
        BEHAVIOR_EVENTS.load(spark, data_dir), new_workspace(spark, "viewers")
    )
    return activity.estimate_reach(sketches)


def stream_shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all shopper actions through the streaming job and return the sessions it emits."""
    replay = replay_table(spark, data_dir, BEHAVIOR_EVENTS, screen_actions)
    job = StreamJob.in_workspace(spark, "sessions", replay.layout)
    activity.start_sessions(job, replay.feed, replay.delay)
    return job.result(activity.SESSIONS_TABLE)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cart event as bought within one hour or abandoned."""
    return journeys.label_cart_outcomes(BEHAVIOR_EVENTS.load(spark, data_dir))


def view_cart_buy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each stage of the ordered view-cart-buy funnel, per day and item."""
    return journeys.count_funnel(BEHAVIOR_EVENTS.load(spark, data_dir))


def items_viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, return the three other items most often viewed directly after it."""
    return journeys.rank_next_items(BEHAVIOR_EVENTS.load(spark, data_dir))


def cart_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = ACTIONS_HOLDOUT_START
) -> DataFrame:
    """Return the one-hour purchase probability and actual outcome of each cart event from ``cutoff`` onward."""
    return run_conversion_model(
        BEHAVIOR_EVENTS.load(spark, data_dir),
        cutoff,
        new_workspace(spark, "cart-model"),
    )


def category_view_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = ACTIONS_HOLDOUT_START,
    hours: int = 72,
) -> DataFrame:
    """Return each category's forecast and actual hourly views from ``cutoff`` onward."""
    return run_view_forecast(
        BEHAVIOR_EVENTS.load(spark, data_dir),
        cutoff,
        hours,
        new_workspace(spark, "forecast"),
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = ACTIONS_HOLDOUT_START
) -> DataFrame:
    """Recommend ten unseen items to each shopper, based on actions before ``cutoff``."""
    return run_recommendations(
        BEHAVIOR_EVENTS.load(spark, data_dir),
        cutoff,
        new_workspace(spark, "recommendations"),
    )


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into five segments by action counts and return each shopper's counts and segment."""
    return run_segmentation(
        BEHAVIOR_EVENTS.load(spark, data_dir), new_workspace(spark, "segments")
    )
