"""Entry points for the item queries, each reading its input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions.times import HOUR
from tidewatch.operators.ranking import find_rank_streaks
from tidewatch.operators.reports import publish_reports
from tidewatch.plans.defaults import RANKINGS_TABLE, SLIDING_HOUR
from tidewatch.plans.inputs import (
    screen_actions,
    validate_behavior_lines,
    screen_messages,
)
from tidewatch.plans.items import live, variants
from tidewatch.plans.items.backfill import RankingStore
from tidewatch.plans.items.ranking import (
    ITEM_REPORT,
    rank_items,
    run_hot_items,
    write_window_counts,
)
from tidewatch.sources.folders import new_workspace
from tidewatch.sources.tables import BEHAVIOR_EVENTS, BEHAVIOR_LINES, BEHAVIOR_MESSAGES
from tidewatch.sources.text import read_lines, restore_files
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.replay import TableReplay, replay_table
from tidewatch.streaming.topics import FolderTopic, StartingPosition


def hot_items_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items of the past hour, every five minutes, from the behavior text files."""
    files = restore_files(BEHAVIOR_LINES.load(spark, data_dir))
    return run_hot_items(read_lines(spark, files), new_workspace(spark, "hot-items"))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the item ranking of each one-hour sliding window as a text report."""
    ranking = rank_items(
        validate_behavior_lines(BEHAVIOR_LINES.load(spark, data_dir)).accepted
    )
    return publish_reports(
        ranking, "item_id", ITEM_REPORT, new_workspace(spark, "item-reports")
    )


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in each one-hour sliding window."""
    return write_window_counts(
        BEHAVIOR_EVENTS.load(spark, data_dir), new_workspace(spark, "item-counts")
    )


def hot_items_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the behavior lines into the stored history and return the rankings whose items or counts changed."""
    store = RankingStore(spark, new_workspace(spark, "ranking-store"))
    store.load_history(BEHAVIOR_EVENTS.load(spark, data_dir))
    return store.merge(BEHAVIOR_LINES.name, BEHAVIOR_LINES.load(spark, data_dir))


def hot_categories_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed categories per one-hour sliding window, with distinct item count and view share."""
    return variants.rank_categories(BEHAVIOR_EVENTS.load(spark, data_dir))


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's three most viewed items per one-hour sliding window."""
    return variants.rank_within_categories(BEHAVIOR_EVENTS.load(spark, data_dir))


def hot_items_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the most distinct viewers per one-hour sliding window."""
    return variants.rank_by_viewers(BEHAVIOR_EVENTS.load(spark, data_dir))


def hot_items_without_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items, excluding views that exceed the rate limit per user and item."""
    return variants.run_rate_limited_ranking(
        BEHAVIOR_EVENTS.load(spark, data_dir), new_workspace(spark, "floods")
    )


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the largest hour-over-hour increase in views, every five minutes."""
    return variants.rank_by_gain(BEHAVIOR_EVENTS.load(spark, data_dir))


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks of consecutive windows in the top three."""
    actions = screen_actions(BEHAVIOR_EVENTS.load(spark, data_dir), "item_id").accepted
    return find_rank_streaks(rank_items(actions), "item_id", SLIDING_HOUR)


def hot_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each top item's conversion rate: the share of viewers who bought it within an hour."""
    return variants.measure_conversion(BEHAVIOR_EVENTS.load(spark, data_dir))


def stream_hot_items_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full topic through the streaming job and return the rankings it emits."""
    replay = replay_table(spark, data_dir, BEHAVIOR_MESSAGES, screen_messages)
    job = StreamJob.in_workspace(spark, "live-hot-items", replay.layout)
    live.start_hot_items(job, replay.feed, replay.delay)
    return job.result(RANKINGS_TABLE)


def stream_hot_items_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items from the latest offset, a third of the way into the topic, with no watermark delay and one restart.

    The topic is unbounded, so windows still open after the last message are not emitted.
    """
    source = TableReplay(spark, data_dir, BEHAVIOR_MESSAGES)
    topic = FolderTopic(source.path)
    output_dir = new_workspace(spark, "live-hot-items")
    source.deliver(batches=1)
    for num_batches in (1, None):
        job = StreamJob(spark, output_dir, layout=source.layout)
        messages = topic.subscribe(job, StartingPosition.LATEST)
        source.deliver(num_batches)
        live.start_hot_items(job, messages)
        job.wait()
    return job.table(RANKINGS_TABLE)


def stream_hot_items_provisional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provisional rankings for the windows open after the last message, with a one-hour watermark delay."""
    source = TableReplay(spark, data_dir, BEHAVIOR_MESSAGES)
    job = StreamJob.in_workspace(spark, "item-dashboard", source.layout)
    dashboard = live.start_dashboard(job, source.deliver(), delay=HOUR)
    job.wait()
    return dashboard.read()


def stream_hot_items_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming item rankings after deduplicating redelivered actions."""
    replay = replay_table(spark, data_dir, BEHAVIOR_EVENTS, screen_actions)
    job = StreamJob.in_workspace(spark, "deduplicated-hot-items", replay.layout)
    live.start_deduplicated_hot_items(job, replay.feed, replay.delay)
    return job.result(RANKINGS_TABLE)


def stream_approx_window_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view counts and approximate distinct viewers per one-hour sliding window from the streaming job."""
    replay = replay_table(spark, data_dir, BEHAVIOR_MESSAGES, screen_messages)
    job = StreamJob.in_workspace(spark, "audience", replay.layout)
    live.start_audience_estimate(job, replay.feed, replay.delay)
    return job.result(live.AUDIENCE_TABLE)
