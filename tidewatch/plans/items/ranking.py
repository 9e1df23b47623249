"""The hot-item ranking: the most viewed items of the past hour, every five minutes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tidewatch.functions.times import utc_date
from tidewatch.operators.ranking import top_n_by_count, rank_lines
from tidewatch.operators.reports import ReportLayout
from tidewatch.operators.sliding import SlidingWindow, aggregate_by_window
from tidewatch.plans.defaults import RANKINGS_TABLE, SLIDING_HOUR
from tidewatch.plans.inputs import (
    VIEW,
    behavior_is,
    validate_behavior_lines,
    get_valid_views,
)
from tidewatch.sources.sinks import replace_table

TOP_ITEMS = 3

# Banners and labels (time, item ID, views) for the batch and streaming item reports.
ITEM_REPORT = ReportLayout(
    "=" * 36 + "\n", "时间：", "商品ID", "浏览量", "=" * 36 + "\n\n"
)
LIVE_ITEM_REPORT = replace(ITEM_REPORT, opening="=" * 41)


def rank_items(
    actions: DataFrame, window: SlidingWindow = SLIDING_HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per window. ``actions`` must have ``item_id, behavior, ts``."""
    return top_n_by_count(actions.where(behavior_is(VIEW)), "item_id", window, n)


def run_hot_items(
    lines: DataFrame,
    output_dir: str,
    window: SlidingWindow = SLIDING_HOUR,
    n: int = TOP_ITEMS,
    strict: bool = False,
) -> DataFrame:
    """Rank items from raw behavior lines, overwriting ``<output_dir>/rankings`` and ``<output_dir>/quarantine``."""
    ranking = rank_lines(
        validate_behavior_lines(lines), behavior_is(VIEW), "item_id", window, n
    )
    return replace_table(
        ranking.set_aside(output_dir, strict), f"{output_dir}/{RANKINGS_TABLE}"
    )


def write_window_counts(
    events: DataFrame,
    output_dir: str,
    key: str = "item_id",
    window: SlidingWindow = SLIDING_HOUR,
) -> DataFrame:
    """Write view counts per key and window to ``<output_dir>/counts``, partitioned by window end date."""
    counts = aggregate_by_window(
        get_valid_views(events, key), [key], window, view_count=count("*")
    )
    counts_with_date = counts.withColumn("window_date", utc_date("window_end"))
    return replace_table(
        counts_with_date, f"{output_dir}/counts", partition_by="window_date"
    ).drop("window_date")
