"""Measure out-of-order arrival in a feed and its impact on a job that closes windows by watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least

from tidewatch.functions.times import period_number
from tidewatch.operators.sliding import SlidingWindow
from tidewatch.operators.timeline import RunningAggregate, Timeline
from tidewatch.sources.sinks import materialize


def with_latest_seen(
    df: DataFrame, arrival_order: Sequence[str], feeds: Sequence[str] = ()
) -> DataFrame:
    """Add ``latest_seen``, the maximum ``ts`` of the rows that arrived earlier, or null for the first row.

    An entire feed is a single hot key, so its timeline scans the input three times. The input is
    materialized first so that it is parsed only once; pass only the required columns.
    """
    timeline = Timeline.of(materialize(df, "arrivals"), feeds, arrival_order)
    return timeline.running(latest_seen=RunningAggregate.max(col("ts"))).rows()


def count_closed_windows(
    ts: Column, watermark: Column, window: SlidingWindow
) -> Column:
    """Count the windows containing ``ts`` that end at or before ``watermark``. A null watermark yields 0."""
    first, stop = window.span(ts)
    first_open = greatest(first, period_number(watermark, window.slide) + 1)
    return least(first_open, stop) - first
