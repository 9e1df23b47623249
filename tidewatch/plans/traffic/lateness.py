"""Measure the late data that a streaming URL ranking would drop by evaluating each line of the stored log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from tidewatch.functions.times import SECOND, shift_timestamp
from tidewatch.operators.disorder import count_closed_windows, with_latest_seen
from tidewatch.operators.sliding import (
    FIRST_WINDOW_COL,
    STOP_WINDOW_COL,
    SlidingWindow,
    aggregate_by_span,
    sum_spans,
)
from tidewatch.plans.defaults import SLIDING_MINUTE
from tidewatch.plans.inputs import is_get_request
from tidewatch.plans.traffic.ranking import ALLOWED_LATENESS
from tidewatch.sources.tables import ACCESS_LINES


def count_with_lateness(
    access_log: DataFrame,
    delay: timedelta = ALLOWED_LATENESS,
    window: SlidingWindow = SLIDING_MINUTE,
) -> DataFrame:
    """Count the requests that arrived before and after the window closed, per URL and window."""
    requests = _requests_in_arrival_order(access_log, "url").withColumn(
        "missed", _count_missed_windows(delay, window)
    )
    first_open_window = col(FIRST_WINDOW_COL) + col("missed")
    count = col("requests")
    zero = lit(0).cast("bigint")
    dropped_span = struct(
        FIRST_WINDOW_COL,
        first_open_window.alias(STOP_WINDOW_COL),
        zero.alias("view_count"),
        count.alias("dropped_count"),
    )
    on_time_span = struct(
        first_open_window.alias(FIRST_WINDOW_COL),
        STOP_WINDOW_COL,
        count.alias("view_count"),
        zero.alias("dropped_count"),
    )
    spans = (
        aggregate_by_span(requests, ["url", "missed"], window, requests=F.count("*"))
        .select("url", inline(array(dropped_span, on_time_span)))
        .where(col(FIRST_WINDOW_COL) < col(STOP_WINDOW_COL))
    )
    return sum_spans(spans, ["url"], window, ["view_count", "dropped_count"])


def sweep_allowed_lateness(
    access_log: DataFrame,
    allowed_seconds: Sequence[int] = (0, 2, 5, 10, 30, 60, 300),
    window: SlidingWindow = SLIDING_MINUTE,
) -> DataFrame:
    """Count the requests that miss some or all of their windows for each allowed lateness, in a single pass."""
    first_window, stop_window = window.span("ts")

    def build_metrics(seconds: int) -> Column:
        missed_windows = _count_missed_windows(seconds * SECOND, window)
        return struct(
            lit(seconds).alias("allowed_seconds"),
            F.count("*").alias("request_count"),
            count_if(missed_windows > 0).alias("late_count"),
            count_if(missed_windows == stop_window - first_window).alias("lost_count"),
            coalesce(F.sum(missed_windows), lit(0)).alias("missed_windows"),
        )

    metrics = array(*(build_metrics(seconds) for seconds in allowed_seconds))
    return (
        _requests_in_arrival_order(access_log)
        .agg(metrics.alias("table"))
        .select(inline("table"))
    )


def _requests_in_arrival_order(access_log: DataFrame, *columns: str) -> DataFrame:
    order_cols = ACCESS_LINES.arrival_order
    return with_latest_seen(
        access_log.select(*order_cols, "ts", "method", *columns), order_cols
    ).where(is_get_request())


def _count_missed_windows(delay: timedelta, window: SlidingWindow) -> Column:
    return count_closed_windows(
        col("ts"), shift_timestamp("latest_seen", -delay), window
    )
