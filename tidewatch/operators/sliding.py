"""Sliding window aggregations that avoid shuffling each row once per window.

Windows are indexed by their end: window ``k`` ends ``k`` slides after the epoch. Each row belongs to a
*span*, a range of consecutive windows. Rows are pre-aggregated to one total per key and span; a running
sum then adds each total at the start of its span and subtracts it at the end. The number of rows that one
key sends to a task is therefore bounded by the number of slides in the data, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    timestamp_millis,
)

from tidewatch.functions.times import (
    to_interval_string,
    to_millis,
    period_number,
    shift_timestamp,
)
from tidewatch.operators.sizing import repartition_by_keys, estimate_task_count

FIRST_WINDOW_COL = "first_window"
STOP_WINDOW_COL = "stop_window"


@dataclass(frozen=True)
class SlidingWindow:
    """Windows of ``length`` that end at every multiple of ``slide``. The start is inclusive and the end exclusive."""

    length: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not 0 < to_millis(self.slide) <= to_millis(self.length):
            raise ValueError(
                "a window's slide must be positive and no longer than the window"
            )

    def span(self, ts: Column | str) -> list[Column]:
        """Return the first (inclusive) and stop (exclusive) indices of the windows that contain ``ts``."""
        # A null timestamp gets an empty span. Non-nullable spans also stop joins from inferring extra
        # filters, which would prevent Spark from reusing one shuffle for two uses of the same totals.
        return [
            coalesce(period_number(boundary, self.slide) + 1, lit(0)).alias(name)
            for name, boundary in (
                (FIRST_WINDOW_COL, ts),
                (STOP_WINDOW_COL, shift_timestamp(ts, self.length)),
            )
        ]

    def end_of(self, window_index: Column) -> Column:
        """Return the end timestamp of the window with the given index."""
        return timestamp_millis(window_index * to_millis(self.slide))

    def of(self, ts: Column | str) -> Column:
        """Return the equivalent native ``F.window`` grouping column, which supports watermarks."""
        start_offset = -self.length % self.slide
        return F.window(
            ts,
            to_interval_string(self.length),
            to_interval_string(self.slide),
            to_interval_string(start_offset),
        )


def aggregate_by_window(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow, **aggregates: Column
) -> DataFrame:
    """Compute additive aggregates, such as counts, per key and ``window_end``, omitting all-zero windows."""
    return sum_spans(
        aggregate_by_span(events, keys, window, **aggregates),
        keys,
        window,
        list(aggregates),
    )


def aggregate_by_span(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow, **aggregates: Column
) -> DataFrame:
    """Aggregate events by key and by the span of windows that contain their ``ts``."""
    return events.groupBy(*keys, *window.span("ts")).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )


def trim_overlaps(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each key's overlapping spans so that every window is covered only by the earliest span containing it."""
    previous_stop = lag(STOP_WINDOW_COL).over(
        Window.partitionBy(*keys).orderBy(FIRST_WINDOW_COL, STOP_WINDOW_COL)
    )
    return spans.withColumn(
        FIRST_WINDOW_COL, greatest(col(FIRST_WINDOW_COL), previous_stop)
    )


def sum_spans(
    spans: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum the non-negative ``value_cols`` per key and ``window_end`` over all spans that cover the window."""
    return explode_windows(flatten_spans(spans, keys, value_cols), keys, window)


def flatten_spans(
    spans: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Convert each key's overlapping spans into disjoint spans over which the sums of ``value_cols`` are constant.

    ``spans`` should have about one row per key and span, as returned by :func:`aggregate_by_span`.
    """
    start_delta = struct(FIRST_WINDOW_COL, *value_cols)
    stop_delta = struct(
        col(STOP_WINDOW_COL).alias(FIRST_WINDOW_COL),
        *((-col(name)).alias(name) for name in value_cols),
    )
    window_spec = Window.partitionBy(*keys).orderBy(FIRST_WINDOW_COL)
    cumulative_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = [
        F.sum(name).over(cumulative_frame).alias(name) for name in value_cols
    ]
    return (
        repartition_by_keys(spans, keys, estimate_task_count(spans))
        .select(*keys, inline(array(start_delta, stop_delta)))
        .select(
            *keys,
            FIRST_WINDOW_COL,
            lead(FIRST_WINDOW_COL).over(window_spec).alias(STOP_WINDOW_COL),
            *running_sums,
        )
        .where(
            (col(FIRST_WINDOW_COL) < col(STOP_WINDOW_COL))
            & (greatest(lit(0), *value_cols) > 0)
        )
    )


def explode_windows(
    spans: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Explode each non-empty span into one row per ``window_end`` that it covers."""
    value_cols = spans.drop(*keys, FIRST_WINDOW_COL, STOP_WINDOW_COL).columns
    exploded_df = spans.withColumn(
        "_number", explode(sequence(FIRST_WINDOW_COL, col(STOP_WINDOW_COL) - 1))
    )
    return exploded_df.select(
        *keys, window.end_of(col("_number")).alias("window_end"), *value_cols
    )


def count_distinct_by_window(
    events: DataFrame, keys: Sequence[str], distinct_col: str, window: SlidingWindow
) -> DataFrame:
    """Compute ``row_count`` and the exact ``distinct_count`` of non-null ``distinct_col`` per key and ``window_end``."""
    return sum_spans(
        count_distinct_by_span(events, keys, distinct_col, window),
        keys,
        window,
        ["row_count", "distinct_count"],
    )


def count_distinct_by_span(
    events: DataFrame, keys: Sequence[str], distinct_col: str, window: SlidingWindow
) -> DataFrame:
    """Return spans whose ``row_count`` and ``distinct_count`` sum to the counts of each window."""
    return count_distinct_members(
        aggregate_by_span(events, [*keys, distinct_col], window, rows=count("*")),
        keys,
        distinct_col,
    )


def count_distinct_members(
    spans: DataFrame, keys: Sequence[str], distinct_col: str
) -> DataFrame:
    """Compute :func:`count_distinct_by_span` from pre-aggregated ``rows`` counts per key, ``distinct_col`` and span.

    No set of distinct values is collected. Each value contributes 1 to the windows of each of its spans
    that its previous span does not cover, which makes the distinct count additive.
    """
    spans = spans.withColumn("_whole", col(FIRST_WINDOW_COL))
    zero = lit(0).cast("bigint")
    non_null_flag = col(distinct_col).isNotNull().cast("bigint")
    row_contribution = struct(
        col("_whole").alias(FIRST_WINDOW_COL), col("rows"), zero.alias("members")
    )
    distinct_contribution = struct(
        col(FIRST_WINDOW_COL), zero.alias("rows"), non_null_flag.alias("members")
    )
    return (
        trim_overlaps(spans, [*keys, distinct_col])
        .select(
            *keys,
            STOP_WINDOW_COL,
            inline(array(row_contribution, distinct_contribution)),
        )
        .groupBy(*keys, FIRST_WINDOW_COL, STOP_WINDOW_COL)
        .agg(F.sum("rows").alias("row_count"), F.sum("members").alias("distinct_count"))
    )
