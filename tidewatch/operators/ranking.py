"""Compute top-N rankings per window and rank changes between consecutive windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from tidewatch.functions.times import period_number, shift_timestamp
from tidewatch.operators.screening import ValidationResult, ValidatedLines
from tidewatch.operators.sizing import repartition_by_keys
from tidewatch.operators.skew import salt
from tidewatch.operators.sliding import (
    FIRST_WINDOW_COL,
    STOP_WINDOW_COL,
    SlidingWindow,
    explode_windows,
    flatten_spans,
    aggregate_by_span,
)


def top_n(
    scores: DataFrame,
    key: str,
    n: int,
    by: str = "view_count",
    within: Sequence[str] = ("window_end",),
    tasks: int | None = None,
) -> DataFrame:
    """Return the ``n`` rows per group with the highest ``by``, with a 1-based ``rank``; ties go to the smaller key.

    For ``n`` up to 1000, Spark limits each group to ``n`` rows per partition before the shuffle,
    so no task receives a large group in full. With many groups, set ``tasks``: each group is then
    salted across that many partitions, and only the top ``n`` rows per salt reach the final ranking.
    """
    if n < 1:
        raise ValueError("a ranking needs at least one place")

    def rank_within(partition_cols: Sequence[str | Column]) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc(by), key)
        )

    if tasks:
        salted_keys = [*within, salt(key, tasks)]
        candidates = (
            repartition_by_keys(scores, salted_keys, tasks)
            .withColumn("_rank", rank_within(salted_keys))
            .where(col("_rank") <= n)
        )
        scores = repartition_by_keys(candidates.drop("_rank"), within, tasks)
    other_cols = [name for name in scores.columns if name not in (*within, key)]
    return scores.select(
        *within, rank_within(within).alias("rank"), key, *other_cols
    ).where(col("rank") <= n)


def top_n_by_count(
    events: DataFrame, key: str, window: SlidingWindow, n: int
) -> DataFrame:
    """Return the ``n`` keys with the most events in each window: ``window_end, rank, <key>, view_count``."""
    return top_n_of_spans(
        aggregate_by_span(events, [key], window, view_count=count("*")), key, window, n
    )


def rank_lines(
    lines: ValidatedLines, condition: Column, key: str, window: SlidingWindow, n: int
) -> ValidationResult:
    """Return :func:`top_n_by_count` of lines matching ``condition``, plus rejected lines, reading the text only once."""
    first, stop = window.span("ts")
    counts = lines.count_by(
        {key: col(key), FIRST_WINDOW_COL: first, STOP_WINDOW_COL: stop}, condition
    )
    spans = counts.accepted.withColumnRenamed("line_count", "view_count")
    return ValidationResult(
        top_n_of_spans(spans, key, window, n), counts.rejected, counts.source
    )


def top_n_of_spans(
    spans: DataFrame,
    key: str,
    window: SlidingWindow,
    n: int,
    by: str = "view_count",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the ``n`` keys with the highest positive sum of ``by`` in each window, given one row per key and span.

    The long tail is pruned before spans are exploded into windows: a span's n-th highest total is a threshold
    that ``n`` keys reach in every window of the span, so a key whose full sum is below it cannot be in the top ``n``.
    If ``per`` is given, each combination of values in those columns is ranked separately.
    """
    thresholds = top_n(
        spans, key, n, by, within=[*per, FIRST_WINDOW_COL, STOP_WINDOW_COL]
    ).where((col("rank") == n) & (col(by) > 1))
    thresholds = thresholds.select(
        *(
            col(name).alias(f"bar_{name}")
            for name in (*per, FIRST_WINDOW_COL, STOP_WINDOW_COL, by)
        )
    )
    is_below_threshold = [
        col(name) == col(f"bar_{name}") for name in (*per, FIRST_WINDOW_COL)
    ]
    is_below_threshold += [
        col(STOP_WINDOW_COL) <= col(f"bar_{STOP_WINDOW_COL}"),
        col(by) < col(f"bar_{by}"),
    ]
    keys = [*per, key]
    totals = flatten_spans(
        spans, keys, spans.drop(*keys, FIRST_WINDOW_COL, STOP_WINDOW_COL).columns
    ).where(col(by) > 0)
    candidates = totals.join(thresholds, is_below_threshold, "left_anti")
    return top_n(
        explode_windows(candidates, keys, window),
        key,
        n,
        by,
        within=["window_end", *per],
    )


def find_rank_streaks(ranking: DataFrame, key: str, window: SlidingWindow) -> DataFrame:
    """Return one row for each run of consecutive windows in which a key is ranked."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("window_end"))
    return (
        ranking.withColumn(
            "streak", period_number("window_end", window.slide) - row_number
        )
        .groupBy(key, "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("view_count").alias("peak_views"),
        )
        .drop("streak")
    )


def find_rank_changes(ranking: DataFrame, key: str, window: SlidingWindow) -> DataFrame:
    """Return one row for each change in a key's rank from the previous window: entered, left, up or down."""
    rank = col("rank")
    previous_rank = col("previous_rank")

    def make_rank_entry(
        window_end: Column, previous: Column, current: Column
    ) -> Column:
        return struct(
            window_end.alias("window_end"),
            previous.alias("previous_rank"),
            current.alias("rank"),
        )

    unranked = lit(None).cast("int")
    current_window_entry = make_rank_entry(col("window_end"), unranked, rank)
    next_window_entry = make_rank_entry(
        shift_timestamp("window_end", window.slide), rank, unranked
    )
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
    )
    return (
        ranking.select(key, inline(array(current_window_entry, next_window_entry)))
        .groupBy("window_end", key)
        .agg(F.max(previous_rank).alias("previous_rank"), F.max(rank).alias("rank"))
        .where(~rank.eqNullSafe(previous_rank))
        .withColumn("movement", movement.otherwise("down"))
    )
