"""Ranking variants over typed behavior events: by category, by distinct viewers, by growth, and rate-limited."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tidewatch.functions.times import HOUR, MINUTE, is_within
from tidewatch.operators.patterns import with_next_event_time
from tidewatch.operators.ranking import top_n_by_count, top_n, top_n_of_spans
from tidewatch.operators.sizing import repartition_by_keys, estimate_task_count
from tidewatch.operators.sliding import (
    FIRST_WINDOW_COL,
    STOP_WINDOW_COL,
    SlidingWindow,
    count_distinct_by_span,
    explode_windows,
    flatten_spans,
    aggregate_by_span,
    sum_spans,
    trim_overlaps,
    count_distinct_by_window,
)
from tidewatch.operators.timeline import Timeline
from tidewatch.plans.defaults import RANKINGS_TABLE, SLIDING_HOUR
from tidewatch.plans.inputs import BUY, behavior_is, screen_actions, get_valid_views
from tidewatch.plans.items.ranking import TOP_ITEMS
from tidewatch.sources.sinks import materialize, replace_table


def rank_categories(
    events: DataFrame, window: SlidingWindow = SLIDING_HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed categories per window, with their distinct item count and share of total views."""
    views = get_valid_views(events, "category_id")
    category_counts = count_distinct_by_window(
        views, ["category_id"], "item_id", window
    ).withColumnsRenamed({"row_count": "view_count", "distinct_count": "item_count"})
    category_counts = materialize(category_counts, "category-counts")
    window_totals = category_counts.groupBy("window_end").agg(
        F.sum("view_count").alias("all_views")
    )
    ranking = top_n(category_counts, "category_id", n).join(window_totals, "window_end")
    return ranking.withColumn("view_share", col("view_count") / col("all_views")).drop(
        "all_views"
    )


def rank_within_categories(
    events: DataFrame, window: SlidingWindow = SLIDING_HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed items per category and window."""
    keys = ["category_id", "item_id"]
    spans = aggregate_by_span(
        get_valid_views(events, *keys), keys, window, view_count=count("*")
    )
    return top_n_of_spans(spans, "item_id", window, n, per=["category_id"])


def rank_by_viewers(
    events: DataFrame, window: SlidingWindow = SLIDING_HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by distinct viewers per window, so that no single user can inflate an item's rank."""
    spans = count_distinct_by_span(
        get_valid_views(events, "user_id", "item_id"), ["item_id"], "user_id", window
    ).select(
        "item_id",
        FIRST_WINDOW_COL,
        STOP_WINDOW_COL,
        col("distinct_count").alias("viewer_count"),
        col("row_count").alias("view_count"),
    )
    return top_n_of_spans(spans, "item_id", window, n, by="viewer_count")


def rank_by_gain(
    events: DataFrame, window: SlidingWindow = SLIDING_HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by their increase in views over the preceding non-overlapping window."""
    slides_per_window, remainder = divmod(window.length, window.slide)
    if remainder:
        raise ValueError("the window's length must be a multiple of its slide")
    # Emit each count again one window length later as the previous count, which avoids a self-join.
    views = col("views")
    zero = lit(0).cast("bigint")
    current_struct = struct(
        FIRST_WINDOW_COL,
        STOP_WINDOW_COL,
        views.alias("view_count"),
        zero.alias("previous_count"),
    )
    shifted_bounds = [
        (col(bound) + slides_per_window).alias(bound)
        for bound in (FIRST_WINDOW_COL, STOP_WINDOW_COL)
    ]
    previous_struct = struct(
        *shifted_bounds, zero.alias("view_count"), views.alias("previous_count")
    )
    spans = aggregate_by_span(
        get_valid_views(events, "item_id"), ["item_id"], window, views=count("*")
    )
    combined_spans = spans.select(
        "item_id", inline(array(current_struct, previous_struct))
    )
    span_totals = flatten_spans(
        combined_spans, ["item_id"], ["view_count", "previous_count"]
    )
    gains = span_totals.withColumn(
        "gain", col("view_count") - col("previous_count")
    ).where(col("gain") > 0)
    # Prune before exploding: among items with constant gain over the same window range, only the top N can rank.
    candidates = top_n(
        gains, "item_id", n, by="gain", within=[FIRST_WINDOW_COL, STOP_WINDOW_COL]
    ).drop("rank")
    return top_n(
        explode_windows(candidates, ["item_id"], window), "item_id", n, by="gain"
    )


def measure_conversion(
    events: DataFrame,
    window: SlidingWindow = SLIDING_HOUR,
    n: int = TOP_ITEMS,
    limit: timedelta = HOUR,
) -> DataFrame:
    """Rank items and add how many viewers bought each one within ``limit`` of their first view in the window."""
    ranking = materialize(
        top_n_by_count(get_valid_views(events, "item_id"), "item_id", window, n),
        "hot-items",
    )
    top_item_events = events.join(ranking.select("item_id"), "item_id", "left_semi")
    keys = ["item_id", "user_id"]
    purchases = (
        screen_actions(top_item_events, *keys)
        .accepted.where(behavior_is(BUY))
        .distinct()
    )

    # After trimming, a span covers only the windows in which its earliest view is the user's first view of the item.
    first_views = trim_overlaps(
        aggregate_by_span(
            get_valid_views(top_item_events, *keys), keys, window, view_ts=F.min("ts")
        ),
        keys,
    )
    first_views = materialize(first_views, "first-views")
    spans = (
        with_next_event_time(first_views, purchases, keys, col("view_ts"), "buy_ts")
        .groupBy("item_id", FIRST_WINDOW_COL, STOP_WINDOW_COL)
        .agg(
            count("*").alias("viewer_count"),
            count_if(is_within("view_ts", "buy_ts", limit)).alias("buyer_count"),
        )
    )
    count_cols = ["viewer_count", "buyer_count"]
    return (
        ranking.join(
            sum_spans(spans, ["item_id"], window, count_cols),
            ["window_end", "item_id"],
            "left",
        )
        .fillna(0, count_cols)
        .select(
            *ranking.columns,
            *count_cols,
            try_divide("buyer_count", "viewer_count").alias("conversion"),
        )
    )


def flag_excess_views(
    events: DataFrame, max_views: int = 10, period: timedelta = MINUTE
) -> DataFrame:
    """Deduplicate views and set ``is_excess`` if the user viewed the item ``max_views`` times in the prior ``period``."""
    views = get_valid_views(events, "item_id").select(
        "event_id", "user_id", "item_id", "ts"
    )
    is_excess = isnotnull("user_id") & is_within("earlier_ts", "ts", period).eqNullSafe(
        True
    )
    timeline = Timeline.of(views, ["user_id", "item_id"]).distinct()
    return (
        timeline.lag(max_views, earlier_ts=col("ts"))
        .rows()
        .select(*views.columns, is_excess.alias("is_excess"))
    )


def run_rate_limited_ranking(
    events: DataFrame,
    output_dir: str,
    window: SlidingWindow = SLIDING_HOUR,
    n: int = TOP_ITEMS,
) -> DataFrame:
    """Write the rate-limited ranking to ``<output_dir>/rankings`` and users' excess views to ``<output_dir>/floods``."""
    views = flag_excess_views(events).withColumn(
        "user_id", when(col("is_excess"), col("user_id"))
    )
    count_exprs = {
        "view_count": count_if(~col("is_excess")),
        "excess_count": count_if("is_excess"),
    }
    spans = materialize(
        aggregate_by_span(views, ["item_id", "user_id"], window, **count_exprs),
        "flood-counts",
    )

    excess_by_user_item = spans.where(col("excess_count") > 0).groupBy(
        "user_id", "item_id"
    )
    replace_table(
        excess_by_user_item.agg(F.sum("excess_count").alias("excess_count")),
        f"{output_dir}/floods",
    )

    keys = ["item_id", FIRST_WINDOW_COL, STOP_WINDOW_COL]
    item_counts = (
        repartition_by_keys(spans, keys, estimate_task_count(events))
        .groupBy(keys)
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    return replace_table(
        top_n_of_spans(item_counts, "item_id", window, n),
        f"{output_dir}/{RANKINGS_TABLE}",
    )
