"""Shopper activity, reach and session metrics. ``events`` arguments are raw, typed shopper actions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    session_window,
    substring_index,
    when,
)

from tidewatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_interval_string,
    period_start,
    utc_date,
    format_utc,
)
from tidewatch.plans.inputs import (
    BUY,
    CART,
    FAVORITE,
    VIEW,
    behavior_is,
    screen_actions,
    get_valid_views,
)
from tidewatch.sources.sinks import replace_partitions
from tidewatch.streaming.feeds import Feed
from tidewatch.streaming.jobs import StreamResults, StreamJob

COUNT_NAMES = {
    VIEW: "view_count",
    CART: "cart_count",
    FAVORITE: "fav_count",
    BUY: "buy_count",
}
SESSIONS_TABLE = "sessions"

# A HyperLogLog sketch with 2**14 buckets takes about 8 KB and has a relative error below 1%.
_SKETCH_BITS = 14


def behavior_counts(*behaviors: str) -> list[Column]:
    """Return a count expression for each behavior."""
    return [
        count_if(behavior_is(behavior)).alias(COUNT_NAMES[behavior])
        for behavior in behaviors
    ]


def aggregate_traffic(events: DataFrame) -> DataFrame:
    """Count each behavior and distinct visitors per hour, per day and overall."""
    day, hour = col("day"), col("hour")
    level = when(hour.isNotNull(), "hour").when(day.isNotNull(), "day").otherwise("all")
    period = coalesce(
        substring_index(format_utc(hour), ":", 1),
        utc_date(day).cast("string"),
        lit("all"),
    )
    count_cols = list(COUNT_NAMES.values())
    # Pre-aggregate to one row per user and hour so the rollup does not expand every event into three rows.
    return (
        screen_actions(events)
        .accepted.groupBy(period_start("ts", HOUR).alias("hour"), "user_id")
        .agg(*behavior_counts(*COUNT_NAMES))
        .withColumn("day", period_start(hour, DAY))
        .rollup(day, hour)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            count_distinct("user_id").alias("visitor_count"),
        )
        .select(
            level.alias("level"), period.alias("period"), *count_cols, "visitor_count"
        )
    )


def write_viewer_sketches(events: DataFrame, output: str) -> DataFrame:
    """Write a mergeable sketch per category and day to ``<output>/viewers``, overwriting the affected partitions."""
    by_category_day = get_valid_views(events, "user_id", "category_id").groupBy(
        "category_id", utc_date("ts").alias("event_date")
    )
    sketches = by_category_day.agg(
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("viewers")
    )
    return replace_partitions(sketches, f"{output}/viewers", "event_date")


def estimate_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate each category's distinct viewers per day and over the trailing ``window_days`` from stored sketches."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("category_id", date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(when(is_current_day, hll_sketch_estimate("viewers"))).alias(
                "day_viewers"
            ),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("week_viewers"),
        )
        .where(col("day_viewers").isNotNull())
    )


def start_sessions(
    job: StreamJob,
    events: Feed,
    delay: timedelta = timedelta(0),
    gap: timedelta = 30 * MINUTE,
) -> None:
    """Append each session's summary to ``sessions`` once the shopper has been inactive for more than ``gap``.

    Each task merges its own rows into sessions before the shuffle, so a crawler's long-running session
    reaches the state store as one row per task.
    """
    actions = job.set_aside(screen_actions(events.rows, "user_id"))
    sessions = (
        events.on_event_time(actions, delay)
        .groupBy("user_id", session_window("ts", to_interval_string(gap)))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("event_count"),
            *behavior_counts(VIEW, BUY),
        )
    )
    job.emit(SESSIONS_TABLE, StreamResults(sessions.drop("session_window")))
