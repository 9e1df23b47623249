"""Streaming jobs for top-item rankings and audience metrics from the behavior topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from tidewatch.functions.times import shift_timestamp
from tidewatch.operators.ranking import top_n
from tidewatch.operators.reports import ReportLayout
from tidewatch.operators.sliding import SlidingWindow
from tidewatch.plans.defaults import RANKINGS_TABLE, SLIDING_HOUR
from tidewatch.plans.inputs import VIEW, behavior_is, screen_actions, screen_messages
from tidewatch.plans.items.ranking import TOP_ITEMS
from tidewatch.sources.versioned import PARTITION_COL, VersionedTable
from tidewatch.streaming.feeds import Feed
from tidewatch.streaming.jobs import StreamResults, StreamJob
from tidewatch.streaming.windows import (
    emit_top_n,
    deduplicate_stream,
    aggregate_windows,
    window_counts,
    count_window_spans,
)

CLEAN_EVENTS_TABLE = "events"
AUDIENCE_TABLE = "audience"

_DASHBOARD_SCHEMA = (
    "window_end timestamp, rank int, item_id bigint, view_count bigint, as_of timestamp"
)
_DASHBOARD_BUNDLE = 12

# A HyperLogLog sketch with 2**13 buckets takes about 4 KB and has a relative error of about 1%.
_SKETCH_BITS = 13


def start_hot_items(
    job: StreamJob,
    messages: Feed,
    delay: timedelta = timedelta(0),
    window: SlidingWindow = SLIDING_HOUR,
    n: int = TOP_ITEMS,
    report: ReportLayout | None = None,
) -> None:
    """Append each window's most viewed items to ``rankings`` when it closes; ``report`` enables text reports."""
    views = messages.on_event_time(
        job.set_aside(screen_messages(messages.rows)), delay, keep=behavior_is(VIEW)
    )
    emit_top_n(
        job,
        RANKINGS_TABLE,
        count_window_spans(views, ["item_id"], window, job.layout),
        "item_id",
        window,
        n,
        report,
    )


def start_deduplicated_hot_items(
    job: StreamJob,
    events: Feed,
    delay: timedelta,
    window: SlidingWindow = SLIDING_HOUR,
    n: int = TOP_ITEMS,
) -> None:
    """Deduplicate actions, then append them to ``events`` and their item ranking to ``rankings``.

    A duplicate has the same event time as the original, so an ID can be evicted from state once
    ``delay`` has passed: the watermark drops any further duplicates as late data.
    """
    valid_events = job.set_aside(screen_actions(events.rows))
    deduplicated = deduplicate_stream(
        events.on_event_time(valid_events, delay), job.layout
    )
    staged = job.relay(
        "distinct",
        deduplicated,
        "ts timestamp, item_id bigint, behavior string",
        delay,
        emit_to=CLEAN_EVENTS_TABLE,
    )

    views = Feed(staged).on_event_time(
        staged, delay, keep=behavior_is(VIEW) & col("item_id").isNotNull()
    )
    emit_top_n(
        job,
        RANKINGS_TABLE,
        count_window_spans(views, ["item_id"], window, job.layout),
        "item_id",
        window,
        n,
    )


def start_audience_estimate(
    job: StreamJob,
    messages: Feed,
    delay: timedelta = timedelta(0),
    window: SlidingWindow = SLIDING_HOUR,
) -> None:
    """Append each window's view count and approximate distinct viewers to ``audience``, using one sketch per window."""
    views = messages.on_event_time(
        job.set_aside(screen_messages(messages.rows)), delay, keep=behavior_is(VIEW)
    )
    estimated_viewers = hll_sketch_estimate(hll_sketch_agg("user_id", _SKETCH_BITS))
    audience = aggregate_windows(
        views, [], window, view_count=count("*"), estimated_viewers=estimated_viewers
    )
    job.emit(AUDIENCE_TABLE, StreamResults(audience))


def start_dashboard(
    job: StreamJob,
    messages: Feed,
    delay: timedelta = timedelta(0),
    window: SlidingWindow = SLIDING_HOUR,
    n: int = TOP_ITEMS,
) -> VersionedTable:
    """Maintain a table of provisional rankings for all open windows, as of the latest event time.

    Counts only increase, so a window's new top N can be computed from its previous top N and the items
    updated in the micro-batch. All other counts can stay in the state store.
    """
    actions = messages.on_event_time(
        job.set_aside(screen_messages(messages.rows)), delay
    )
    keyed_actions = actions.withColumns(
        {"item_id": when(behavior_is(VIEW), col("item_id")), "time": unix_millis("ts")}
    )
    # Update mode emits changed counts immediately, so grouping windows adds no latency here.
    counts = window_counts(
        keyed_actions,
        ["item_id"],
        window,
        _DASHBOARD_BUNDLE,
        as_of=timestamp_millis(F.max("time")),
    ).withColumnRenamed("event_count", "view_count")
    dashboard = VersionedTable(job.spark, job.path("dashboard"), _DASHBOARD_SCHEMA)

    def update_dashboard(updated_counts: DataFrame, batch_id: int) -> None:
        combined_counts = updated_counts.unionByName(dashboard.read().drop("rank"))
        as_of = timestamp_millis(
            lit(combined_counts.agg(unix_millis(F.max("as_of"))).first()[0]).cast(
                "bigint"
            )
        )
        candidates = (
            combined_counts.where(
                col("item_id").isNotNull()
                & (col("window_end") >= shift_timestamp(as_of, -delay))
            )
            .groupBy("window_end", "item_id")
            .agg(F.max("view_count").alias("view_count"))
        )
        dashboard.commit(
            batch_id,
            top_n(candidates, "item_id", n).withColumns(
                {"as_of": as_of, PARTITION_COL: lit(0)}
            ),
        )

    job.each_batch(
        "dashboard",
        StreamResults(counts, rereads_batch=True, mode="update"),
        update_dashboard,
    )
    return dashboard
