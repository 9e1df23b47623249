"""Streaming jobs over the web server access log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tidewatch.functions.times import HOUR, period_start, shift_timestamp
from tidewatch.functions.urls import is_known_address
from tidewatch.operators.reports import ReportLayout
from tidewatch.operators.sliding import (
    SlidingWindow,
    count_distinct_members,
    explode_windows,
    flatten_spans,
)
from tidewatch.plans.defaults import RANKINGS_TABLE, SLIDING_MINUTE
from tidewatch.plans.inputs import is_get_request, screen_access_lines
from tidewatch.plans.traffic.ranking import ALLOWED_LATENESS, TOP_URLS
from tidewatch.sources.versioned import PARTITION_COL, VersionedTable
from tidewatch.streaming.feeds import Feed
from tidewatch.streaming.jobs import StreamResults, StreamJob
from tidewatch.streaming.windows import emit_top_n, count_window_spans

FLOODS_TABLE = "floods"
ON_TIME, LATE = "on_time", "late"

_DELIVERIES_SCHEMA = "delivery timestamp, ts timestamp, watermark_ts timestamp"


def start_hot_urls(
    job: StreamJob,
    lines: Feed,
    delay: timedelta = ALLOWED_LATENESS,
    window: SlidingWindow = SLIDING_MINUTE,
    n: int = TOP_URLS,
    zone: str = "UTC",
    report: ReportLayout | None = None,
) -> None:
    """Append the top ``n`` URLs to ``rankings`` as each window closes; ``report`` enables text reports."""
    log_df = job.set_aside(screen_access_lines(lines.rows, zone))
    requests = lines.on_event_time(log_df, delay, keep=is_get_request())
    emit_top_n(
        job,
        RANKINGS_TABLE,
        count_window_spans(requests, ["url"], window, job.layout),
        "url",
        window,
        n,
        report,
    )


def start_flood_alerts(
    job: StreamJob,
    lines: Feed,
    delay: timedelta = ALLOWED_LATENESS,
    window: SlidingWindow = SLIDING_MINUTE,
    min_requests: int = 30,
    zone: str = "UTC",
) -> None:
    """Append IP addresses with at least ``min_requests`` requests to ``floods`` as each window closes.

    State is a counter per (IP, URL) rather than a set of URLs per IP, so a scanner's
    high-cardinality URLs are distributed across all tasks.
    """
    log_df = job.set_aside(screen_access_lines(lines.rows, zone))
    requests = lines.on_event_time(log_df, delay, keep=is_known_address(col("ip")))

    def detect_floods(closed_spans: DataFrame) -> DataFrame:
        spans = count_distinct_members(
            closed_spans.withColumnRenamed("event_count", "rows"), ["ip"], "url"
        )
        flood_spans = flatten_spans(
            spans, ["ip"], ["row_count", "distinct_count"]
        ).where(col("row_count") >= min_requests)
        column_renames = {"row_count": "request_count", "distinct_count": "url_count"}
        return explode_windows(flood_spans, ["ip"], window).withColumnsRenamed(
            column_renames
        )

    job.emit(
        FLOODS_TABLE,
        count_window_spans(requests, ["ip", "url"], window, job.layout).then(
            detect_floods
        ),
    )


def start_late_routing(
    job: StreamJob,
    lines: Feed,
    delay: timedelta = ALLOWED_LATENESS,
    period: timedelta = HOUR,
    zone: str = "UTC",
) -> None:
    """Append each line to ``on_time`` or ``late``, so late data can be backfilled instead of dropped.

    Lines are grouped into deliveries by the ``period`` containing their ``arrived_at``. A line is late if it
    is more than ``delay`` behind the maximum event time of all earlier deliveries. Each delivery's maximum
    event time is persisted, so routing is independent of micro-batch boundaries and restarts.
    """
    deliveries = VersionedTable(job.spark, job.path("deliveries"), _DELIVERIES_SCHEMA)
    preceding_window = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    destination = when(col("ts") < col("watermark_ts"), LATE).otherwise(ON_TIME)

    def route_by_lateness(log_df: DataFrame, batch_id: int) -> None:
        batch_df = log_df.withColumn("delivery", period_start("arrived_at", period))
        if not deliveries.holds(batch_id):
            event_times = batch_df.select("delivery", "ts").unionByName(
                deliveries.read().drop("watermark_ts")
            )
            # Aggregates to one row per period, regardless of log size.
            max_event_times = event_times.groupBy("delivery").agg(
                F.max("ts").alias("ts")
            )
            watermark = shift_timestamp(F.max("ts").over(preceding_window), -delay)
            deliveries.commit(
                batch_id,
                max_event_times.withColumns(
                    {"watermark_ts": watermark, PARTITION_COL: lit(0)}
                ),
            )
        routed_df = (
            batch_df.join(deliveries.read().drop("ts"), "delivery")
            .drop("delivery")
            .withColumn("route", destination)
        )
        job.route_batch(
            routed_df,
            {name: col("route") == name for name in (ON_TIME, LATE)},
            batch_id,
        )

    job.each_accepted(
        "routing",
        lines.rows,
        lambda batch_df: screen_access_lines(batch_df, zone),
        route_by_lateness,
    )
