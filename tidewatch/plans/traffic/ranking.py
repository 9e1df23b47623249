"""URL and page rankings by request count. ``log_df`` holds valid log lines parsed into ``ip, ts, method, url``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
)

from tidewatch.functions.times import HOUR, MINUTE, SECOND, period_number, period_start
from tidewatch.functions.urls import is_content_page, strip_query_and_fragment
from tidewatch.operators.ranking import top_n_by_count, rank_lines
from tidewatch.operators.reports import ReportLayout
from tidewatch.operators.sliding import SlidingWindow
from tidewatch.plans.defaults import RANKINGS_TABLE, SLIDING_MINUTE
from tidewatch.plans.inputs import is_get_request, screen_access_lines
from tidewatch.sources.sinks import replace_table

TOP_URLS = 5
ALLOWED_LATENESS = 10 * SECOND

# The banners and labels (time, URL, traffic) of the URL report.
URL_REPORT = ReportLayout("=" * 45 + "\n", "时间： ", "URL", "流量", "=" * 45 + "\n\n")

# Sketch counters per top-k slot. This bounds the estimation error at a tenth of the minimum share.
_COUNTERS_PER_PLACE = 50


def rank_urls(
    log_df: DataFrame, window: SlidingWindow = SLIDING_MINUTE, n: int = TOP_URLS
) -> DataFrame:
    """Return the ``n`` most requested URLs per window. URLs are not normalized."""
    return top_n_by_count(log_df.where(is_get_request()), "url", window, n)


def run_hot_urls(
    lines: DataFrame,
    output_dir: str,
    window: SlidingWindow = SLIDING_MINUTE,
    n: int = TOP_URLS,
    zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Rank the URLs in raw log lines, overwriting ``<output_dir>/rankings`` and ``<output_dir>/quarantine``."""
    ranking = rank_lines(
        screen_access_lines(lines, zone), is_get_request(), "url", window, n
    )
    return replace_table(
        ranking.set_aside(output_dir, strict), f"{output_dir}/{RANKINGS_TABLE}"
    )


def select_page_requests(log_df: DataFrame) -> DataFrame:
    """Return GET requests for content pages, adding ``page``: the URL without its query string or fragment."""
    return (
        log_df.where(is_get_request())
        .withColumn("page", strip_query_and_fragment(col("url")))
        .where(is_content_page(col("page")))
    )


def rank_pages(
    log_df: DataFrame, window: SlidingWindow = SLIDING_MINUTE, n: int = TOP_URLS
) -> DataFrame:
    """Return the ``n`` most requested pages per window, ignoring query strings and excluding static files."""
    return top_n_by_count(select_page_requests(log_df), "page", window, n)


def find_spikes(
    log_df: DataFrame,
    min_requests: int = 10,
    factor: float = 5,
    lookback_minutes: int = 60,
) -> DataFrame:
    """Find clock minutes in which a URL's request count exceeds ``factor`` times its trailing per-minute average."""
    minute = period_number("minute_start", MINUTE)
    lookback_window = (
        Window.partitionBy("url").orderBy(minute).rangeBetween(-lookback_minutes, -1)
    )
    view_count = col("view_count")
    previous_count = col("previous_count")
    return (
        log_df.where(is_get_request())
        .groupBy("url", period_start("ts", MINUTE).alias("minute_start"))
        .agg(count("*").alias("view_count"), count_distinct("ip").alias("ip_count"))
        .withColumn(
            "previous_count", coalesce(F.sum(view_count).over(lookback_window), lit(0))
        )
        .where(
            (view_count >= min_requests)
            & (view_count * lookback_minutes > previous_count * factor)
        )
        .select("url", "minute_start", view_count, previous_count, "ip_count")
    )


def estimate_heavy_urls(log_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find URLs with at least ``min_share`` of a clock hour's requests, using a fixed-size frequent-items sketch.

    The cutoff is 75% of ``min_share`` so that sketch error causes no false negatives.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(1 / threshold)
    sketch = call_function(
        "approx_top_k_accumulate", col("url"), lit(_COUNTERS_PER_PLACE * top_k)
    )
    frequent_urls = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        log_df.where(is_get_request())
        .groupBy(period_start("ts", HOUR).alias("hour_start"))
        .agg(sketch.alias("sketch"), count("*").alias("hour_requests"))
        .select(
            "hour_start",
            inline(frequent_urls).alias("url", "estimated_count"),
            "hour_requests",
        )
        .where(col("estimated_count") >= threshold * col("hour_requests"))
    )
