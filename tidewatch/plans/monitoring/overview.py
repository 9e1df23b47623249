"""Combine the item, URL, login and order metrics into an hourly overview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from tidewatch.functions.times import HOUR, period_start, utc_date
from tidewatch.operators.ranking import top_n
from tidewatch.plans.inputs import (
    is_get_request,
    screen_access_lines,
    screen_logins,
    screen_orders,
    get_valid_views,
)
from tidewatch.plans.logins.alerts import alert_counts, find_all_alerts
from tidewatch.plans.orders.payments import TIMED_OUT, payment_status
from tidewatch.sources.sinks import replace_partitions


def run_overview(
    behavior_events: DataFrame,
    access_lines: DataFrame,
    login_events: DataFrame,
    order_events: DataFrame,
    output: str,
) -> DataFrame:
    """Run all four analyses on the raw inputs and overwrite the affected date partitions in ``<output>/overview``."""
    requests = screen_access_lines(access_lines).accepted.where(is_get_request())
    overview = (
        _top_key_per_hour(
            get_valid_views(behavior_events, "item_id"), "item_id", "top_item_views"
        )
        .join(_top_key_per_hour(requests, "url", "top_url_views"), "hour_start", "full")
        .join(
            _count_hourly_alerts(screen_logins(login_events).accepted),
            "hour_start",
            "full",
        )
        .join(
            _count_hourly_orders(screen_orders(order_events).accepted),
            "hour_start",
            "full",
        )
        .fillna(0, ["burst_alerts", "sequence_alerts", "create_count", "timeout_count"])
        .withColumn("date", utc_date("hour_start"))
    )
    return replace_partitions(overview, f"{output}/overview", "date").drop("date")


def _top_key_per_hour(events: DataFrame, key: str, count_col: str) -> DataFrame:
    counts = events.groupBy(_hour_start("ts"), col(key).alias(f"top_{key}")).agg(
        count("*").alias(count_col)
    )
    return top_n(counts, f"top_{key}", 1, by=count_col, within=["hour_start"]).drop(
        "rank"
    )


def _count_hourly_alerts(logins: DataFrame) -> DataFrame:
    return find_all_alerts(logins).groupBy(_hour_start("ts")).agg(*alert_counts())


def _count_hourly_orders(orders: DataFrame) -> DataFrame:
    timeout_count = count_if(col("status") == TIMED_OUT)
    by_hour = payment_status(orders).groupBy(_hour_start("created_ts"))
    return by_hour.agg(
        count("*").alias("create_count"), timeout_count.alias("timeout_count")
    )


def _hour_start(ts_col: str) -> Column:
    return period_start(ts_col, HOUR).alias("hour_start")
