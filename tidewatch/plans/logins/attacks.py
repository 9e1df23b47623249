"""Detect IP-level attacks that the per-user rules miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, when

from tidewatch.operators.components import find_connected_components
from tidewatch.operators.skew import salted_join
from tidewatch.operators.sliding import SlidingWindow, count_distinct_by_span, sum_spans
from tidewatch.plans.defaults import SLIDING_HOUR
from tidewatch.plans.inputs import FAIL, SUCCESS, type_is
from tidewatch.sources.sinks import materialize


def find_password_spraying(
    logins: DataFrame, min_users: int = 5, window: SlidingWindow = SLIDING_HOUR
) -> DataFrame:
    """Find windows where an IP has failed logins on at least ``min_users`` accounts, and count the accounts it accessed."""
    attempts = logins.where(type_is(SUCCESS, FAIL) & (col("ip") != ""))

    def count_for_type(event_type: str, count_col: str) -> Column:
        return when(type_is(event_type), col(count_col)).otherwise(0)

    count_exprs = {
        "failed_users": count_for_type(FAIL, "distinct_count"),
        "fail_count": count_for_type(FAIL, "row_count"),
        "entered_users": count_for_type(SUCCESS, "distinct_count"),
    }
    spans = count_distinct_by_span(
        attempts, ["ip", "event_type"], "user_id", window
    ).withColumns(count_exprs)
    return sum_spans(spans, ["ip"], window, list(count_exprs)).where(
        col("failed_users") >= min_users
    )


def find_attack_rings(logins: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find connected components of IPs, linked by accounts on which each has at least ``min_failures`` failed logins.

    A ring contains at least two IPs and is identified by the smallest one.
    """
    failure_counts = (
        logins.where(type_is(FAIL) & (col("ip") != "")).groupBy("ip", "user_id").count()
    )
    edges = materialize(
        failure_counts.where(col("count") >= min_failures).drop("count"), "attack-links"
    )
    ring_members = materialize(
        find_connected_components(edges, "user_id", "ip").withColumnRenamed(
            "root", "ring_ip"
        ),
        "rings",
    )
    ring_sizes = (
        salted_join(edges, ring_members, "ip", by="user_id")
        .groupBy("ring_ip")
        .agg(
            count_distinct("ip").alias("ring_ips"),
            count_distinct("user_id").alias("ring_users"),
        )
    )
    return salted_join(ring_members, ring_sizes, "ring_ip", by="ip").select(
        "ip", *ring_sizes.columns
    )
