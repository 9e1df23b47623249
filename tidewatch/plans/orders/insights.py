"""Order payment reports: event anomalies, unpaid order backlog and payment latency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from tidewatch.functions.times import (
    MILLISECOND,
    MINUTE,
    is_within,
    to_millis,
    period_number,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from tidewatch.operators.timeline import RunningAggregate
from tidewatch.plans.inputs import CREATE, PAY, type_is
from tidewatch.plans.orders.payments import (
    PAYMENT_LIMIT,
    find_first_payments,
    build_order_timeline,
)

# Bounds the relative rank error of each quantile at 1/10,000.
_QUANTILE_ACCURACY = 10_000


def find_anomalies(orders: DataFrame, limit: timedelta = PAYMENT_LIMIT) -> DataFrame:
    """Find repeated create events, and payments with no prior create, after another payment, or past ``limit``."""

    def latest_event(event_type: str) -> RunningAggregate:
        return RunningAggregate.max(when(type_is(event_type), struct("ts", "event_id")))

    prev_create = col("creation")
    prev_payment = col("payment")
    anomaly = (
        when(type_is(CREATE), when(prev_create.isNotNull(), "repeat_create"))
        .when(prev_create.isNull(), "orphan_pay")
        .when(prev_payment > prev_create, "extra_pay")
        .when(~is_within("creation.ts", "ts", limit), "late_pay")
    )
    seconds_since_create = seconds_between("creation.ts", "ts").alias(
        "seconds_since_create"
    )
    return (
        build_order_timeline(orders)
        .running(creation=latest_event(CREATE), payment=latest_event(PAY))
        .rows()
        .select(
            "event_id", "order_id", "ts", anomaly.alias("anomaly"), seconds_since_create
        )
        .where(col("anomaly").isNotNull())
    )


def snapshot_backlog(
    orders: DataFrame,
    interval: timedelta = 5 * MINUTE,
    limit: timedelta = PAYMENT_LIMIT,
) -> DataFrame:
    """Count the create events awaiting payment and report the longest wait at each multiple of ``interval``."""

    def last_snapshot_before(ts: Column | str) -> Column:
        return period_number(shift_timestamp(ts, -MILLISECOND), interval)

    first_snapshot = last_snapshot_before("ts") + 1
    last_snapshot = last_snapshot_before(
        coalesce("follow_ts", shift_timestamp("ts", limit))
    )
    return (
        find_first_payments(orders, limit)
        .where(first_snapshot <= last_snapshot)
        .withColumn("snapshot", explode(sequence(first_snapshot, last_snapshot)))
        .withColumn(
            "snapshot_ts", timestamp_millis(col("snapshot") * to_millis(interval))
        )
        .groupBy("snapshot_ts")
        .agg(
            count("*").alias("open_creates"),
            count_distinct("order_id").alias("open_orders"),
            F.max(seconds_between("ts", "snapshot_ts")).alias("oldest_wait_seconds"),
        )
    )


def sweep_limits(
    orders: DataFrame, limit_minutes: Sequence[int] = (1, 5, 10, 15, 30, 60, 120)
) -> DataFrame:
    """Count the create events that would succeed or time out under each payment limit, in a single pass."""

    def build_metrics(minutes: int) -> Column:
        success_count = count_if(is_within("ts", "follow_ts", minutes * MINUTE))
        timeout_count = count("*") - success_count
        return struct(
            lit(minutes).alias("limit_minutes"),
            success_count.alias("success_count"),
            timeout_count.alias("timeout_count"),
            try_divide(timeout_count, count("*")).alias("timeout_rate"),
        )

    metrics = array(*(build_metrics(minutes) for minutes in limit_minutes))
    return (
        find_first_payments(orders).agg(metrics.alias("table")).select(inline("table"))
    )


def estimate_delay_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count paid create events and estimate payment delay quantiles per creation date, using a mergeable sketch."""
    delay = seconds_between("ts", "follow_ts")
    quantiles = percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        find_first_payments(orders)
        .where(delay.isNotNull())
        .groupBy(utc_date("ts").alias("created_date"))
        .agg(count("*").alias("paid_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{p}_seconds": col("quantiles")[index]
                for index, p in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )
