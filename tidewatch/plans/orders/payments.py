"""Classify orders as paid within the limit or timed out. ``orders`` arguments are validated order events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tidewatch.functions.times import MINUTE, shift_timestamp
from tidewatch.operators.patterns import find_follow_ups
from tidewatch.operators.timeline import Timeline
from tidewatch.plans.inputs import CREATE, PAY, screen_orders, type_is
from tidewatch.sources.sinks import route

PAYMENT_LIMIT = 15 * MINUTE

PAID, TIMED_OUT = "success", "timeout"
SUCCESSES, TIMEOUTS = "successes", "timeouts"

ORDER_COLUMNS = ["order_id", "ts", "event_id", "event_type"]


def build_order_timeline(orders: DataFrame) -> Timeline:
    """Build a timeline of create and pay events per order. Other events, including cancellations, are ignored."""
    return Timeline.of(
        orders.where(type_is(CREATE, PAY)).select(ORDER_COLUMNS), ["order_id"]
    )


def find_first_payments(orders: DataFrame, limit: timedelta | None = None) -> DataFrame:
    """Return each create event with ``follow_ts``, the time of the next payment if it falls within ``limit``."""
    return find_follow_ups(
        build_order_timeline(orders), type_is(CREATE), type_is(PAY), limit
    )


def payment_status(orders: DataFrame, limit: timedelta = PAYMENT_LIMIT) -> DataFrame:
    """Return each create event's ``deadline``, ``status`` and, if it was paid in time, ``paid_ts``."""
    return to_status_rows(find_first_payments(orders, limit), limit)


def to_status_rows(create_events: DataFrame, limit: timedelta) -> DataFrame:
    """Project the output of the batch or streaming operator to the status table schema."""
    return create_events.select(
        "event_id",
        "order_id",
        col("ts").alias("created_ts"),
        shift_timestamp("ts", limit).alias("deadline"),
        when(col("follow_ts").isNull(), TIMED_OUT).otherwise(PAID).alias("status"),
        col("follow_ts").alias("paid_ts"),
    )


def status_outputs() -> dict[str, Column]:
    """Map each output table name to the predicate that selects its rows."""
    return {SUCCESSES: col("status") == PAID, TIMEOUTS: col("status") == TIMED_OUT}


def run_payment_status(
    events: DataFrame, output: str, limit: timedelta = PAYMENT_LIMIT
) -> DataFrame:
    """Label raw order events and overwrite ``successes``, ``timeouts`` and ``quarantine`` under ``output``."""
    orders = screen_orders(events).set_aside(output)
    return route(
        payment_status(orders, limit),
        {f"{output}/{name}": predicate for name, predicate in status_outputs().items()},
    )
