"""Entry points that run the order analyses on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.inputs import screen_orders
from tidewatch.plans.orders import insights, live, payments
from tidewatch.sources.folders import new_workspace
from tidewatch.sources.tables import ORDER_EVENTS
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.replay import TableReplay, replay_table


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order create event as paid within 15 minutes or timed out."""
    return payments.run_payment_status(
        ORDER_EVENTS.load(spark, data_dir), new_workspace(spark, "payment-status")
    )


def order_event_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the late, extra and orphan payments and repeated create events that payment status does not flag."""
    return insights.find_anomalies(_orders(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the backlog of orders awaiting payment at five-minute intervals."""
    return insights.snapshot_backlog(_orders(spark, data_dir))


def order_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that would time out under each of several payment limits."""
    return insights.sweep_limits(_orders(spark, data_dir))


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from order creation to payment."""
    return insights.estimate_delay_quantiles(_orders(spark, data_dir))


def stream_order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order events through the streaming job and return its successes and timeouts."""
    replay = replay_table(spark, data_dir, ORDER_EVENTS, screen_orders)
    job = StreamJob.in_workspace(spark, "live-payment-status", replay.layout)
    live.start_payment_status(job, replay.feed, replay.delay)
    return job.result(payments.SUCCESSES, payments.TIMEOUTS)


def stream_order_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the timeout rate per one-hour sliding window from the order stream."""
    replay = replay_table(spark, data_dir, ORDER_EVENTS, screen_orders)
    job = StreamJob.in_workspace(spark, "timeout-rate", replay.layout)
    live.start_timeout_rate(job, replay.feed, replay.delay)
    return job.result(live.TIMEOUT_RATES_TABLE)


def stream_order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order events through the streaming upsert and return the latest state of each order."""
    job = StreamJob.in_workspace(spark, "order-state")
    table = live.start_order_state(
        job, TableReplay(spark, data_dir, ORDER_EVENTS).deliver()
    )
    job.wait()
    return table.read().drop("last_event_id")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_orders(ORDER_EVENTS.load(spark, data_dir)).accepted
