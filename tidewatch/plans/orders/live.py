"""Streaming jobs for order events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when

from tidewatch.functions.times import seconds_between
from tidewatch.operators.sliding import SlidingWindow
from tidewatch.plans.defaults import SLIDING_HOUR
from tidewatch.plans.inputs import CREATE, PAY, screen_orders, type_is
from tidewatch.plans.orders.payments import (
    ORDER_COLUMNS,
    PAYMENT_LIMIT,
    to_status_rows,
    status_outputs,
)
from tidewatch.streaming.feeds import Feed
from tidewatch.streaming.jobs import StreamResults, StreamJob
from tidewatch.streaming.patterns import follow_ups
from tidewatch.streaming.upserts import UpsertTable
from tidewatch.streaming.windows import aggregate_windows

TIMEOUT_RATES_TABLE = "rates"
ORDER_STATE_TABLE = "orders"

_STATE_SCHEMA = """order_id bigint, event_count bigint, first_create_ts timestamp, first_pay_ts timestamp,
    last_event_type string, last_ts timestamp, last_event_id bigint"""


def start_payment_status(
    job: StreamJob,
    events: Feed,
    delay: timedelta = timedelta(0),
    limit: timedelta = PAYMENT_LIMIT,
) -> None:
    """Append each create event to ``successes`` once paid, or to ``timeouts`` once event time passes its deadline."""
    outcomes = _match_payments(job, events, delay, limit)
    job.route(outcomes.then(lambda df: to_status_rows(df, limit)), status_outputs())


def start_timeout_rate(
    job: StreamJob,
    events: Feed,
    delay: timedelta = timedelta(0),
    limit: timedelta = PAYMENT_LIMIT,
    window: SlidingWindow = SLIDING_HOUR,
) -> None:
    """Append each window's timeout rate to ``rates`` once all of its create events are paid or timed out.

    Spark does not support aggregation after a custom stateful operator, so the outcomes and the first query's
    watermark reach a second query through an intermediate table. An outcome is known at most ``limit`` after
    creation, so a window closes when that watermark is ``limit`` past its end, regardless of payment activity.
    """
    outcomes = _match_payments(job, events, delay, limit)
    outcomes_df = job.relay(
        "settled", outcomes, "ts timestamp, event_type string, follow_ts timestamp"
    )

    timeout_count = count_if(col("follow_ts").isNull())
    rates = aggregate_windows(
        Feed(outcomes_df).on_event_time(outcomes_df, delay=limit, keep=type_is(CREATE)),
        [],
        window,
        create_count=count("*"),
        timeout_count=timeout_count,
        timeout_rate=timeout_count / count("*"),
        mean_pay_seconds=avg(seconds_between("ts", "follow_ts")),
    )
    job.emit(TIMEOUT_RATES_TABLE, StreamResults(rates))


def start_order_state(job: StreamJob, events: Feed) -> UpsertTable:
    """Upsert each micro-batch into ``orders``, which has one row per order. Late events are never dropped."""
    table = order_state(job.spark, job.path(ORDER_STATE_TABLE))

    def upsert_batch(orders: DataFrame, batch_id: int) -> None:
        table.upsert(_to_state_rows(orders), batch_id)

    job.each_accepted(ORDER_STATE_TABLE, events.rows, screen_orders, upsert_batch)
    return table


def order_state(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that :func:`start_order_state` maintains at ``path``."""
    return UpsertTable(spark, path, _STATE_SCHEMA, _merge_states)


def _to_state_rows(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        lit(1).cast("bigint").alias("event_count"),
        when(type_is(CREATE), col("ts")).alias("first_create_ts"),
        when(type_is(PAY), col("ts")).alias("first_pay_ts"),
        col("event_type").alias("last_event_type"),
        col("ts").alias("last_ts"),
        col("event_id").alias("last_event_id"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("order_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min("first_create_ts").alias("first_create_ts"),
            F.min("first_pay_ts").alias("first_pay_ts"),
            F.max(struct("last_ts", "last_event_id", "last_event_type")).alias("last"),
        )
        .select("*", "last.*")
        .drop("last")
    )


def _match_payments(
    job: StreamJob, events: Feed, delay: timedelta, limit: timedelta
) -> StreamResults:
    orders = job.set_aside(screen_orders(events.rows)).select(ORDER_COLUMNS)
    watermarked_orders = events.on_event_time(orders, delay, keep=type_is(CREATE, PAY))
    return follow_ups(
        watermarked_orders, "order_id", type_is(CREATE), type_is(PAY), limit, job.layout
    )
