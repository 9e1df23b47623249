"""Streaming upserts of each account's last successful login and the failures since.

A late-arriving success resets only the failures before it, so a single counter is not enough. The table stores an
account's last success with the number of failures preceding it, plus one row for each subsequent failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tidewatch.operators.timeline import RunningAggregate, Timeline
from tidewatch.plans.inputs import FAIL, SUCCESS, screen_logins, type_is
from tidewatch.streaming.feeds import Feed
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.upserts import UpsertTable

ACCOUNT_STATE_TABLE = "accounts"

_ATTEMPTS_SCHEMA = "user_id bigint, ts timestamp, event_id bigint, is_success boolean, ip string, fail_count bigint"


def start_account_state(job: StreamJob, events: Feed) -> UpsertTable:
    """Upsert each micro-batch into ``accounts``, which has one row per user. Late events are never dropped."""
    table = account_state(job.spark, job.path(ACCOUNT_STATE_TABLE))

    def upsert_batch(logins: DataFrame, batch_id: int) -> None:
        outcome_cols = {
            "is_success": type_is(SUCCESS),
            "fail_count": type_is(FAIL).cast("bigint"),
        }
        attempts = logins.where(type_is(SUCCESS, FAIL)).withColumns(outcome_cols)
        table.upsert(
            attempts.select("user_id", "ts", "event_id", "ip", *outcome_cols), batch_id
        )

    job.each_accepted(ACCOUNT_STATE_TABLE, events.rows, screen_logins, upsert_batch)
    return table


def account_state(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that :func:`start_account_state` maintains at ``path``."""
    return UpsertTable(
        spark, path, _ATTEMPTS_SCHEMA, _compact_attempts, _aggregate_account_state
    )


def _compact_attempts(attempts: DataFrame) -> DataFrame:
    is_trailing_failure = ~col("is_success") & (col("later_successes") == 0)
    latest_attempt = F.max(struct("ts", "event_id", "is_success", "ip"))
    return (
        Timeline.of(attempts, ["user_id"])
        .reversed()
        .running(later_successes=RunningAggregate.count(col("is_success")))
        .rows()
        .groupBy("user_id", when(is_trailing_failure, struct("ts", "event_id")))
        .agg(latest_attempt.alias("last"), F.sum("fail_count").alias("fail_count"))
        .select("user_id", "last.*", "fail_count")
    )


def _aggregate_account_state(attempts: DataFrame) -> DataFrame:
    is_success = col("is_success")
    return attempts.groupBy("user_id").agg(
        *(
            F.max(when(is_success, col(name))).alias(f"last_success_{name}")
            for name in ("ts", "ip")
        ),
        F.sum("fail_count").alias("fail_count"),
        F.sum(when(is_success, 0).otherwise(col("fail_count"))).alias(
            "fails_since_success"
        ),
    )
