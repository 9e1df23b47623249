"""Detect possible account takeovers and compute lockouts from consecutive login failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, struct, when

from tidewatch.functions.times import MINUTE, is_within, period_number, shift_timestamp
from tidewatch.operators.intervals import select_disjoint_intervals
from tidewatch.operators.skew import salted_join
from tidewatch.operators.timeline import RunningAggregate, Timeline
from tidewatch.plans.inputs import FAIL, SUCCESS, type_is
from tidewatch.plans.logins.alerts import LOGIN_COLUMNS
from tidewatch.sources.sinks import materialize

_LOCKS_PER_BLOCK = 16


def find_takeovers(
    logins: DataFrame, min_failures: int = 3, limit: timedelta = 15 * MINUTE
) -> DataFrame:
    """Find successful logins less than ``limit`` after consecutive failures, flagging IPs that are new to the user."""
    success_count = RunningAggregate.count(type_is(SUCCESS))
    attempts = (
        Timeline.of(_select_attempts(logins), ["user_id", "ip"])
        .running(successes_from_ip=success_count)
        .rows()
    )
    attempts = materialize(attempts, "attempts")

    def col_if_type(event_type: str, name: str) -> Column:
        return when(type_is(event_type), col(name))

    # Group by the count of prior successes, which a success shares with the failures leading up to it.
    return (
        Timeline.of(attempts, ["user_id"])
        .running(run=success_count)
        .rows()
        .groupBy("user_id", "run")
        .agg(
            *(
                F.max(col_if_type(SUCCESS, name)).alias(name)
                for name in ("event_id", "ts", "ip", "successes_from_ip")
            ),
            count_if(type_is(FAIL)).alias("fail_count"),
            F.min(col_if_type(FAIL, "ts")).alias("first_fail_ts"),
            F.max(col_if_type(FAIL, "ts")).alias("last_fail_ts"),
        )
        .where(
            (col("fail_count") >= min_failures) & is_within("last_fail_ts", "ts", limit)
        )
        .withColumn(
            "new_ip", when(col("ip").isNotNull(), col("successes_from_ip") == 0)
        )
        .select(
            "event_id", "user_id", "ts", "ip", "fail_count", "first_fail_ts", "new_ip"
        )
    )


def compute_lockouts(
    logins: DataFrame, max_failures: int = 3, duration: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute lockouts of ``duration`` after ``max_failures`` consecutive failures, with blocked attempt counts.

    Blocked attempts do not count towards the next lockout, so it is triggered by the first run of failures
    that *starts* after the previous lockout ends. This reduces the problem to selecting disjoint intervals.
    """
    if max_failures < 2 or duration <= timedelta(0):
        raise ValueError("a lock needs at least two failures and a positive duration")
    attempts = _select_attempts(logins)
    candidate_intervals = (
        Timeline.of(attempts, ["user_id"])
        .running(
            last_success=RunningAggregate.max(
                when(type_is(SUCCESS), struct("ts", "event_id"))
            )
        )
        .lag(max_failures - 1, start=struct("ts", "event_id"))
        .rows()
        .where(type_is(FAIL) & col("start").isNotNull())
        .where(col("last_success").isNull() | (col("last_success") < col("start")))
        .select(
            "user_id",
            "event_id",
            col("start.ts").alias("start_ts"),
            shift_timestamp("ts", duration).alias("end_ts"),
        )
    )
    lockouts = select_disjoint_intervals(
        candidate_intervals, "user_id", block=_LOCKS_PER_BLOCK * duration
    ).select(
        "event_id",
        "user_id",
        shift_timestamp("end_ts", -duration).alias("locked_ts"),
        col("end_ts").alias("unlock_ts"),
    )
    return _with_blocked_count(materialize(lockouts, "locks"), attempts, duration)


def _with_blocked_count(
    lockouts: DataFrame, attempts: DataFrame, duration: timedelta
) -> DataFrame:
    """Count blocked attempts. A ``duration``-long bucket overlaps at most two lockouts per user, bounding join fan-out."""
    time_buckets = array(
        period_number("locked_ts", duration), period_number("unlock_ts", duration)
    )
    bucketed_attempts = attempts.withColumnRenamed("event_id", "attempt_id").withColumn(
        "period", period_number("ts", duration)
    )
    is_after_lockout_start = struct("ts", "attempt_id") > struct(
        "locked_ts", "event_id"
    )
    return (
        salted_join(
            bucketed_attempts,
            lockouts.withColumn("period", explode(time_buckets)),
            "user_id",
            "period",
            by="attempt_id",
        )
        .where(is_after_lockout_start & (col("ts") < col("unlock_ts")))
        .unionByName(lockouts, allowMissingColumns=True)
        .groupBy(lockouts.columns)
        .agg(
            count_if(type_is(FAIL)).alias("blocked_fails"),
            count_if(type_is(SUCCESS)).alias("blocked_successes"),
        )
    )


def _select_attempts(logins: DataFrame) -> DataFrame:
    return logins.where(type_is(SUCCESS, FAIL)).select(LOGIN_COLUMNS)
