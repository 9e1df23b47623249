"""Burst and sequence alerts for failed logins. ``logins`` are validated rows with ``user_id, ip, event_type, ts``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from tidewatch.functions.times import MINUTE, SECOND, TimeUnit
from tidewatch.operators.patterns import (
    find_bursts,
    find_sequences,
    find_first_repeated_events,
)
from tidewatch.operators.sessions import with_session_start
from tidewatch.operators.timeline import Timeline
from tidewatch.plans.inputs import FAIL, screen_logins, type_is
from tidewatch.sources.sinks import materialize, replace_table

BURST_HORIZON = 2 * SECOND
BURST_MIN_FAILURES = 2
SEQUENCE_LIMIT = 2 * SECOND
SEQUENCE_REPEATS = 2

ALERTS_TABLE = "alerts"

FAILURE_COLUMNS = ["user_id", "event_id", "ip", "ts"]
LOGIN_COLUMNS = [*FAILURE_COLUMNS, "event_type"]


def burst_alerts(
    logins: DataFrame,
    horizon: timedelta = BURST_HORIZON,
    min_count: int = BURST_MIN_FAILURES,
) -> DataFrame:
    """Return the first failure of each burst. Successful logins do not interrupt a burst."""
    return as_burst_alerts(
        find_bursts(_select_failures(logins), "user_id", horizon, min_count)
    )


def as_burst_alerts(bursts: DataFrame) -> DataFrame:
    """Project batch or streaming bursts to the alert table schema."""
    return bursts.select(
        "user_id",
        "flush_ts",
        "event_id",
        "ip",
        "ts",
        col("event_count").alias("fail_count"),
    )


def sequence_alerts(
    logins: DataFrame,
    repeats: int = SEQUENCE_REPEATS,
    limit: timedelta = SEQUENCE_LIMIT,
) -> DataFrame:
    """Find failures followed by ``repeats`` more within ``limit``, starting with the user's next attempt."""
    sequences = find_sequences(
        logins.select(LOGIN_COLUMNS),
        "user_id",
        type_is(FAIL),
        type_is(FAIL),
        repeats,
        limit,
    )
    return as_sequence_alerts(sequences)


def as_sequence_alerts(sequences: DataFrame) -> DataFrame:
    """Project batch or streaming sequence matches to the alert table schema."""
    return sequences.select(
        "event_id",
        "user_id",
        col("ts").alias("first_ts"),
        col("ip").alias("first_ip"),
        col("second.ip").alias("second_ip"),
        "second.event_type",
    )


def find_repeat_alerts(
    logins: DataFrame, min_count: int = BURST_MIN_FAILURES
) -> DataFrame:
    """Return the first failure of each user with at least ``min_count`` failures (the burst rule with no time limit)."""
    repeats = find_first_repeated_events(
        _select_failures(logins), ["user_id"], min_count
    )
    return repeats.select(*FAILURE_COLUMNS, col("event_count").alias("fail_count"))


def run_burst_alerts(
    events: DataFrame,
    output_dir: str,
    unit: TimeUnit = TimeUnit.MILLISECONDS,
    horizon: timedelta = BURST_HORIZON,
    min_count: int = BURST_MIN_FAILURES,
) -> DataFrame:
    """Apply the burst rule to raw logins, overwriting ``<output_dir>/alerts`` and ``<output_dir>/quarantine``."""
    logins = screen_logins(events, unit).set_aside(output_dir)
    return replace_table(
        burst_alerts(logins, horizon, min_count), f"{output_dir}/{ALERTS_TABLE}"
    )


def run_sequence_alerts(
    events: DataFrame,
    output_dir: str,
    unit: TimeUnit = TimeUnit.MILLISECONDS,
    repeats: int = SEQUENCE_REPEATS,
    limit: timedelta = SEQUENCE_LIMIT,
) -> DataFrame:
    """Apply the sequence rule to raw logins, overwriting ``<output_dir>/alerts`` and ``<output_dir>/quarantine``."""
    logins = screen_logins(events, unit).set_aside(output_dir)
    return replace_table(
        sequence_alerts(logins, repeats, limit), f"{output_dir}/{ALERTS_TABLE}"
    )


def find_all_alerts(logins: DataFrame) -> DataFrame:
    """Return the first failure of each burst and sequence alert, with ``is_burst`` indicating the alert type."""
    bursts = burst_alerts(logins).select(*FAILURE_COLUMNS, lit(True).alias("is_burst"))
    return bursts.union(
        sequence_alerts(logins).select(
            "user_id", "event_id", "first_ip", "first_ts", lit(False)
        )
    )


def alert_counts() -> list[Column]:
    """Return aggregate expressions that count the output of :func:`find_all_alerts` by alert type."""
    return [
        count_if("is_burst").alias("burst_alerts"),
        count_if(~col("is_burst")).alias("sequence_alerts"),
    ]


def merge_incidents(logins: DataFrame, max_gap: timedelta = 15 * MINUTE) -> DataFrame:
    """Sessionize each user's burst and sequence alerts into incidents, splitting on gaps longer than ``max_gap``."""
    alerts = materialize(find_all_alerts(logins), "login-alerts")
    return (
        with_session_start(Timeline.of(alerts, ["user_id"]), max_gap)
        .groupBy("user_id", "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            *alert_counts(),
            count_distinct("ip").alias("ip_count"),
        )
    )


def _select_failures(logins: DataFrame) -> DataFrame:
    return logins.where(type_is(FAIL)).select(FAILURE_COLUMNS)
