"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, unix_millis, when

from tidewatch.functions.times import to_millis
from tidewatch.operators.timeline import RunningAggregate, Timeline


def with_session_start(timeline: Timeline, gap: timedelta) -> DataFrame:
    """Add ``first_ts``, the start time of each event's session. Events exactly ``gap`` apart share a session."""
    elapsed_ms = unix_millis("ts") - unix_millis("_previous_ts")
    new_session_ts = when(
        elapsed_ms.isNull() | (elapsed_ms > to_millis(gap)), col("ts")
    )
    return (
        timeline.running(_previous_ts=RunningAggregate.max(col("ts")))
        .running(first_ts=RunningAggregate.max(new_session_ts))
        .rows()
        .withColumn("first_ts", coalesce(new_session_ts, "first_ts"))
        .drop("_previous_ts")
    )
