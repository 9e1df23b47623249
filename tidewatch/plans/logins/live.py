"""Streaming alert jobs for login events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql.functions import col

from tidewatch.functions.times import TimeUnit
from tidewatch.plans.inputs import (
    BUY,
    FAIL,
    behavior_is,
    screen_actions,
    screen_logins,
    type_is,
)
from tidewatch.plans.logins import alerts, purchases
from tidewatch.streaming.feeds import Feed
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.joint_clock import MultiStreamWatermark
from tidewatch.streaming.patterns import find_bursts, find_preceded, find_sequences

ACTION_QUARANTINE_TABLE = "action_quarantine"


def start_burst_alerts(
    job: StreamJob,
    events: Feed,
    delay: timedelta = timedelta(0),
    unit: TimeUnit = TimeUnit.MILLISECONDS,
    horizon: timedelta = alerts.BURST_HORIZON,
    min_count: int = alerts.BURST_MIN_FAILURES,
) -> None:
    """Append each burst of failures to ``alerts`` as soon as its event-time timer expires."""
    failures = events.on_event_time(
        job.set_aside(screen_logins(events.rows, unit)), delay, keep=type_is(FAIL)
    )
    bursts = find_bursts(
        failures.select(alerts.FAILURE_COLUMNS),
        "user_id",
        horizon,
        min_count,
        job.layout,
    )
    job.emit(alerts.ALERTS_TABLE, bursts.then(alerts.as_burst_alerts))


def start_sequence_alerts(
    job: StreamJob,
    events: Feed,
    delay: timedelta = timedelta(0),
    unit: TimeUnit = TimeUnit.MILLISECONDS,
    repeats: int = alerts.SEQUENCE_REPEATS,
    limit: timedelta = alerts.SEQUENCE_LIMIT,
) -> None:
    """Append each sequence of failures to ``alerts`` as soon as the watermark guarantees it is final."""
    logins = job.set_aside(screen_logins(events.rows, unit)).select(
        alerts.LOGIN_COLUMNS
    )
    watermarked_logins = events.on_event_time(logins, delay)
    sequences = find_sequences(
        watermarked_logins,
        "user_id",
        type_is(FAIL),
        type_is(FAIL),
        repeats,
        limit,
        job.layout,
    )
    job.emit(alerts.ALERTS_TABLE, sequences.then(alerts.as_sequence_alerts))


def start_purchase_alerts(
    job: StreamJob,
    actions: Feed,
    logins: Feed,
    delay: timedelta = timedelta(0),
    lookback: timedelta = purchases.LOOKBACK,
    min_failures: int = purchases.MIN_FAILURES,
) -> None:
    """Append purchases made less than ``lookback`` after repeated login failures on the account to ``alerts``.

    The job uses the minimum of the two streams' watermarks, so a purchase is buffered until both have passed it.
    Invalid logins are written to ``quarantine``, and invalid actions to ``action_quarantine``.
    """
    watermark = MultiStreamWatermark(job)
    valid_actions = job.set_aside(
        screen_actions(actions.rows, "user_id"), ACTION_QUARANTINE_TABLE
    )
    valid_logins = job.set_aside(screen_logins(logins.rows))
    purchase_events = watermark.on_event_time(
        "actions", actions, valid_actions, delay, keep=behavior_is(BUY)
    )
    failures = watermark.on_event_time(
        "logins", logins, valid_logins, delay, keep=type_is(FAIL)
    )
    combined_events = purchases.union_with_failures(purchase_events, failures)
    flagged_purchases = find_preceded(
        combined_events,
        "user_id",
        col("is_failure"),
        lookback,
        min_failures,
        job.layout,
    )
    job.emit(
        alerts.ALERTS_TABLE,
        watermark.recording(flagged_purchases.then(purchases.as_purchase_alerts)),
    )
