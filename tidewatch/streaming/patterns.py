"""Versions of the :mod:`tidewatch.operators.patterns` operators for watermarked streams.

Each operator returns the same rows as its batch equivalent over the on-time events, emits a row as soon
as the watermark finalizes it, and evicts events from state once they can no longer affect a result.
"""

from __future__ import annotations

import sys
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    timestamp_millis,
)

from tidewatch.functions.times import to_millis, shift_timestamp
from tidewatch.operators import patterns
from tidewatch.operators.timeline import Timeline
from tidewatch.streaming.jobs import StreamResults
from tidewatch.streaming.layout import StateLayout
from tidewatch.streaming.pending import (
    FLAG,
    IS_OPEN,
    SEEN_AT,
    RuleDecision,
    EventArrays,
    Rule,
    apply_rule,
    detail_schema,
)

# Pickle the rules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NULL_TIMESTAMP = -1


def find_bursts(
    events: DataFrame, key: str, horizon: timedelta, min_count: int, layout: StateLayout
) -> StreamResults:
    """Emit the first event of each burst, with ``flush_ts`` and ``event_count``, once its timer expires."""
    rule = Rule(
        on_group=partial(_evaluate_bursts, to_millis(horizon), min_count),
        findings={
            "flush_ts": _timestamp_output("flush_ts"),
            "event_count": ("bigint", col("event_count")),
        },
        on_table=lambda df: patterns.find_bursts(df, key, horizon, min_count),
        decided_at=col("flush_ts"),
        behind=2 * horizon,
        ahead=horizon,
    )
    return apply_rule(events, key, rule, layout)


def _evaluate_bursts(
    horizon: int, min_count: int, events: EventArrays, watermark: int
) -> RuleDecision:
    offset_times = _offset_times_by_key(events, horizon)
    timer_start_idx = np.searchsorted(offset_times, offset_times - horizon)
    flush_time = events["time"][timer_start_idx] + horizon
    event_count = np.bincount(timer_start_idx)[timer_start_idx]
    is_first = np.diff(timer_start_idx, prepend=-1) > 0
    still_open = events["is_open"] & (flush_time > watermark)
    # The set of events that share an event's timer depends on events up to two horizons earlier.
    expiry = events["time"] + 2 * horizon
    return RuleDecision(
        report=events["is_open"] & ~still_open & is_first & (event_count >= min_count),
        findings={"flush_ts": flush_time, "event_count": event_count},
        still_open=still_open,
        keep=expiry > watermark,
        due=np.where(still_open, flush_time, expiry),
    )


def find_sequences(
    events: DataFrame,
    key: str,
    is_start: Column,
    is_repeat: Column,
    repeats: int,
    limit: timedelta,
    layout: StateLayout,
) -> StreamResults:
    """Emit each event that starts a sequence, with ``second`` and ``last_ts``, once the last repeat is final."""
    if repeats < 1:
        raise ValueError("a sequence needs at least one repeat")
    second_event = from_json("second", detail_schema(events, key))
    rule = Rule(
        on_group=partial(_evaluate_sequences, repeats, to_millis(limit)),
        findings={
            "second": ("string", second_event),
            "last_ts": _timestamp_output("last_ts"),
        },
        on_table=lambda df: patterns.find_sequences(
            df, key, col(IS_OPEN), col(FLAG), repeats, limit
        ),
        decided_at=col("last_ts"),
        candidate=is_start,
        flag=is_repeat,
        ahead=limit,
    )
    return apply_rule(events, key, rule, layout)


def _evaluate_sequences(
    repeats: int, limit: int, events: EventArrays, watermark: int
) -> RuleDecision:
    elapsed_ms = _time_to_nth_flagged_event(events, repeats, limit)
    next_idx = np.minimum(np.arange(len(elapsed_ms)) + 1, len(elapsed_ms) - 1)
    is_match = events["is_open"] & events["flag"][next_idx] & (elapsed_ms < limit)
    decided_at = events["time"] + np.where(is_match, elapsed_ms, limit)
    still_open = events["is_open"] & (decided_at > watermark)
    expiry = events["time"] + limit
    return RuleDecision(
        report=is_match & ~still_open,
        findings={"second": events["detail"][next_idx], "last_ts": decided_at},
        still_open=still_open,
        keep=expiry > watermark,
        due=np.where(still_open, decided_at, expiry),
    )


def follow_ups(
    events: DataFrame,
    key: str,
    is_start: Column,
    is_follow_up: Column,
    limit: timedelta,
    layout: StateLayout,
) -> StreamResults:
    """Emit each start event with ``follow_ts`` once its follow-up is final, or with null once ``limit`` elapses."""
    rule = Rule(
        on_group=partial(_evaluate_follow_ups, to_millis(limit)),
        findings={"follow_ts": _timestamp_output("follow_ts")},
        on_table=lambda df: patterns.find_follow_ups(
            Timeline.of(df, [key]), col(IS_OPEN), col(FLAG), limit
        ),
        decided_at=coalesce("follow_ts", shift_timestamp("ts", limit)),
        candidate=is_start,
        context=is_follow_up,
        flag=is_follow_up,
        ahead=limit,
    )
    return apply_rule(events, key, rule, layout)


def _evaluate_follow_ups(
    limit: int, events: EventArrays, watermark: int
) -> RuleDecision:
    elapsed_ms = _time_to_nth_flagged_event(events, 1, limit)
    due = events["time"] + np.where(events["is_open"], elapsed_ms, 0)
    return RuleDecision(
        report=events["is_open"] & (due <= watermark),
        findings={"follow_ts": np.where(elapsed_ms < limit, due, _NULL_TIMESTAMP)},
        still_open=events["is_open"],
        keep=due > watermark,
        due=due,
    )


def find_preceded(
    events: DataFrame,
    key: str,
    is_precursor: Column,
    lookback: timedelta,
    min_count: int,
    layout: StateLayout,
) -> StreamResults:
    """Emit each event that has at least ``min_count`` precursors within ``lookback``, once its event time is final.

    Adds the number of precursors as ``sign_count`` and the time of the latest one as ``last_sign_ts``.
    """
    if min_count < 1:
        raise ValueError("at least one sign must be asked for")
    rule = Rule(
        on_group=partial(_evaluate_preceded_events, to_millis(lookback), min_count),
        findings={
            "sign_count": ("bigint", col("sign_count")),
            "last_sign_ts": _timestamp_output("last_sign_ts"),
        },
        on_table=lambda df: patterns.find_preceded_events(
            _deduplicate_events(df), key, col(FLAG), lookback, min_count
        ),
        decided_at=col("ts"),
        candidate=~is_precursor,
        context=is_precursor,
        flag=is_precursor,
        behind=lookback,
    )
    return apply_rule(events, key, rule, layout)


def _deduplicate_events(df: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the latest ``SEEN_AT``, which can differ between copies in different state groups."""
    return df.groupBy(df.drop(SEEN_AT).columns).agg(F.max(SEEN_AT).alias(SEEN_AT))


def _evaluate_preceded_events(
    lookback: int, min_count: int, events: EventArrays, watermark: int
) -> RuleDecision:
    offset_times = _offset_times_by_key(events, lookback)
    precursor_times = offset_times[events["flag"]]
    cumulative_count = np.searchsorted(precursor_times, offset_times, side="right")
    precursor_count = cumulative_count - np.searchsorted(
        precursor_times, offset_times - lookback, side="right"
    )
    time_since_precursor = (
        offset_times - np.append(0, precursor_times)[cumulative_count]
    )

    is_first_occurrence = events["is_open"].copy()
    candidate_idx = np.flatnonzero(is_first_occurrence)
    is_first_occurrence[candidate_idx[1:]] = (
        np.diff(events["event_id"][candidate_idx]) != 0
    )

    due = events["time"] + np.where(events["flag"], lookback, 0)
    return RuleDecision(
        report=is_first_occurrence
        & (due <= watermark)
        & (precursor_count >= min_count),
        findings={
            "sign_count": precursor_count,
            "last_sign_ts": events["time"] - time_since_precursor,
        },
        still_open=is_first_occurrence,
        keep=(is_first_occurrence | events["flag"]) & (due > watermark),
        due=due,
    )


def _timestamp_output(name: str) -> tuple[str, Column]:
    return "bigint", timestamp_millis(nullif(name, lit(_NULL_TIMESTAMP)))


def _offset_times_by_key(events: EventArrays, window_ms: int) -> np.ndarray:
    """Return ascending event times, offset so that keys are over ``window_ms`` apart and no window spans two keys."""
    key_idx = np.append(0, np.cumsum(events["key"][1:] != events["key"][:-1]))
    return events["time"] + key_idx * (np.ptp(events["time"]) + window_ms + 1)


def _time_to_nth_flagged_event(events: EventArrays, n: int, limit: int) -> np.ndarray:
    """Return the time from each event to the nth subsequent flagged event with the same key, capped at ``limit``."""
    offset_times = _offset_times_by_key(events, limit)
    flagged_times = np.append(offset_times[events["flag"]], offset_times[-1] + limit)
    target_idx = np.minimum(np.cumsum(events["flag"]) + n - 1, len(flagged_times) - 1)
    return np.minimum(flagged_times[target_idx] - offset_times, limit)
