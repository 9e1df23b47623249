"""Detect event patterns per key: bursts, sequences, and follow-ups with optional timeouts.

Events are ordered by ``ts``, with ``event_id`` as the tiebreaker. Conditions are boolean columns; null
is treated as false. All operators run on a :class:`Timeline`, so hot keys are split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when, xxhash64

from tidewatch.functions.times import is_within, shift_timestamp
from tidewatch.operators.skew import count_pairs
from tidewatch.operators.timeline import EVENT_ORDER, RunningAggregate, Timeline


def find_first_repeated_events(
    events: DataFrame, keys: Sequence[str], min_count: int = 2
) -> DataFrame:
    """Return the first event and the ``event_count`` of each key with at least ``min_count`` events."""
    other_cols = [name for name in events.columns if name not in (*keys, *EVENT_ORDER)]
    return (
        events.groupBy(*keys)
        .agg(
            F.min(struct(*EVENT_ORDER, *other_cols)).alias("first"),
            count("*").alias("event_count"),
        )
        .where(col("event_count") >= min_count)
        .select(*keys, "first.*", "event_count")
    )


def with_next_event_time(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    since: Column,
    output_col: str,
) -> DataFrame:
    """Add the ``ts`` of the key's first event at or after ``since`` to each row (a forward as-of join).

    Both sides are unioned into one timeline, which avoids generating row-event pairs.
    """
    probe_rows = df.select(
        *keys,
        since.alias("_at"),
        lit(False).alias("_is_event"),
        struct("*").alias("_row"),
    )
    event_rows = events.select(
        *keys, col("ts").alias("_at"), lit(True).alias("_is_event"), "event_id"
    )
    merged = probe_rows.withColumn("event_id", xxhash64("_row")).unionByName(
        event_rows, allowMissingColumns=True
    )
    return _fill_next_event_time(merged, keys, output_col).select("_row.*", output_col)


def _fill_next_event_time(
    entries: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the probe rows (not ``_is_event``), each backfilled with the ``_at`` of the first event at or after it."""
    return (
        Timeline.of(entries, keys, ["_at", "_is_event", "event_id"])
        .reversed()
        .running(
            **{output_col: RunningAggregate.min(when(col("_is_event"), col("_at")))}
        )
        .rows()
        .where(~col("_is_event"))
    )


def find_bursts(
    events: DataFrame, key: str, horizon: timedelta, min_count: int = 2
) -> DataFrame:
    """Return the first event of each burst, with ``flush_ts`` and ``event_count``.

    Each event sets a timer that fires after ``horizon`` and flushes all buffered events for its key.
    An event is therefore flushed by the timer of the earliest event at most ``horizon`` before it,
    which may be the event itself. A burst is at least ``min_count`` events flushed together.
    """
    # Emit each event twice: as itself, and as a probe one horizon earlier that looks up the next event from there.
    probe_entry = struct(
        shift_timestamp("ts", -horizon).alias("_at"), lit(False).alias("_is_event")
    )
    event_entry = struct(col("ts").alias("_at"), lit(True).alias("_is_event"))
    with_timer_start = _fill_next_event_time(
        events.select("*", inline(array(probe_entry, event_entry))), [key], "flush_ts"
    )
    flushed = with_timer_start.select(
        *events.columns, shift_timestamp("flush_ts", horizon).alias("flush_ts")
    )
    return find_first_repeated_events(flushed, [key, "flush_ts"], min_count)


def find_sequences(
    events: DataFrame,
    key: str,
    is_start: Column,
    is_repeat: Column,
    num_repeats: int,
    timeout: timedelta,
) -> DataFrame:
    """Find ``is_start`` events followed by ``num_repeats`` events matching ``is_repeat`` in less than ``timeout``.

    The first repeat must be the key's very next event; its remaining columns are returned in the
    struct ``second``. Other events may occur between later repeats, and ``last_ts`` is the time of
    the last repeat. Sequences may overlap.
    """
    if num_repeats < 1:
        raise ValueError("a sequence needs at least one repeat")
    # Anchor on the first repeat: the start is the previous event, and only repeats matter afterwards.
    start_event = when(is_start, struct(*events.columns))
    repeats = (
        Timeline.of(events, [key])
        .lag(_start=start_event)
        .where(is_repeat)
        .lead(num_repeats - 1, last_ts=col("ts"))
    )
    second_event = struct(*events.drop(key, *EVENT_ORDER).columns)
    matches = repeats.rows().where(is_within("_start.ts", "last_ts", timeout))
    return matches.select("_start.*", second_event.alias("second"), "last_ts")


def find_follow_ups(
    timeline: Timeline,
    is_start: Column,
    is_follow_up: Column,
    timeout: timedelta | None = None,
) -> DataFrame:
    """Return each ``is_start`` event with ``follow_ts``, the time of the next ``is_follow_up`` event.

    ``follow_ts`` is null if there is no follow-up, or none in strictly less than ``timeout``. One follow-up
    can match several start events; unmatched follow-ups are omitted.
    """
    starts = (
        timeline.reversed()
        .running(follow_ts=RunningAggregate.min(when(is_follow_up, col("ts"))))
        .rows()
        .where(is_start)
    )
    if timeout is None:
        return starts
    return starts.withColumn(
        "follow_ts", when(is_within("ts", "follow_ts", timeout), col("follow_ts"))
    )


def find_preceded_events(
    events: DataFrame, key: str, is_signal: Column, lookback: timedelta, min_count: int
) -> DataFrame:
    """Find events with at least ``min_count`` events matching ``is_signal`` in ``(ts - lookback, ts]``.

    Adds ``sign_count`` and ``last_sign_ts``. Signal events are excluded, and the result is deduplicated.
    """

    def make_entry(entry_ts: Column, kind: int) -> Column:
        return struct(entry_ts.alias("_at"), lit(kind).alias("_kind"))

    # Emit each signal twice, at its start and at its expiry; both sort before other events with the same timestamp.
    signal_start, signal_expiry, probe = range(3)
    ts, kind = col("ts"), col("_kind")
    signal_entries = array(
        make_entry(ts, signal_start),
        make_entry(shift_timestamp(ts, lookback), signal_expiry),
    )
    entries = events.select(
        "*",
        inline(when(is_signal, signal_entries).otherwise(array(make_entry(ts, probe)))),
    )
    return (
        Timeline.of(entries, [key], ["_at", "_kind", "event_id"])
        .distinct()
        .running(
            _appeared=RunningAggregate.count(kind == signal_start),
            _expired=RunningAggregate.count(kind == signal_expiry),
            last_sign_ts=RunningAggregate.max(when(kind == signal_start, ts)),
        )
        .rows()
        .withColumn("sign_count", col("_appeared") - col("_expired"))
        .where((kind == probe) & (col("sign_count") >= min_count))
        .select(*events.columns, "sign_count", "last_sign_ts")
    )


def count_transitions(
    timeline: Timeline, state_col: str, timeout: timedelta
) -> DataFrame:
    """Count state changes between a key's consecutive events under ``timeout`` apart: ``source, target, move_count``."""
    transitions = (
        timeline.lead(target=col(state_col), _next_ts=col("ts"))
        .rows()
        .where((col("target") != col(state_col)) & is_within("ts", "_next_ts", timeout))
        .select(col(state_col).alias("source"), "target")
    )
    return count_pairs(transitions, "source", "target", "move_count", timeline.tasks)
