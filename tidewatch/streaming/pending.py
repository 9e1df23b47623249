"""Buffer events in Spark's state store until a rule can evaluate them in event-time order.

Grouping state by key would cost one Python call for each of many small keys. Instead, keys are hashed
into *shards* and partitioned into time *slices*. A rule evaluates all keys in such a group with vectorized
operations. Events near a slice boundary are replicated to adjacent slices as context.

On its own, this would put a hot key's entire backlog in one task. When a key's events for one slice arrive in a
burst, they are stored in small packets across the cluster, and only the latest is sent to the key's group as a
representative. While it is present, the group does not evaluate the key. Like the packets, the group only emits
events finalized by the watermark, and the rule's batch implementation, which splits a key across tasks, evaluates
them. The representative outlives its packets, so the group resumes exactly when it holds all relevant events.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tidewatch.functions.times import SECOND, to_millis, period_number, shift_timestamp
from tidewatch.streaming.crowds import REPRESENTATIVE_PACKET_ID, assign_hot_key_packet
from tidewatch.streaming.jobs import StreamResults
from tidewatch.streaming.layout import StateLayout
from tidewatch.streaming.packets import from_bytes, to_bytes

# Pickle the state handler by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EventArrays = dict[str, np.ndarray]
"""Columns of one group, sorted by ``key``, ``time`` (epoch milliseconds) and ``event_id``.

``is_open`` marks the events that this group has yet to evaluate. ``seen_at`` is the watermark at which it
last processed an event, or 0 for a new one. ``detail`` holds an event's other columns as JSON.
"""

IS_OPEN = "_is_open"
FLAG = "_flag"
SEEN_AT = "_seen_at"

_COLUMNS = (
    "key",
    "time",
    "event_id",
    "is_open",
    "seen_at",
    "flag",
    "detail",
    "in_crowd",
)
_INTERNAL_COLUMN_TYPES = {
    IS_OPEN: "boolean",
    FLAG: "boolean",
    SEEN_AT: "bigint",
    "_slice": "bigint",
    "_released_at": "bigint",
}


@dataclass(frozen=True)
class RuleDecision:
    """Per-event result of evaluating a rule on a group, given all events up to the watermark.

    Events marked in ``report`` are emitted with their ``findings``. Those marked in ``keep`` remain in
    state and are re-evaluated when the watermark reaches their ``due`` time.
    """

    report: np.ndarray
    findings: dict[str, np.ndarray]
    still_open: np.ndarray
    keep: np.ndarray
    due: np.ndarray


Evaluator = Callable[[EventArrays, int], RuleDecision]


@dataclass(frozen=True)
class Rule:
    """A rule that emits a subset of each key's events, with added columns.

    Attributes:
        on_group: Evaluates a group of pending events at a watermark.
        findings: Maps each added column to the type returned by ``on_group`` and its final expression.
        on_table: Batch implementation, which reads candidates and flags from the ``IS_OPEN`` and ``FLAG`` columns.
        decided_at: The event time at which an emitted row is final.
        candidate: Predicate for events that may be emitted.
        context: Predicate for events needed to evaluate a candidate, from ``behind`` before it to ``ahead`` after it.
        flag: Predicate that ``on_group`` uses to classify events.
    """

    on_group: Evaluator
    findings: Mapping[str, tuple[str, Column]]
    on_table: Callable[[DataFrame], DataFrame]
    decided_at: Column
    candidate: Column | bool = True
    context: Column | bool = True
    flag: Column | bool = True
    behind: timedelta = timedelta(0)
    ahead: timedelta = timedelta(0)


def apply_rule(
    events: DataFrame, key_col: str, rule: Rule, layout: StateLayout
) -> StreamResults:
    """Evaluate a rule on a watermarked stream."""
    emitted_df = _buffer_and_evaluate(events, key_col, rule, layout).withColumns(
        {name: expr for name, (_, expr) in rule.findings.items()}
    )
    schema = emitted_df.drop(*_INTERNAL_COLUMN_TYPES).schema
    decided_at = unix_millis(rule.decided_at)

    def finalize_batch(batch_df: DataFrame) -> DataFrame:
        results_df = batch_df.where(isnull("_released_at"))
        hot_key_df = batch_df.where(isnotnull("_released_at"))
        # Avoid duplicates: an event evaluated while its key was hot is still open when the group resumes.
        is_new = decided_at > col(SEEN_AT)
        if hot_key_df.isEmpty():
            return results_df.where(is_new).to(schema)
        by_slice_df = hot_key_df.withColumn(key_col, struct(key_col, "_slice")).drop(
            "_slice", *rule.findings
        )
        evaluated_df = rule.on_table(by_slice_df).where(
            col(IS_OPEN) & is_new & (decided_at <= col("_released_at"))
        )
        return (
            results_df.where(is_new)
            .to(schema)
            .union(evaluated_df.withColumn(key_col, col(key_col)[key_col]).to(schema))
        )

    return StreamResults(emitted_df, finalize_batch, rereads_batch=True)


def detail_schema(events: DataFrame, key_col: str) -> StructType:
    """Return the schema of the columns serialized in ``detail``."""
    return events.drop(key_col, "ts", "event_id").schema


def _buffer_and_evaluate(
    events: DataFrame, key_col: str, rule: Rule, layout: StateLayout
) -> DataFrame:
    """Buffer events in state and return rule matches with raw findings, plus finalized hot-key events."""
    finding_types = {
        name: dtype for name, (dtype, _) in rule.findings.items()
    } | _INTERNAL_COLUMN_TYPES
    base_types = {
        "key": dict(events.dtypes)[key_col],
        "time": "bigint",
        "event_id": "bigint",
        "detail": "string",
    }
    output_types = base_types | finding_types
    evaluate = rule.on_group
    emit_finalized = partial(
        _emit_finalized_events, to_millis(rule.behind + rule.ahead)
    )

    def process_group(
        group_key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        for rows in _update_group_state(evaluate, emit_finalized, batches, state):
            rows |= {
                IS_OPEN: rows["is_open"],
                FLAG: rows["flag"],
                SEEN_AT: rows["seen_at"],
                "_slice": group_key[0],
            }
            yield pd.DataFrame({name: rows.get(name) for name in output_types})

    schema = ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    return (
        _assign_groups(events, key_col, rule, layout)
        .groupBy("_slice", "_shard")
        .applyInPandasWithState(
            process_group,
            schema,
            "pending binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("detail", from_json("detail", detail_schema(events, key_col)))
        .select(
            col("key").alias(key_col),
            timestamp_millis("time").alias("ts"),
            "event_id",
            "detail.*",
            *finding_types,
        )
    )


def _assign_groups(
    events: DataFrame, key_col: str, rule: Rule, layout: StateLayout
) -> DataFrame:
    is_candidate, is_context, flag = (
        lit(predicate).eqNullSafe(True)
        for predicate in (rule.candidate, rule.context, rule.flag)
    )

    # Slices shorter than the rule's context window would hold more replicated events than original ones.
    slice_length = max(layout.slice_seconds * SECOND, rule.behind + rule.ahead)
    event_slice = period_number("ts", slice_length)
    first_slice, last_slice = (
        period_number(shift_timestamp("ts", offset), slice_length)
        for offset in (-rule.ahead, rule.behind)
    )
    slices = when(is_context, sequence(first_slice, last_slice)).otherwise(
        array(event_slice)
    )
    sliced_df = events.withColumn("_slice", explode(slices))

    key_slice_hash = xxhash64(key_col, "_slice")
    event_time_ms = unix_millis("ts")
    with_packet_df = sliced_df.withColumn(
        "_packet",
        assign_hot_key_packet(
            key_slice_hash, event_time_ms, layout.shares, layout.min_crowd
        ),
    )
    # Salt with the batch timestamp to separate these packets from earlier ones, so a stored packet never grows.
    packet_shard = xxhash64("_packet", spark_partition_id(), current_timestamp())
    shard = when(col("_packet") != REPRESENTATIVE_PACKET_ID, packet_shard).otherwise(
        pmod(xxhash64(key_col), lit(layout.shards))
    )
    return with_packet_df.select(
        "_slice",
        shard.alias("_shard"),
        "ts",
        col(key_col).alias("key"),
        event_time_ms.alias("time"),
        "event_id",
        (is_candidate & (col("_slice") == event_slice)).alias("is_open"),
        lit(0).cast("bigint").alias("seen_at"),
        flag.alias("flag"),
        when(
            is_candidate | flag, to_json(struct(*detail_schema(events, key_col).names))
        ).alias("detail"),
        isnotnull("_packet").alias("in_crowd"),
    )


def _update_group_state(
    evaluate: Evaluator,
    emit_finalized: Evaluator,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> list[EventArrays]:
    """Merge a group's new events with its state, store those still pending, and return the events to emit."""
    chunks = [batch for batch in batches if len(batch)]
    if state.exists:
        chunks.append(from_bytes(state.get[0]))
    merged = _concat_events(
        [{name: chunk[name].to_numpy() for name in _COLUMNS} for chunk in chunks]
    )
    sort_order = np.lexsort((merged["event_id"], merged["time"], merged["key"]))
    is_hot_key = np.isin(merged["key"][sort_order], merged["key"][merged["in_crowd"]])

    watermark = state.getCurrentWatermarkMs()
    pending = []
    due_times = []
    emitted = []
    for evaluator, row_indices in (
        (evaluate, sort_order[~is_hot_key]),
        (emit_finalized, sort_order[is_hot_key]),
    ):
        if not len(row_indices):
            continue
        events = _select_rows(merged, row_indices)
        decision = evaluator(events, watermark)
        if decision.keep.any():
            updates = {
                "is_open": decision.still_open,
                "seen_at": np.full_like(events["time"], watermark),
            }
            pending.append(_select_rows(events | updates, decision.keep))
            due_times.append(int(decision.due[decision.keep].min()))
        if decision.report.any():
            emitted.append(_select_rows(events | decision.findings, decision.report))

    if pending:
        state.update((to_bytes(pa.table(_concat_events(pending))),))
        # Subtract 1 ms because a timeout fires only once the watermark exceeds it.
        state.setTimeoutTimestamp(min(due_times) - 1)
    else:
        state.remove()
    return emitted


def _emit_finalized_events(
    reach: int, events: EventArrays, watermark: int
) -> RuleDecision:
    """Emit every finalized event on each watermark advance, retaining it for ``reach`` ms of event time."""
    return RuleDecision(
        report=events["time"] <= watermark,
        findings={"_released_at": np.full_like(events["time"], watermark)},
        still_open=events["is_open"],
        keep=events["time"] + reach > watermark,
        due=np.maximum(events["time"], watermark + 1),
    )


def _concat_events(chunks: Sequence[EventArrays]) -> EventArrays:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in _COLUMNS
    }


def _select_rows(columns: EventArrays, indexer: np.ndarray) -> EventArrays:
    return {name: values[indexer] for name, values in columns.items()}
