"""Sliding-window aggregates and rankings on watermarked streams."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    current_timestamp,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    timestamp_millis,
    unix_micros,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewatch.functions.times import SECOND, to_millis, period_number
from tidewatch.operators.ranking import top_n_of_spans
from tidewatch.operators.reports import (
    REPORTS,
    TEXT,
    ReportLayout,
    to_text_rows,
    print_reports,
    render_reports,
)
from tidewatch.operators.sliding import FIRST_WINDOW_COL, STOP_WINDOW_COL, SlidingWindow
from tidewatch.sources.sinks import cached
from tidewatch.streaming.jobs import StreamResults, StreamJob
from tidewatch.streaming.layout import StateLayout
from tidewatch.streaming.packets import (
    from_bytes,
    pack_events,
    to_nullable_schema,
    to_bytes,
    unpack,
)

# Pickle the state handlers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EVENT_TIME_TIMEOUT = GroupStateTimeout.EventTimeTimeout


def deduplicate_stream(events: DataFrame, layout: StateLayout) -> StreamResults:
    """Emit each distinct row once, in the batch where it first appears.

    State is keyed by time bucket and shard, and rows are evicted when the watermark passes them.
    Duplicates are also dropped before the shuffle, so a heavily repeated row does not cause skew.
    """
    time_bucket = period_number("ts", layout.packet_seconds * SECOND)
    group_key = time_bucket * layout.shards + pmod(
        xxhash64(*events.columns), lit(layout.shards)
    )
    deduplicated = (
        pack_events(events, events.columns, group_key, _drop_duplicates)
        .groupBy("group")
        .applyInPandasWithState(
            _emit_unseen_rows,
            "packet binary",
            "seen binary",
            "append",
            _EVENT_TIME_TIMEOUT,
        )
    )
    return StreamResults(
        deduplicated, partial(unpack, schema=to_nullable_schema(events))
    )


def _drop_duplicates(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([]), np.unique(
        _times(rows)
    )


def _emit_unseen_rows(
    group: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen_tables = [from_bytes(state.get[0])] if state.exists else []
    incoming_tables, min_times = [], []
    for batch in filter(len, batches):
        incoming_tables.extend(map(from_bytes, batch["packet"].dropna()))
        min_times.append(batch["time"].min())

    if incoming_tables:
        incoming = pa.concat_tables(incoming_tables)
        rows = pa.concat_tables(
            [*seen_tables, incoming.filter(_times(incoming) >= min(min_times))]
        )
        distinct_rows = (
            rows.append_column(
                "_is_new", pa.array(np.arange(len(rows)) >= sum(map(len, seen_tables)))
            )
            .group_by(rows.column_names, use_threads=False)
            .aggregate([("_is_new", "all")])
        )
        seen_tables.append(
            distinct_rows.filter(distinct_rows["_is_new_all"]).select(rows.column_names)
        )
        if len(seen_tables[-1]):
            yield pd.DataFrame({"packet": [to_bytes(seen_tables[-1])]})

    seen = pa.concat_tables(seen_tables)
    seen = seen.filter(_times(seen) > state.getCurrentWatermarkMs())
    if len(seen):
        state.update((to_bytes(seen),))
        # A timeout fires only once the watermark exceeds its timestamp.
        state.setTimeoutTimestamp(int(_times(seen).min()) - 1)
    else:
        state.remove()


def _times(rows: pa.Table) -> np.ndarray:
    return rows["ts"].cast(pa.int64()).to_numpy() // 1000


def count_window_spans(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow, layout: StateLayout
) -> StreamResults:
    """Compute ``event_count`` per key and span (see :mod:`tidewatch.operators.sliding`) as windows close.

    All spans of a window are emitted in the same batch, and a late event counts only in windows that are still open.
    Each count is stored in state once, packed with those of other keys, regardless of how many windows it covers.
    """
    keys, slide = list(keys), to_millis(window.slide)
    columns = [*keys, *window.span("ts")]
    schema = to_nullable_schema(events.select(columns)).add("event_count", "long")
    time_bucket = period_number(
        "ts", max(layout.packet_seconds * SECOND, window.length)
    )
    state_schema = "ends array<bigint>, packet binary"

    def emit_closed(
        group: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        return _emit_closed_windows(slide, batches, state)

    def sum_partial_counts(batch: DataFrame) -> DataFrame:
        return (
            unpack(batch, schema)
            .groupBy(*keys, FIRST_WINDOW_COL, STOP_WINDOW_COL)
            .agg(F.sum("event_count").alias("event_count"))
        )

    closed_spans = (
        pack_events(events, columns, time_bucket, partial(_count_spans, slide))
        # Including task and batch gives each packet a unique state key, so stored packets never grow.
        .withColumns(
            {"task": spark_partition_id(), "batch": unix_micros(current_timestamp())}
        )
        .groupBy("batch", "task", "number")
        .applyInPandasWithState(
            emit_closed, "packet binary", state_schema, "append", _EVENT_TIME_TIMEOUT
        )
    )
    return StreamResults(closed_spans, sum_partial_counts, rereads_batch=True)


def _count_spans(slide: int, rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the row count per key and span, and the end times of all windows the spans cover."""
    counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    spans = counts.group_by(
        [FIRST_WINDOW_COL, STOP_WINDOW_COL], use_threads=False
    ).aggregate([])
    first = spans[FIRST_WINDOW_COL].to_numpy()[:, None]
    stop = spans[STOP_WINDOW_COL].to_numpy()[:, None]
    windows = np.unique(np.minimum(first + np.arange((stop - first).max()), stop - 1))
    return (
        counts.select(rows.column_names).append_column(
            "event_count", counts["count_all"]
        ),
        windows * slide,
    )


def _emit_closed_windows(
    slide: int, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if state.exists:
        ends = np.array(state.get[0])
        packet = bytes(state.get[1])
    else:
        incoming = pd.concat(batches)
        ends, (packet,) = np.sort(incoming["time"]), incoming["packet"].dropna()

    closed_ends, open_ends = np.split(
        ends, [np.searchsorted(ends, state.getCurrentWatermarkMs(), side="right")]
    )
    if len(closed_ends):
        spans = from_bytes(packet)
        first = np.maximum(spans[FIRST_WINDOW_COL].to_numpy(), closed_ends[0] // slide)
        stop = np.minimum(
            spans[STOP_WINDOW_COL].to_numpy(), closed_ends[-1] // slide + 1
        )
        clipped = pa.table(
            dict(zip(spans.column_names, spans.columns))
            | {FIRST_WINDOW_COL: first, STOP_WINDOW_COL: stop}
        )
        yield pd.DataFrame({"packet": [to_bytes(clipped.filter(first < stop))]})
    if len(open_ends):
        state.update((open_ends.tolist(), packet))
        state.setTimeoutTimestamp(int(open_ends[0]) - 1)
    else:
        state.remove()


def aggregate_windows(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow, **aggs: Column
) -> DataFrame:
    """Aggregate events by ``window_end`` and key. Partial aggregation reduces a hot key to one row per task."""
    return (
        events.groupBy(window.of("ts"), *keys)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .select(col("window.end").alias("window_end"), *keys, *aggs)
    )


def window_counts(
    events: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    bundle_size: int = 1,
    **bundle_aggs: Column,
) -> DataFrame:
    """Compute ``event_count`` per ``window_end`` and key, plus any per-bundle aggregates in ``bundle_aggs``.

    ``bundle_size`` consecutive windows share one state row and are emitted when the last of them closes.
    This trades latency for throughput: with a size of twelve, an event in twelve windows updates two rows.
    """
    bundles = SlidingWindow(
        window.length + (bundle_size - 1) * window.slide, bundle_size * window.slide
    )
    slide = to_millis(window.slide)
    length = to_millis(window.length)
    age = col("_age")
    counts = array(
        *(
            count_if(age.between(lag * slide + 1, lag * slide + length))
            for lag in range(bundle_size)
        )
    )
    window_end = timestamp_millis(
        unix_millis("window.end") - col("_back").cast("bigint") * slide
    )
    return (
        events.select(
            bundles.of("ts").alias("window"),
            *events.drop("ts").columns,
            unix_millis("ts").alias("_time"),
        )
        .withColumn("_age", unix_millis("window.end") - col("_time"))
        .groupBy("window", *keys)
        .agg(
            counts.alias("_counts"),
            *(expr.alias(name) for name, expr in bundle_aggs.items()),
        )
        .select("*", posexplode("_counts").alias("_back", "event_count"))
        .where(col("event_count") > 0)
        .select(window_end.alias("window_end"), *keys, "event_count", *bundle_aggs)
    )


def emit_top_n(
    job: StreamJob,
    name: str,
    spans: StreamResults,
    key: str,
    window: SlidingWindow,
    n: int,
    layout: ReportLayout | None = None,
) -> None:
    """Append the top ``n`` keys by summed :func:`count_window_spans` counts to a table, once per closed window.

    All counts for a window are emitted in the same batch, so ranking each batch independently is exact.
    If ``layout`` is given, each ranking is also appended as a report to the ``reports`` table and the
    files in ``text``. Reports are printed if the job is configured to show its results.
    """

    def rank(closed_spans: DataFrame) -> DataFrame:
        return top_n_of_spans(
            closed_spans.withColumnRenamed("event_count", "view_count"), key, window, n
        )

    def write_with_reports(ranking: DataFrame, batch_id: int) -> None:
        with cached(ranking):
            reports = render_reports(ranking, key, layout)
            job.write_batch(name, ranking, batch_id, printer=None)
            job.write_batch(REPORTS, reports, batch_id, print_reports)
            job.write_batch(
                TEXT, to_text_rows(reports), batch_id, printer=None, format="text"
            )

    if layout:
        job.each_batch(name, spans.then(rank), write_with_reports)
    else:
        job.emit(name, spans.then(rank))
