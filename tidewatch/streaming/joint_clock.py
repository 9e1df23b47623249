"""Watermark tracking for a query that reads multiple feeds."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis

from tidewatch.sources.folders import MetadataLog, SharedPath
from tidewatch.streaming.feeds import Feed
from tidewatch.streaming.jobs import StreamResults, StreamJob


class MultiStreamWatermark:
    """Preserves each feed's watermark across restarts.

    Spark uses the minimum watermark across feeds and checkpoints only that value. After a restart,
    the watermark would stall until a faster feed produced new data, or forever if that feed has ended.
    To avoid this, each micro-batch records the maximum event time per feed, and those times are
    replayed as heartbeat rows on startup.
    """

    def __init__(self, job: StreamJob) -> None:
        state_dir = SharedPath(job.spark, job.path("_clock"))
        self._job = job
        self._records = MetadataLog(state_dir / "records")
        self._times: dict[str, DataFrame] = {}

        heartbeats = "\n".join(
            json.dumps({"feed": feed, "time": time})
            for feed, time in self._records.latest().items()
        )
        (state_dir / "reminders" / uuid.uuid4().hex).create_text(heartbeats)
        self._reminders = job.spark.readStream.schema("feed string, time bigint").json(
            str(state_dir / "reminders")
        )

    def on_event_time(
        self, name: str, feed: Feed, events: DataFrame, delay: timedelta, keep: Column
    ) -> DataFrame:
        """Apply :meth:`Feed.on_event_time` to one of the feeds. ``keep`` must not match rows of nulls."""
        self._times[name] = _local_maxima(
            feed.with_end(events).select(unix_millis("ts").alias(name))
        )
        heartbeat_df = self._reminders.where(col("feed") == name).select(
            timestamp_millis("time").alias("ts")
        )
        return feed.on_event_time(
            events.unionByName(heartbeat_df, allowMissingColumns=True), delay, keep
        )

    def recording(self, results: StreamResults) -> StreamResults:
        """Return the results with an added step that records each feed's maximum event time."""
        combined_df = results.stream.withColumn("_is_result", lit(True))
        for times_df in self._times.values():
            combined_df = combined_df.unionByName(times_df, allowMissingColumns=True)

        def process_batch(batch_df: DataFrame) -> DataFrame:
            self._record(
                batch_df.agg(*(F.max(feed).alias(feed) for feed in self._times))
                .first()
                .asDict()
            )
            return results.finish(
                batch_df.where("_is_result").select(results.stream.columns)
            )

        return StreamResults(combined_df, process_batch, rereads_batch=True)

    def _record(self, batch_max_times: dict[str, int | None]) -> None:
        previous = self._records.latest()
        self._records.append(
            {
                feed: max(time or 0, previous.get(feed, 0))
                for feed, time in batch_max_times.items()
            }
        )


def _local_maxima(times_df: DataFrame) -> DataFrame:
    """Return the maximum of each Arrow batch. This avoids a stateful aggregation, which could delay the values."""

    def max_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take([batch[0].to_numpy().argmax()])
            for batch in batches
            if len(batch)
        )

    return times_df.mapInArrow(max_per_batch, times_df.schema)
