"""Manage a job's streaming queries, including their sinks, checkpoints and lifecycle."""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, struct, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidewatch.functions.times import to_interval_string, to_millis
from tidewatch.operators.screening import QUARANTINE_TABLE, ValidationResult
from tidewatch.session import session_settings, task_count
from tidewatch.sources.folders import SharedPath, brief_scratch, new_workspace
from tidewatch.sources.sinks import cached, print_rows
from tidewatch.streaming.feeds import UNLIMITED_FILE_AGE
from tidewatch.streaming.layout import StateLayout

_LOG = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_CHECKPOINT_FILE_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Starting a query temporarily modifies the session config.
_START_LOCK = threading.Lock()

BatchPrinter = Callable[[DataFrame, int], None]
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamResults:
    """A stream with a per-micro-batch transform for operations that streaming does not support, such as ranking."""

    stream: DataFrame
    finish: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df
    rereads_batch: bool = False
    mode: str = "append"

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> StreamResults:
        return replace(self, finish=lambda batch_df: transform(self.finish(batch_df)))


class StreamJob:
    """Runs streaming queries that write their tables and checkpoints under one output directory.

    With ``every``, the queries trigger at that interval until they are stopped. Otherwise they
    process the available input and terminate. Restarting a job on the same directory resumes it, and
    all sinks here are idempotent for replayed micro-batches. With ``show``, up to that many rows
    of each appended micro-batch are also printed. The ``layout`` of the first run is reused on restart.
    A warning is logged for each micro-batch that drops late rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        every: timedelta | None = None,
        show: int = 0,
        layout: StateLayout | None = None,
    ) -> None:
        self.spark = spark
        self._output = SharedPath(spark, output_dir)
        self._trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": to_interval_string(every)}
        )
        self._show = show
        self._queries: list[StreamingQuery] = []
        self._schemas: dict[str, StructType] = {}
        self._asides: dict[str, DataFrame] = {}
        self._reported: dict[str, int] = {}
        requested_layout = layout or StateLayout(tasks=task_count(spark))
        self.layout = StateLayout(
            **self.remembered("layout", lambda: asdict(requested_layout))
        )

    @classmethod
    def in_workspace(
        cls, spark: SparkSession, purpose: str, layout: StateLayout | None = None
    ) -> StreamJob:
        """Create a job that runs once in a new working directory."""
        return cls(spark, new_workspace(spark, purpose), layout=layout)

    @property
    def queries(self) -> list[StreamingQuery]:
        return list(self._queries)

    def path(self, name: str) -> str:
        return str(self._output / name)

    def remembered(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return a small JSON value that is computed on the job's first run and persisted across restarts."""
        value_path = self._output / f"_progress/{name}.json"
        if not value_path.exists():
            value_path.create_text(json.dumps(default_factory()))
        return json.loads(value_path.read_text())

    def set_aside(
        self, validation: ValidationResult, table: str = QUARANTINE_TABLE
    ) -> DataFrame:
        """Return a stream's accepted rows. The query started on them also appends the rejected rows to ``table``.

        A single query tracks a single source offset, so every row is written to exactly one of the two outputs.
        """
        self._asides[table] = validation.rejected
        return validation.accepted

    def emit(self, name: str, results: StreamResults) -> None:
        """Append results to the table ``name``."""
        self.each_batch(
            name, results, lambda df, batch_id: self.write_batch(name, df, batch_id)
        )

    def route(self, results: StreamResults, destinations: Mapping[str, Column]) -> None:
        """Append each result to the tables whose condition it meets."""
        name = "-".join(destinations)
        self.each_batch(
            name,
            results,
            lambda df, batch_id: self.route_batch(df, destinations, batch_id),
        )

    def relay(
        self,
        name: str,
        results: StreamResults,
        schema: str,
        heartbeat_offset: timedelta = timedelta(0),
        emit_to: str | None = None,
    ) -> DataFrame:
        """Stage the ``schema`` columns in the table ``name`` and read them as a new stream of whole micro-batches.

        Each micro-batch includes a heartbeat row of nulls whose ``ts`` is the upstream watermark plus
        ``heartbeat_offset``, so the downstream watermark advances even without results. With ``emit_to``,
        the full results are also written to that table.
        """

        def stage_batch(df: DataFrame, batch_id: int) -> None:
            if emit_to:
                self.write_batch(emit_to, df, batch_id)
            heartbeat_ts = timestamp_millis(
                lit(self._watermark(name, batch_id) + to_millis(heartbeat_offset))
            )
            heartbeat_df = df.sparkSession.range(1, numPartitions=1).select(
                heartbeat_ts.alias("ts")
            )
            staged_df = df.unionByName(heartbeat_df, allowMissingColumns=True).to(
                StructType.fromDDL(schema)
            )
            self.write_batch(name, staged_df, batch_id, printer=None)

        (self._output / name).make_folder()
        self.each_batch(
            name,
            replace(results, rereads_batch=results.rereads_batch or bool(emit_to)),
            stage_batch,
        )
        if "availableNow" in self._trigger:
            self.wait()
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.parquet(self.path(name))

    def each_batch(
        self, name: str, results: StreamResults, handler: BatchHandler
    ) -> None:
        """Call ``handler`` on each transformed micro-batch. It must be idempotent, as the last one may be replayed."""
        side_outputs, self._asides = self._asides, {}
        combined_df = results.stream
        for table, rejected_df in side_outputs.items():
            combined_df = combined_df.unionByName(
                rejected_df.select(struct("*").alias(table)), allowMissingColumns=True
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with brief_scratch(), (
                cached(batch_df)
                if side_outputs or results.rereads_batch
                else nullcontext()
            ):
                for table in side_outputs:
                    rejected_df = batch_df.where(isnotnull(table)).select(f"{table}.*")
                    self.write_batch(table, rejected_df, batch_id, printer=None)
                    batch_df = batch_df.where(isnull(table)).drop(table)
                handler(results.finish(batch_df), batch_id)

        self._start(
            name,
            combined_df.writeStream.outputMode(results.mode).foreachBatch(
                process_batch
            ),
        )

    def each_accepted(
        self,
        name: str,
        df: DataFrame,
        validate: Callable[[DataFrame], ValidationResult],
        handler: BatchHandler,
    ) -> None:
        """Read and validate each micro-batch once, quarantine rejected rows and pass the rest to ``handler``.

        Intended for stateless jobs.
        """

        def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
            validation = validate(batch_df)
            with cached(validation.source):
                self.write_batch(
                    QUARANTINE_TABLE, validation.rejected, batch_id, printer=None
                )
                handler(validation.accepted, batch_id)

        self.each_batch(name, StreamResults(df), validate_batch)

    def write_batch(
        self,
        name: str,
        df: DataFrame,
        batch_id: int,
        printer: BatchPrinter | None = print_rows,
        **options: Any,
    ) -> None:
        """Write a micro-batch to its own partition atomically and idempotently, using the writer ``options``."""
        partition_path = self._output / f"{name}/batch_id={batch_id}"
        temp_path = self._output / f"_drafts/{uuid.uuid4().hex}"
        self._schemas[name] = df.schema
        # A replayed micro-batch must still be computed, because that is what commits its state.
        df.write.save(str(temp_path), **{"format": "parquet", **options})
        if partition_path.exists():
            temp_path.remove()
            return
        temp_path.move_to(partition_path)
        if self._show and printer:
            written_df = self.spark.read.schema(df.schema).parquet(str(partition_path))
            if not written_df.isEmpty():
                printer(written_df, self._show)

    def route_batch(
        self, df: DataFrame, destinations: Mapping[str, Column], batch_id: int
    ) -> None:
        """Compute a micro-batch once and write each row to the tables whose condition it meets."""
        with cached(df):
            for name, condition in destinations.items():
                self.write_batch(name, df.where(condition), batch_id)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = self._queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(0.5)
                ]
                for query in self._queries:
                    self._report_late_rows(query)
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()

    def table(self, name: str) -> DataFrame:
        """Read the rows written to a table so far. A table exists only after its first micro-batch."""
        reader = (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )
        return reader.parquet(self.path(name)).drop("batch_id")

    def result(self, first_table: str, *other_tables: str) -> DataFrame:
        """Wait for the job to terminate and return the union of the named tables."""
        self.wait()
        df = self.table(first_table)
        for name in other_tables:
            df = df.unionByName(self.table(name))
        return df

    def _watermark(self, name: str, batch_id: int) -> int:
        """Return a micro-batch's watermark in epoch milliseconds.

        Spark does not expose it to sinks, but writes it to the offset log before the micro-batch runs.
        """
        _, metadata_json, *_ = (
            (self._output / f"_progress/{name}/offsets/{batch_id}")
            .read_text()
            .splitlines()
        )
        return json.loads(metadata_json)["batchWatermarkMs"]

    def _report_late_rows(self, query: StreamingQuery) -> None:
        last_reported_id = self._reported.get(query.id, -1)
        last_progress = query.lastProgress
        if (
            last_progress is None
            or last_progress.batchId <= last_reported_id
            or not last_progress.stateOperators
        ):
            return
        for progress in (
            [last_progress]
            if last_progress.batchId == last_reported_id + 1
            else query.recentProgress
        ):
            dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped and last_reported_id < progress.batchId <= last_progress.batchId:
                _LOG.warning(
                    "%s: batch %d dropped %d late updates of its state",
                    self._output,
                    progress.batchId,
                    dropped,
                )
        # An idle query reports progress under the ID of the next micro-batch, which has not run yet.
        self._reported[query.id] = last_progress.batchId - (
            "addBatch" not in last_progress.durationMs
        )

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", self.path(f"_progress/{name}")
        ).trigger(**self._trigger)
        with _START_LOCK, session_settings(self.spark, self._stream_settings()):
            self._queries.append(writer.start())

    def _stream_settings(self) -> dict[str, str]:
        """Return the config a query inherits at startup: the layout's partition count and defaults for unset keys."""
        defaults = dict(_DEFAULTS)
        if self._output.is_mounted():
            # This manager keeps renames atomic and avoids Hadoop spawning a shell command for each one.
            defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
                _CHECKPOINT_FILE_MANAGER
            )
        unset = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        return unset | {"spark.sql.shuffle.partitions": str(self.layout.tasks)}
