"""Replay a stored table through a streaming job to backfill its outputs or backtest a rule."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, unix_seconds

from tidewatch.operators.screening import ValidationResult
from tidewatch.operators.slicing import SLICE_COL, split_hot_keys
from tidewatch.session import task_count
from tidewatch.sources.folders import SharedPath, new_scratch_folder
from tidewatch.sources.tables import Table
from tidewatch.streaming.feeds import Feed, close_feed, folder_feed
from tidewatch.streaming.layout import StateLayout

_MIN_ROWS_PER_TASK = 10_000

# A Python worker may hold all the state its task updates in a micro-batch, so larger tables need more tasks.
_MAX_ROWS_PER_TASK = 1_000_000


class TableReplay:
    """Splits a table into files by arrival order and delivers them to a streaming job's source directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, table: Table, batches: int = 3
    ) -> None:
        workspace = SharedPath(spark, new_scratch_folder(spark, f"replay-{table.name}"))
        self._spark = spark
        self._table = table
        self._waiting = workspace / "waiting"
        self._delivered = workspace / "delivered"

        df = table.load(spark, data_dir)
        row_count = df.count()
        self.layout = StateLayout(
            max(
                _get_task_count(spark, row_count),
                math.ceil(row_count / _MAX_ROWS_PER_TASK),
            )
        )
        # Reserve one file in the last micro-batch for the end-of-input marker.
        file_count = batches * _get_task_count(spark, row_count // batches) - 1
        partitioned_df = _partition_by_arrival(df, table, row_count, file_count)
        partitioned_df.write.option("maxRecordsPerFile", 0).parquet(str(self._waiting))

        self._files = sorted(self._waiting.names(), key=_parse_task_number)
        self._files_per_batch = math.ceil((len(self._files) + 1) / batches)
        self._next_file = 0
        self._first_stamp = int(time.time()) - len(self._files) - 3600

    @property
    def path(self) -> str:
        """The source directory that files are delivered to."""
        return str(self._delivered)

    def deliver(self, batches: int | None = None) -> Feed:
        """Deliver the next ``batches`` micro-batches (all remaining by default) and leave the feed open."""
        stop = (
            len(self._files)
            if batches is None
            else self._next_file + batches * self._files_per_batch
        )
        for name in self._files[self._next_file : stop]:
            # Spark's file source processes files in order of modification time.
            file = self._waiting / name
            file.set_modified((self._first_stamp + self._next_file) * 1000)
            file.move_to(self._delivered / name)
            self._next_file += 1
        return folder_feed(
            self._spark,
            self.path,
            self._table.schema,
            files_per_batch=self._files_per_batch,
        )

    def deliver_and_close(self) -> Feed:
        """Deliver all remaining files, followed by the end-of-input marker."""
        feed = self.deliver()
        close_feed(self._spark, self.path)
        return feed


@dataclass(frozen=True)
class ReplayedHistory:
    """A table as a closed feed, the minimum watermark delay that avoids late rows, and a layout for its event rate."""

    feed: Feed
    delay: timedelta
    layout: StateLayout


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    validate: Callable[[DataFrame], ValidationResult],
) -> ReplayedHistory:
    """Replay a whole table and measure the maximum lateness and event rate of the rows that ``validate`` accepts."""
    source = TableReplay(spark, data_dir, table)
    feed = source.deliver_and_close()
    events = validate(
        table.read(spark, source.path).withColumn("file", col("_metadata.file_name"))
    ).accepted
    epoch_seconds = unix_seconds("ts")
    file_stats_df = events.groupBy("file").agg(
        F.min(epoch_seconds).alias("first"),
        percentile_approx(epoch_seconds, 0.5, accuracy=20).alias("middle"),
        (F.max(epoch_seconds) + 1).alias("end"),
        count("*").alias("events"),
    )
    file_stats = sorted(
        file_stats_df.collect(), key=lambda row: _parse_task_number(row.file)
    )

    running_max_ends = accumulate((stats.end for stats in file_stats), max)
    delay = max(
        [
            0,
            *(
                max_end - stats.first
                for max_end, stats in zip(running_max_ends, file_stats[1:])
            ),
        ]
    )
    # Unlike min and max, medians are robust to outlier timestamps that are years off.
    medians = [stats.middle for stats in file_stats] or [0]
    event_count = sum(stats.events for stats in file_stats)
    layout = source.layout.for_backlog(event_count, max(medians) - min(medians))
    return ReplayedHistory(feed, timedelta(seconds=delay), layout)


def _partition_by_arrival(
    df: DataFrame, table: Table, row_count: int, num_partitions: int
) -> DataFrame:
    """Range-partition rows by arrival order. Unlike ``repartitionByRange``, this is deterministic across runs."""
    order_cols = list(table.arrival_order)
    input_df = df
    if table.has_copies:
        order_cols = [*order_cols, "_copy"]
        input_df = df.withColumn("_copy", col("_metadata.row_index"))
    min_rows = max(1, row_count // (4 * num_partitions))
    sliced = split_hot_keys(
        input_df, [], order_cols, num_partitions, min_rows, repeatable=True
    )
    return (
        df
        if sliced is None
        else sliced.rows.repartitionById(num_partitions, SLICE_COL).select(df.columns)
    )


def _get_task_count(spark: SparkSession, row_count: int) -> int:
    return max(2, min(task_count(spark), row_count // _MIN_ROWS_PER_TASK))


def _parse_task_number(file_name: str) -> int:
    return int(file_name.split("-")[1])
