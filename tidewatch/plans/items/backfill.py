"""Persisted view counts and rankings, updated incrementally from new and late-arriving files."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence

from tidewatch.functions.times import DAY, period_number
from tidewatch.operators.ranking import top_n_of_spans
from tidewatch.operators.sliding import (
    FIRST_WINDOW_COL,
    STOP_WINDOW_COL,
    SlidingWindow,
    aggregate_by_span,
    sum_spans,
)
from tidewatch.plans.defaults import RANKINGS_TABLE, SLIDING_HOUR
from tidewatch.plans.inputs import (
    VIEW,
    behavior_is,
    validate_behavior_lines,
    get_valid_views,
)
from tidewatch.plans.items.ranking import TOP_ITEMS
from tidewatch.sources.sinks import materialize, replace_table
from tidewatch.sources.versioned import (
    PARTITION_COL,
    VersionedTable,
    collect_partition_ids,
)

_COUNTS_SCHEMA = f"item_id bigint, {FIRST_WINDOW_COL} bigint, {STOP_WINDOW_COL} bigint, view_count bigint"
_RANKINGS_SCHEMA = "window_end timestamp, rank int, item_id bigint, view_count bigint"
_HISTORY = "history"


class RankingStore:
    """The ``counts`` and ``rankings`` tables under one directory, both partitioned by day.

    Each count is stored once per span of windows rather than once per window. Each table records the
    deliveries it has committed, so merges are idempotent: a delivery is counted once even if it is
    reapplied or the job failed between the two commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: SlidingWindow = SLIDING_HOUR,
        n: int = TOP_ITEMS,
    ):
        self.counts = VersionedTable(spark, f"{path}/counts", _COUNTS_SCHEMA)
        self.rankings = VersionedTable(
            spark, f"{path}/{RANKINGS_TABLE}", _RANKINGS_SCHEMA
        )
        self._spark = spark
        self._path = path
        self._window = window
        self._n = n

    def window_counts(self) -> DataFrame:
        """Return the stored view counts per item and window."""
        return sum_spans(self.counts.read(), ["item_id"], self._window, ["view_count"])

    def load_history(self, events: DataFrame) -> None:
        """Run the initial load of a new store from typed behavior events."""
        if not self.counts.holds(_HISTORY):
            self.counts.commit(
                _HISTORY,
                self._counts_by_day(self._count(get_valid_views(events, "item_id"))),
            )
        if not self.rankings.holds(_HISTORY):
            self.rankings.commit(
                _HISTORY, _with_day_partition(self._rank(self.counts.read()))
            )

    def merge(
        self, delivery_id: str, lines: DataFrame, strict: bool = False
    ) -> DataFrame:
        """Merge a delivery of behavior lines, reading and rewriting only the affected and neighboring day partitions.

        Returns the new rankings of the affected windows, with each item's ``added_count`` and ``previous_rank``.
        """
        if not re.fullmatch(r"[\w.-]+", delivery_id):
            raise ValueError(
                "a delivery's name may hold only letters, digits, '_', '.' and '-'"
            )
        if not self.rankings.holds(_HISTORY):
            raise RuntimeError(
                f"load the history into {self._path} before merging deliveries"
            )
        commit_label = f"delivery={delivery_id}"
        delivery_dir = f"{self._path}/deliveries/{commit_label}"
        revisions_path = f"{delivery_dir}/revisions"
        if self.rankings.holds(commit_label):
            return self._spark.read.parquet(revisions_path)

        events = validate_behavior_lines(lines).set_aside(delivery_dir, strict)
        delta_df = materialize(
            self._count(events.where(behavior_is(VIEW))), "added-counts"
        )
        view_days = collect_partition_ids(self._counts_by_day(delta_df))
        if not self.counts.holds(commit_label):
            grouped = (
                self.counts.read(view_days)
                .unionByName(delta_df)
                .groupBy("item_id", FIRST_WINDOW_COL, STOP_WINDOW_COL)
            )
            totals_df = grouped.agg(F.sum("view_count").alias("view_count"))
            self.counts.commit(commit_label, self._counts_by_day(totals_df), view_days)

        day_offsets = range(math.ceil(self._window.length / DAY) + 1)
        window_days = {day + offset for day in view_days for offset in day_offsets}
        previous_df = self.rankings.read(window_days)
        counts_df = self.counts.read(
            {day - offset for day in window_days for offset in day_offsets}
        )
        revised_df = replace_table(
            self._revise(previous_df, counts_df, delta_df), revisions_path
        )
        merged_df = previous_df.join(revised_df, "window_end", "left_anti").unionByName(
            revised_df.select(previous_df.columns)
        )
        self.rankings.commit(commit_label, _with_day_partition(merged_df), window_days)
        return revised_df

    def _revise(
        self, previous_df: DataFrame, counts_df: DataFrame, delta_df: DataFrame
    ) -> DataFrame:
        """Re-rank the windows affected by ``delta_df`` using ``counts_df``, which must already include the delta."""
        window_indices = (
            delta_df.select(FIRST_WINDOW_COL, STOP_WINDOW_COL)
            .distinct()
            .select(
                explode(sequence(FIRST_WINDOW_COL, col(STOP_WINDOW_COL) - 1)).alias("n")
            )
        )
        affected_windows = window_indices.select(
            self._window.end_of(col("n")).alias("window_end")
        )
        combined_df = counts_df.unionByName(
            delta_df.withColumnRenamed("view_count", "added_count"),
            allowMissingColumns=True,
        )
        reranked_df = self._rank(combined_df.fillna(0)).join(
            affected_windows, "window_end", "left_semi"
        )
        previous_ranks = previous_df.select(
            "window_end", "item_id", col("rank").alias("previous_rank")
        )
        return reranked_df.join(
            previous_ranks, ["window_end", "item_id"], "left"
        ).select(*reranked_df.columns, "previous_rank")

    def _count(self, views: DataFrame) -> DataFrame:
        return aggregate_by_span(
            views, ["item_id"], self._window, view_count=count("*")
        )

    def _rank(self, counts_df: DataFrame) -> DataFrame:
        return top_n_of_spans(counts_df, "item_id", self._window, self._n)

    def _counts_by_day(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn(
            PARTITION_COL,
            period_number(self._window.end_of(col(FIRST_WINDOW_COL)), DAY),
        )


def _with_day_partition(rankings_df: DataFrame) -> DataFrame:
    return rankings_df.withColumn(PARTITION_COL, period_number("window_end", DAY))
