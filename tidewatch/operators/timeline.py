"""Ordered window functions that stay parallel under key skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task. A :class:`Timeline` instead splits
any key that exceeds a task's fair share into consecutive slices, evaluates the window function per
slice, and joins in the small carry-over each slice needs from the others: a partial aggregate or the
next few rows. Hot-key rows are materialized once for this, so the input is scanned three times no matter
how many functions are chained: for the sample, the hot-key rows and the result. Results never depend on
the split points, and without a hot key the plan is a plain window. Larger inputs get more tasks, each
with a smaller share, so the number of rows sorted per task does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    least,
    lit,
    max_by,
    rank,
    row_number,
    struct,
    when,
)

from tidewatch.operators.sizing import repartition_by_keys, estimate_task_count
from tidewatch.operators.slicing import IS_SPLIT_COL, SLICE_COL, split_hot_keys
from tidewatch.session import hot_key_limits, task_count
from tidewatch.sources.sinks import materialize

EVENT_ORDER = ("ts", "event_id")

# Slices are much smaller than the hot-key threshold so that hash partitioning distributes them evenly.
_SLICES_PER_SHARE = 8


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with functions to ``merge`` many partial results and ``combine`` two."""

    aggregate: Column
    merge: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]

    @staticmethod
    def max(value: Column) -> RunningAggregate:
        return RunningAggregate(F.max(value), F.max, greatest)

    @staticmethod
    def min(value: Column) -> RunningAggregate:
        return RunningAggregate(F.min(value), F.min, least)

    @staticmethod
    def count(condition: Column) -> RunningAggregate:
        return RunningAggregate(
            F.count(when(condition, 1)),
            F.sum,
            lambda left, right: left + coalesce(right, lit(0)),
        )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and strictly ordered within each key. The order columns must not be null.

    ``tasks`` is the task count estimated from the input size, or None if the session default suffices.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _cut_rows: DataFrame | None = None
    _has_flood: bool = False
    _descending: bool = False
    _is_shuffled: bool = False
    tasks: int | None = None

    @staticmethod
    def of(
        df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = EVENT_ORDER
    ) -> Timeline:
        """Create a timeline partitioned by ``keys``, or a single global sequence if there are no keys."""
        spark = df.sparkSession
        num_tasks = estimate_task_count(df)
        limits = hot_key_limits(spark, max(num_tasks or 0, task_count(spark)))
        sliced = split_hot_keys(df, keys, order_cols, *limits, _SLICES_PER_SHARE)
        if sliced is None:
            return Timeline(
                df, tuple(keys), tuple(order_cols), tasks=num_tasks if keys else None
            )
        hot_key_df = materialize(sliced.rows.where(IS_SPLIT_COL), "hot-keys")
        return Timeline(
            sliced.rows,
            tuple(keys),
            tuple(order_cols),
            hot_key_df,
            sliced.has_flood,
            tasks=num_tasks,
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, without the internal slice columns."""
        return self._rows.drop(SLICE_COL, IS_SPLIT_COL)

    def where(self, condition: Column) -> Timeline:
        return self._changed(lambda df: df.where(condition))

    def distinct(self) -> Timeline:
        """Drop exact duplicate rows.

        Deduplication reuses the shuffle and sort of the window functions. Duplicates are adjacent after the
        sort, so tasks need no hash table. The exception is a group of duplicates too large for one slice: no
        split point can separate it, so it goes through a separate shuffle with map-side partial aggregation.
        """
        if self._has_flood or not self._slice_keys:
            return self._changed(lambda df: df.distinct())
        dedup_window = self._within_slice(
            *self.rows().drop(*self._keys, *self._order).columns
        )
        is_first = row_number().over(dedup_window) == rank().over(dedup_window)
        flagged = self._shuffled()._changed(
            lambda df: df.withColumn("_is_first", is_first)
        )
        return flagged._changed(lambda df: df.where("_is_first").drop("_is_first"))

    def reversed(self) -> Timeline:
        """Return this timeline with its sort order reversed."""
        return replace(self, _descending=not self._descending)

    def running(self, **aggregates: RunningAggregate) -> Timeline:
        """Add running aggregates over each key's preceding rows, excluding the current row."""
        preceding_rows = self._within_slice().rowsBetween(Window.unboundedPreceding, -1)
        slice_aggs = {
            name: agg.aggregate.over(preceding_rows) for name, agg in aggregates.items()
        }
        result = self._sized()._changed(lambda df: df.withColumns(slice_aggs))
        if self._cut_rows is None:
            return result

        preceding_slices = self._across_slices(SLICE_COL).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggs = [
            agg.merge(name).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        ]
        carryover_df = (
            self._cut_rows.groupBy(self._slice_keys)
            .agg(*(agg.aggregate.alias(name) for name, agg in aggregates.items()))
            .select(*self._slice_keys, struct(*prefix_aggs).alias("_carried"))
        )
        combined_aggs = {
            name: agg.combine(col(name), col("_carried")[name])
            for name, agg in aggregates.items()
        }
        return result._changed(
            lambda df: self._hand_over(df, carryover_df)
            .withColumns(combined_aggs)
            .drop("_carried")
        )

    def lead(self, offset: int = 1, /, **values: Column) -> Timeline:
        """Add ``values`` from ``offset`` rows after the current row, or null if the key has no such row."""
        if offset == 0:
            return self._changed(lambda df: df.withColumns(values))
        value_struct = struct(*(column.alias(name) for name, column in values.items()))
        lead_in_slice = F.lead(value_struct, offset).over(self._within_slice())
        result = self._sized()._changed(
            lambda df: df.withColumn("_ahead", lead_in_slice)
        )
        lead_struct = col("_ahead")
        if self._cut_rows is not None:
            following_rows = self._across_slices(*self._order).rowsBetween(1, offset)
            # Keep the first `offset` rows of each slice; those after a slice's last kept row follow that slice.
            carryover_df = (
                self._cut_rows.withColumn(
                    "_place", row_number().over(self._within_slice())
                )
                .where(col("_place") <= offset)
                .withColumn("_next", collect_list(value_struct).over(following_rows))
                .groupBy(self._slice_keys)
                .agg(max_by("_next", "_place").alias("_carried"))
            )
            remaining_in_slice = (
                F.count("*")
                .over(self._within_slice().rowsBetween(1, offset))
                .cast("int")
            )
            result = result._changed(
                lambda df: self._hand_over(
                    df.withColumn("_left", remaining_in_slice), carryover_df
                )
            )
            lead_struct = coalesce(
                lead_struct, get("_carried", offset - 1 - col("_left"))
            )
        lead_cols = {name: lead_struct[name] for name in values}
        return result._changed(
            lambda df: df.withColumns(lead_cols).drop("_ahead", "_left", "_carried")
        )

    def lag(self, offset: int = 1, /, **values: Column) -> Timeline:
        """Add ``values`` from ``offset`` rows before the current row, or null if the key has no such row."""
        return self.reversed().lead(offset, **values).reversed()

    @property
    def _slice_keys(self) -> list[str]:
        return (
            [*self._keys, SLICE_COL] if self._cut_rows is not None else list(self._keys)
        )

    def _changed(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        return replace(
            self,
            _rows=transform(self._rows),
            _cut_rows=None if self._cut_rows is None else transform(self._cut_rows),
        )

    def _shuffled(self) -> Timeline:
        """Repartition by slice. All subsequent window functions reuse this partitioning."""
        return replace(
            self._changed(
                lambda df: repartition_by_keys(df, self._slice_keys, self.tasks)
            ),
            _is_shuffled=True,
        )

    def _sized(self) -> Timeline:
        """Repartition a large input before a window function, whose default shuffle would use too few partitions."""
        return self._shuffled() if self.tasks and not self._is_shuffled else self

    def _within_slice(self, *tiebreakers: str) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(
            *self._sorted(*self._order, *tiebreakers)
        )

    def _across_slices(self, *order_cols: str) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(*self._sorted(*order_cols))

    def _sorted(self, *order_cols: str) -> list[Column]:
        return [desc(name) if self._descending else asc(name) for name in order_cols]

    def _hand_over(self, df: DataFrame, carryover_df: DataFrame) -> DataFrame:
        """Broadcast-join one carry-over row per hot-key slice. The fixed sample size keeps these under 150,000 rows."""
        join_key = struct(*self._slice_keys)
        carryover_df = broadcast(
            carryover_df.select(join_key.alias("_owner"), "_carried")
        )
        # Struct equality is null-safe on fields, so null keys match like any other key.
        return df.join(carryover_df, join_key == col("_owner"), "left").drop("_owner")
