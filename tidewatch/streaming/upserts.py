"""A merge-on-read table with one row per key, stored as a snapshot plus incremental batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidewatch.sources.versioned import PARTITION_COL, VersionedTable

COMPACTION_INTERVAL = 8

Transform = Callable[[DataFrame], DataFrame]


class UpsertTable:
    """A table that appends each batch's changes as a Parquet partition and merges the partitions on read.

    Every eighth batch instead compacts the table into one snapshot, so a read merges at most eight partitions.

    ``merge`` combines rows matching ``schema``; its result must not depend on how they are ordered or batched.
    ``finalize`` transforms the merged rows into the output returned to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform,
        finalize: Transform = lambda df: df,
    ) -> None:
        self._stored = VersionedTable(spark, path, schema)
        self._columns = StructType.fromDDL(schema).names
        self._merge = merge
        self._present = finalize

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self._present(self._merged(self._stored.read()))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch, skipping it if it is already committed. Batch IDs start at 0."""
        if self._stored.holds(batch_id):
            return
        if (batch_id + 1) % COMPACTION_INTERVAL:
            df, replaced_partitions = changes, [batch_id]
        else:
            df = changes.unionByName(self._stored.read())
            replaced_partitions = None
        self._stored.commit(
            batch_id,
            self._merged(df).withColumn(PARTITION_COL, lit(batch_id)),
            replaced_partitions,
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(self._columns)
