"""Joins and counts for skewed data, where one hot key may account for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from tidewatch.operators.sizing import repartition_by_keys
from tidewatch.session import task_count


def salt(by: str, num_buckets: int) -> Column:
    """Return a salt that spreads a key's rows across ``num_buckets`` buckets by hashing the column ``by``."""
    return pmod(xxhash64(by), lit(num_buckets))


def salted_join(df: DataFrame, lookup_df: DataFrame, *keys: str, by: str) -> DataFrame:
    """Inner join on ``keys``, salting ``df`` on the column ``by`` to spread each key across all tasks.

    Rows of ``lookup_df`` are replicated only for the salt values that occur with their key, so rare keys add
    no extra copies. Finding those values takes a second scan of the keys of ``df``, so it should be cheap to read.
    """
    salted_df = df.withColumn("_salt", salt(by, task_count(df.sparkSession)))
    replicated_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"]).drop("_salt")


def count_pairs(
    df: DataFrame,
    key_col: str,
    value_col: str,
    count_col: str,
    num_partitions: int | None,
) -> DataFrame:
    """Count rows per ``(key_col, value_col)`` pair, using ``num_partitions`` partitions or the session default.

    Spark does no partial aggregation before an explicit repartition, so each Arrow batch is pre-aggregated
    and a hot pair is shuffled as one row per batch. Both columns must have scalar (non-nested) types.
    """
    if not num_partitions:
        return df.groupBy(key_col, value_col).agg(count("*").alias(count_col))

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by([key_col, value_col], use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([key_col, value_col, "count_all"]).to_batches()

    pairs_df = df.select(key_col, value_col)
    partial_df = pairs_df.mapInArrow(
        count_per_batch, pairs_df.withColumn("count_all", lit(0).cast("bigint")).schema
    )
    salted_keys = [key_col, salt(value_col, num_partitions)]
    totals_df = (
        repartition_by_keys(partial_df, salted_keys, num_partitions)
        .groupBy(*salted_keys, value_col)
        .agg(F.sum("count_all").alias(count_col))
    )
    return totals_df.select(key_col, value_col, count_col)
