"""Spark session setup for command-line jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_HOT_KEY_ROWS = "spark.tidewatch.minHotKeyRows"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Counts fan out to many windows after a shuffle, so even small partitions can be expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Cache generated code across batches, and share it among a job's streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the jobs; master, memory and parallelism are left to ``spark-submit``.

    Results do not depend on these settings, so the library also works with a caller-provided session.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def hot_key_limits(
    spark: SparkSession, num_tasks: int | None = None
) -> tuple[int, int]:
    """Return ``(shares, min_rows)``: a key is hot if its row count exceeds both ``total / shares`` and ``min_rows``.

    One share is half the rows a task would receive under an even distribution.
    """
    return 2 * (num_tasks or task_count(spark)), int(
        spark.conf.get(MIN_HOT_KEY_ROWS, "4096")
    )
