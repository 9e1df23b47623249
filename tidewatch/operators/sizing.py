"""Scale the number of shuffle partitions for a sort with its input size.

With a fixed number of shuffle partitions, the rows per task grow with the table. Adaptive query execution only
coalesces partitions, and does so by compressed size, while sorted events take many times that space in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame

from tidewatch.session import task_count
from tidewatch.sources.folders import SharedPath

TASK_INPUT_BYTES = "spark.tidewatch.taskInputBytes"

# Upper bound on the estimated task count, unless the Spark session is configured with more.
_MAX_TASKS = 8192
_MAX_SAMPLED_FILES = 64


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the task count at one per few megabytes of input files; return None if the session default suffices."""
    spark = df.sparkSession
    required_tasks = math.ceil(
        _estimate_input_bytes(df)
        / int(spark.conf.get(TASK_INPUT_BYTES, str(3 * 2**20)))
    )
    if required_tasks <= min(task_count(spark), spark.sparkContext.defaultParallelism):
        return None
    return min(required_tasks, max(task_count(spark), _MAX_TASKS))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str | Column], num_partitions: int | None
) -> DataFrame:
    """Hash-partition by ``keys`` into ``num_partitions`` partitions, or let Spark choose the number if it is None."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def _estimate_input_bytes(df: DataFrame) -> float:
    """Return the total size of the input files of ``df``, extrapolated from a sample if there are many."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sample = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    return (
        sum(SharedPath(df.sparkSession, unquote(file)).size() for file in sample)
        * len(files)
        / len(sample)
    )
