"""Result table writers. Each returns the data read back from storage to avoid recomputation downstream."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

from tidewatch.sources.folders import SharedPath, new_scratch_folder


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path``."""
    _build_writer(rows, partition_by).option("partitionOverwriteMode", "static").mode(
        "overwrite"
    ).parquet(path)
    return _stored(rows, path)


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows``."""
    _build_writer(rows, partition_by).option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).parquet(path)
    return _stored(rows, path)


def append_new_rows(
    rows: DataFrame,
    path: str,
    key_columns: Sequence[str],
    partition_by: str | None = None,
    target_filter: Column | bool = True,
) -> DataFrame:
    """Append rows whose key is not yet in the table; only existing rows matching ``target_filter`` are checked."""
    new_rows = rows
    if SharedPath(rows.sparkSession, path).names():
        new_rows = rows.join(
            _stored(rows, path).where(lit(target_filter)),
            list(key_columns),
            "left_anti",
        ).select(rows.columns)
    _build_writer(new_rows, partition_by).mode("append").parquet(path)
    return _stored(rows, path)


def route(rows: DataFrame, destinations: Mapping[str, Column]) -> DataFrame:
    """Compute ``rows`` once, overwrite each destination with the rows matching its condition, and return the union."""
    with cached(rows):
        for path, condition in destinations.items():
            rows.where(condition).write.mode("overwrite").parquet(path)
    return _stored(rows, *destinations)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing to a shared scratch folder, kept by default until the application exits.

    The data survives executor loss, and Spark knows its actual size when choosing a join strategy.
    """
    path = f"{new_scratch_folder(rows.sparkSession, prefix)}/rows"
    rows.write.parquet(path)
    return _stored(rows, path)


def print_rows(rows: DataFrame, limit: int) -> None:
    """Print the first ``limit`` rows, sorted by all columns from left to right."""
    rows.orderBy(rows.columns).show(limit, truncate=False)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _build_writer(rows: DataFrame, partition_by: str | None) -> DataFrameWriter:
    """Build a writer, rebalancing partitioned output so small partitions get one file and large ones are split."""
    return (
        rows.write
        if partition_by is None
        else rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    )


def _stored(template_df: DataFrame, *paths: str) -> DataFrame:
    return (
        template_df.sparkSession.read.schema(template_df.schema)
        .parquet(*paths)
        .select(template_df.columns)
    )
