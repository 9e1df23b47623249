"""Helpers for loading corpus tables and staging intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatch.session import session_settings
from tidewatch.sources.sinks import materialize

_STAGING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss, and clean up its shuffle files."""
    with session_settings(df.sparkSession, _STAGING_CONF):
        return materialize(df, name)
