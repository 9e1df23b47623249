"""Explicit schemas for the shop's source tables, and readers that avoid schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A source table's name, schema and arrival-order columns, and whether it may contain duplicates."""

    name: str
    schema: str
    arrival_order: tuple[str, ...]
    has_copies: bool = False

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the table from a file or folder in any format that Spark supports."""
        return spark.read.format(file_format).schema(self.schema).load(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``<data_dir>/<name>.parquet``."""
        return self.read(spark, f"{data_dir}/{self.name}.parquet")

    def from_records(
        self, spark: SparkSession, records: Iterable[Sequence]
    ) -> DataFrame:
        """Create a DataFrame with this schema from in-memory records, for testing rules."""
        return spark.createDataFrame(list(records), self.schema)


_LINES_SCHEMA = "line_id bigint, arrived_at timestamp, line_text string"

BEHAVIOR_EVENTS = Table(
    "behavior_events",
    "event_id bigint, user_id bigint, item_id bigint, category_id int, behavior string, event_time bigint",
    ("event_id",),
    has_copies=True,
)
BEHAVIOR_LINES = Table("behavior_lines", _LINES_SCHEMA, ("arrived_at", "line_id"))
BEHAVIOR_MESSAGES = Table(
    "behavior_messages",
    "message_id bigint, partition_no bigint, offset_no bigint, arrived_at timestamp, payload binary",
    ("arrived_at", "message_id"),
)
ACCESS_LINES = Table("access_lines", _LINES_SCHEMA, ("arrived_at", "line_id"))
LOGIN_EVENTS = Table(
    "login_events",
    "event_id bigint, user_id bigint, ip string, event_type string, event_time bigint, arrived_at timestamp",
    ("arrived_at", "event_id"),
)
ORDER_EVENTS = Table(
    "order_events",
    "event_id bigint, order_id bigint, event_type string, event_time bigint, arrived_at timestamp",
    ("arrived_at", "event_id"),
)
IP_REVIEWS = Table(
    "ip_reviews",
    "review_id bigint, ip string, is_attack boolean, reviewed_at timestamp",
    ("reviewed_at", "review_id"),
)
