"""Message topics backed by Kafka or by a directory that emulates it.

Both store messages without keys and expose them as ``partition_no, offset_no, arrived_at, payload``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_element_at,
)

from tidewatch.sources.folders import SharedPath
from tidewatch.sources.tables import BEHAVIOR_MESSAGES
from tidewatch.streaming.feeds import Feed, folder_feed
from tidewatch.streaming.jobs import StreamJob


class StartingPosition(Enum):
    """Where a job starts reading a topic. An existing checkpoint always takes precedence."""

    EARLIEST = "earliest"
    LATEST = "latest"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` connector; ``options`` are passed to it unchanged."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, lines: DataFrame) -> None:
        """Publish each ``line_text`` as one message, in parallel across tasks. Task retries can produce duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        lines.select(col("line_text").cast("binary").alias("value")).write.save(
            format="kafka", mode="append", **options
        )

    def subscribe(self, job: StreamJob, start: StartingPosition) -> Feed:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start.value,
        }
        records = job.spark.readStream.load(
            format="kafka", **{**options, **self.options}
        )
        return Feed(
            records.select(
                col("partition").cast("bigint").alias("partition_no"),
                col("offset").alias("offset_no"),
                col("timestamp").alias("arrived_at"),
                col("value").alias("payload"),
            )
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as a directory of Parquet files. Concurrent publishers are not supported."""

    path: str
    partitions: int = 8
    files_per_batch: int | None = None

    def publish(self, lines: DataFrame) -> None:
        """Append each ``line_text`` as one message. Offsets are unique and increase across runs, with gaps."""
        next_offset = (
            max(self.newest_offsets(lines.sparkSession).values(), default=-1) + 1
        )
        lines.withColumn(
            "message_id", monotonically_increasing_id() + next_offset
        ).select(
            "message_id",
            pmod(spark_partition_id(), lit(self.partitions))
            .cast("bigint")
            .alias("partition_no"),
            col("message_id").alias("offset_no"),
            current_timestamp().alias("arrived_at"),
            col("line_text").cast("binary").alias("payload"),
        ).write.mode(
            "append"
        ).parquet(
            self.path
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Return all messages published so far."""
        paths = [self.path] if SharedPath(spark, self.path).exists() else []
        return spark.read.schema(BEHAVIOR_MESSAGES.schema).parquet(*paths)

    def newest_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the latest offset for each topic partition."""
        return dict(
            self.messages(spark)
            .groupBy("partition_no")
            .agg(F.max("offset_no"))
            .collect()
        )

    def subscribe(self, job: StreamJob, start: StartingPosition) -> Feed:
        def get_last_skipped_offsets() -> list[tuple[int, int]]:
            return (
                list(self.newest_offsets(job.spark).items())
                if start is StartingPosition.LATEST
                else []
            )

        feed = folder_feed(
            job.spark,
            self.path,
            BEHAVIOR_MESSAGES.schema,
            files_per_batch=self.files_per_batch,
        )
        offsets = job.remembered("joined-after", get_last_skipped_offsets)
        if not offsets:
            return feed
        offset_map = create_map(
            *(lit(value).cast("bigint") for pair in offsets for value in pair)
        )
        cutoff_offset = try_element_at(offset_map, "partition_no")
        return Feed(
            feed.rows.where(
                cutoff_offset.isNull() | (col("offset_no") > cutoff_offset)
            ),
            feed.end,
        )


Topic = KafkaTopic | FolderTopic
