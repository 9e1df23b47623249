"""Archive the behavior topic and reconcile it against the files that were published to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tidewatch.functions.times import utc_date
from tidewatch.plans.inputs import screen_messages
from tidewatch.streaming.feeds import Feed
from tidewatch.streaming.jobs import StreamJob

ARCHIVE_TABLE = "archive"


def start_archive(job: StreamJob, messages: Feed) -> None:
    """Write each message exactly once: typed to the archive, partitioned by event date, or raw to the quarantine."""

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive_df = batch_df.withColumn("event_date", utc_date("ts"))
        job.write_batch(ARCHIVE_TABLE, archive_df, batch_id, partitionBy="event_date")

    job.each_accepted(ARCHIVE_TABLE, messages.rows, screen_messages, archive_batch)


def reconcile(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the payloads whose counts differ between the source files and the topic.

    Both sides are unioned and counted in one aggregation instead of joined, so partial aggregation
    reduces even a heavily duplicated line to one row per task before the shuffle.
    """
    sent_df = lines.select(
        col("line_text").cast("binary").alias("payload"), lit(True).alias("is_line")
    )
    received_df = messages.where(col("payload").isNotNull()).select(
        "payload", lit(False).alias("is_line")
    )
    line_count = col("line_count")
    message_count = col("message_count")
    mismatch_type = (
        when(line_count == 0, "foreign")
        .when(message_count < line_count, "lost")
        .otherwise("doubled")
    )
    return (
        sent_df.unionByName(received_df)
        .groupBy("payload")
        .agg(
            count_if("is_line").alias("line_count"),
            count_if(~col("is_line")).alias("message_count"),
        )
        .where(line_count != message_count)
        .select(
            F.hex("payload").alias("payload_hex"),
            line_count,
            message_count,
            mismatch_type.alias("finding"),
        )
    )
