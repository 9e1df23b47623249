"""Run the ingestion jobs against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tidewatch.operators.screening import QUARANTINE_TABLE
from tidewatch.plans.ingest.loading import load_lines, write_rejects
from tidewatch.plans.ingest.topic import ARCHIVE_TABLE, reconcile, start_archive
from tidewatch.plans.inputs import screen_access_lines, validate_behavior_lines
from tidewatch.sources.folders import new_workspace
from tidewatch.sources.tables import ACCESS_LINES, BEHAVIOR_LINES, BEHAVIOR_MESSAGES
from tidewatch.sources.text import read_lines, restore_files
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.replay import TableReplay
from tidewatch.streaming.topics import FolderTopic


def ingest_behavior_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid behavior lines into a typed table."""
    lines = BEHAVIOR_LINES.load(spark, data_dir).drop("arrived_at")
    return load_lines(
        validate_behavior_lines(lines), new_workspace(spark, "behavior")
    ).table.drop("event_date")


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid access log lines into a typed table."""
    lines = ACCESS_LINES.load(spark, data_dir).drop("arrived_at")
    return load_lines(
        screen_access_lines(lines), new_workspace(spark, "requests")
    ).table.drop("event_date")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed line from both text sources, with its rejection reason."""
    sources = {
        BEHAVIOR_LINES.name: validate_behavior_lines(
            BEHAVIOR_LINES.load(spark, data_dir)
        ),
        ACCESS_LINES.name: screen_access_lines(ACCESS_LINES.load(spark, data_dir)),
    }
    return write_rejects(sources, new_workspace(spark, "rejects")).select(
        "source", "line_id", "reason", "line_text"
    )


def publish_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the behavior files to a file-backed topic and count its messages per distinct line."""
    topic = FolderTopic(new_workspace(spark, "topic"))
    topic.publish(
        read_lines(spark, restore_files(BEHAVIOR_LINES.load(spark, data_dir)))
    )
    line_text = col("payload").cast("string").alias("line_text")
    return (
        topic.messages(spark).groupBy(line_text).agg(count("*").alias("message_count"))
    )


def topic_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines lost or duplicated during delivery to the topic, and messages with no matching source line."""
    return reconcile(
        BEHAVIOR_LINES.load(spark, data_dir), BEHAVIOR_MESSAGES.load(spark, data_dir)
    )


def stream_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topic messages and return the union of the archive and quarantine tables."""
    job = StreamJob.in_workspace(spark, "topic-archive")
    start_archive(job, TableReplay(spark, data_dir, BEHAVIOR_MESSAGES).deliver())
    combined_df = job.result(ARCHIVE_TABLE).unionByName(
        job.table(QUARANTINE_TABLE), allowMissingColumns=True
    )
    is_accepted = col("reason").isNull().alias("accepted")
    return combined_df.select(
        "partition_no",
        "offset_no",
        is_accepted,
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        "ts",
    )
