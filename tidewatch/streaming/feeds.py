"""Streaming sources, event-time watermarks and end-of-input handling.

Spark closes a window only when a later event arrives, so the last windows of a bounded feed would
never close. A folder feed is therefore *closed* by a marker file, which advances the watermark past
every valid event time. A job that has read the marker is finished: any further rows would be late.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidewatch.functions.times import MILLISECOND, to_interval_string
from tidewatch.sources.folders import SharedPath

END_MARKER = "end-of-input"

# Sentinel timestamp, later than any valid event time plus the largest watermark delay that valid times can require.
END_OF_TIME = datetime(2250, 1, 1, tzinfo=timezone.utc)

# By default, Spark silently skips files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame with an optional end-of-input stream that receives a row when the feed is closed."""

    rows: DataFrame
    end: DataFrame | None = None

    def with_end(self, events: DataFrame) -> DataFrame:
        """Return ``events`` plus, once the feed is closed, a sentinel row of nulls with ``ts`` set to ``END_OF_TIME``."""
        if self.end is None:
            return events
        return events.unionByName(
            self.end.select(lit(END_OF_TIME).alias("ts")), allowMissingColumns=True
        )

    def on_event_time(
        self, events: DataFrame, delay: timedelta, keep: Column | None = None
    ) -> DataFrame:
        """Watermark ``events`` (derived from this feed's rows) on ``ts``, then filter by ``keep``.

        Filtered-out events still advance the watermark. An event up to ``delay`` behind the latest is on time.
        """
        # Spark drops a row whose time equals the watermark, hence the extra millisecond.
        watermarked_df = self.with_end(events).withWatermark(
            "ts", to_interval_string(delay + MILLISECOND)
        )
        # Make the filter depend on the event-time column to prevent predicate pushdown past the watermark.
        masked_ts = col("ts") if keep is None else when(keep, col("ts"))
        return watermarked_df.where(masked_ts < lit(END_OF_TIME))


def folder_feed(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> Feed:
    """Stream files from a folder, oldest first and with no age limit. Files must be moved in fully written."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream_df = reader.load(path)
    is_marker = col("_metadata.file_name") == END_MARKER
    return Feed(rows=stream_df.where(~is_marker), end=stream_df.where(is_marker))


def line_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> Feed:
    """Stream a folder of text files as ``line_text``, adding ``source_file`` and ``arrived_at`` from file metadata."""
    feed = folder_feed(spark, path, "line_text string", "text", files_per_batch)
    metadata_columns = {
        "source_file": col("_metadata.file_path"),
        "arrived_at": col("_metadata.file_modification_time"),
    }
    return Feed(feed.rows.withColumns(metadata_columns), feed.end)


def close_feed(spark: SparkSession, path: str, file_format: str = "parquet") -> None:
    """Write the end-of-input marker to a folder so that its readers flush all pending results."""
    staging_dir = SharedPath(spark, path) / f"_{uuid.uuid4().hex}"
    spark.range(0, 1, 1, 1).select(lit(END_MARKER).alias("marker")).write.format(
        file_format
    ).save(str(staging_dir))
    (staging_dir / staging_dir.names()[0]).move_to(SharedPath(spark, path) / END_MARKER)
    staging_dir.remove()
