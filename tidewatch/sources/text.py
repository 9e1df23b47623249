"""Read and write folders of UTF-8 text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    spark_partition_id,
    when,
)

from tidewatch.sources.folders import new_scratch_folder

LINE_KEY_COLUMNS = ("source_file", "line_id")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_ROW_NUMBER_BITS = 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder into a ``line_text`` column, including empty lines."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a stable key: ``source_file`` and a 1-based ``line_id`` within that file.

    Each file block is numbered independently and offset by the line count of the preceding blocks,
    so a large file is never shuffled to a single task and the IDs do not depend on how it is split.
    """
    block_keys = ["source_file", "block_start"]
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("source_file").orderBy("block_start")
    )
    offsets = (
        lines.groupBy(block_keys)
        .count()
        .select(*block_keys, (cumulative_count - col("count")).alias("lines_before"))
    )
    number_in_block = row_number().over(
        Window.partitionBy(block_keys).orderBy("read_order")
    )
    return (
        lines.withColumn("number_in_block", number_in_block)
        .join(offsets, block_keys)
        .select(
            "source_file",
            (col("lines_before") + col("number_in_block")).alias("line_id"),
            "line_text",
        )
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_text`` to a new folder so that it round-trips through :func:`read_lines`."""
    text = col("line_text")
    # Readers strip one byte order mark (BOM) from the start of a file, so a first line that begins with one needs two.
    is_first_line = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), _ROW_NUMBER_BITS
    )
    bom_prefix = when(
        is_first_line & text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(concat(bom_prefix, text)).write.text(path)


def restore_files(lines: DataFrame) -> str:
    """Write an archived table of lines back to text files in a scratch folder and return their path."""
    path = f"{new_scratch_folder(lines.sparkSession, 'lines')}/text"
    write_lines(lines, path)
    return path
