"""Tests for how ``KafkaTopic`` calls Spark's Kafka connector. The connector is mocked, so no broker is needed."""

from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, current_timestamp, length, lit
from pyspark.sql.streaming import DataStreamReader

from tests.support import START_EPOCH_SECONDS, InputFolder, at, collect_sorted_rows
from tidewatch.cli import build_parser
from tidewatch.cli.options import topic_from_args
from tidewatch.operators.screening import QUARANTINE_TABLE
from tidewatch.plans.defaults import RANKINGS_TABLE
from tidewatch.plans.items.live import start_hot_items
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.topics import KafkaTopic, StartingPosition

TOPIC = KafkaTopic(
    "broker.invalid:9092", "behavior", {"kafka.security.protocol": "SSL"}
)
CONNECTION_OPTIONS = {
    "format": "kafka",
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "kafka.security.protocol": "SSL",
}


def test_builds_topic_from_cli_args():
    command = "publish lines kafka://broker.invalid:9092 behavior --kafka-option kafka.security.protocol=SSL"
    assert topic_from_args(build_parser().parse_args(command.split())) == TOPIC


def test_lines_are_published_as_keyless_utf8_values(spark, tmp_path):
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        TOPIC.publish(
            spark.createDataFrame(
                [(1, "é,1"), (2, "")], "line_id int, line_text string"
            )
        )

    (writer,), options = mock_save.call_args
    writer.parquet(str(tmp_path / "sent"))
    assert options == {**CONNECTION_OPTIONS, "topic": "behavior", "mode": "append"}
    assert spark.read.parquet(str(tmp_path / "sent")).columns == ["value"]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "sent"))) == [
        (b"",),
        ("é,1".encode(),),
    ]


def test_ranks_records_with_kafka_source_schema(spark, tmp_path):
    input_folder = InputFolder(tmp_path / "in")
    input_folder.lines(
        f"1,5,1,pv,{START_EPOCH_SECONDS}",
        f"1,6,1,pv,{START_EPOCH_SECONDS + 301}",
        "nonsense",
    )
    records_df = spark.readStream.text(input_folder.path).select(
        lit(None).cast("binary").alias("key"),
        col("value").cast("binary"),
        lit("behavior").alias("topic"),
        lit(2).alias("partition"),
        length("value").cast("bigint").alias("offset"),
        current_timestamp().alias("timestamp"),
    )
    job = StreamJob(spark, str(tmp_path / "out"))

    with mock.patch.object(
        DataStreamReader, "load", return_value=records_df
    ) as mock_load:
        start_hot_items(job, TOPIC.subscribe(job, StartingPosition.LATEST))

    mock_load.assert_called_once_with(
        **CONNECTION_OPTIONS, subscribe="behavior", startingOffsets="latest"
    )
    assert collect_sorted_rows(job.result(RANKINGS_TABLE)) == [(at(300), 1, 5, 1)]
    assert collect_sorted_rows(
        job.table(QUARANTINE_TABLE), "partition_no", "offset_no", "payload"
    ) == [(2, 8, b"nonsense")]
