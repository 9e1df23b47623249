"""Tests that streaming append and upsert tables stay correct across restarts and replayed batches."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.rule_cases import login_records, order_records
from tests.support import (
    START_EPOCH_SECONDS,
    InputFolder,
    StreamJobHarness,
    at,
    delete_last_commits,
    collect_sorted_rows,
)
from tidewatch.functions.times import SECOND
from tidewatch.operators.screening import QUARANTINE_TABLE
from tidewatch.plans.ingest.topic import ARCHIVE_TABLE, start_archive
from tidewatch.plans.inputs import screen_logins
from tidewatch.plans.logins.account_state import start_account_state
from tidewatch.plans.logins.alerts import ALERTS_TABLE
from tidewatch.plans.logins.live import start_burst_alerts
from tidewatch.plans.orders.live import start_order_state
from tidewatch.plans.traffic.live import LATE, ON_TIME, start_late_routing
from tidewatch.sources.folders import SharedPath
from tidewatch.sources.sinks import materialize
from tidewatch.sources.tables import ACCESS_LINES, LOGIN_EVENTS, ORDER_EVENTS
from tidewatch.streaming.feeds import line_feed
from tidewatch.streaming.jobs import StreamResults, StreamJob
from tidewatch.streaming.layout import StateLayout
from tidewatch.streaming.replay import replay_table
from tidewatch.streaming.topics import FolderTopic, StartingPosition
from tidewatch.streaming.upserts import COMPACTION_INTERVAL, UpsertTable


def test_older_order_event_never_overwrites_the_latest(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ORDER_EVENTS, start_order_state)
    created, paid, cancelled = order_records(["C0 P5 X5"])
    large_id_order = {**created, "event_id": 9, "order_id": 2**25}
    harness.deliver(cancelled, large_id_order)
    harness.deliver(created, paid)
    delete_last_commits(tmp_path / "out")
    harness.run()

    assert collect_sorted_rows(harness.started.read().drop("last_event_id")) == [
        (0, 3, at(0), at(5), "cancel", at(5)),
        (2**25, 1, at(0), None, "create", at(0)),
    ]


def test_reads_file_with_month_old_modification_time(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ORDER_EVENTS, start_order_state)
    first, second = order_records(["C0", "C0"])
    harness.deliver(first)
    harness.inbox.records(second)
    os.utime(max((tmp_path / "in").iterdir()), (time.time() - 30 * 86400,) * 2)
    harness.run()
    assert collect_sorted_rows(harness.started.read(), "order_id") == [(0,), (1,)]


def test_upsert_writes_only_changed_keys_between_compactions(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def open_table():
        return UpsertTable(spark, str(tmp_path), "id long, n long", sum_by_id)

    def make_updates(num_keys):
        return spark.range(num_keys).withColumn("n", lit(1))

    for batch_id, num_keys in enumerate([1_000_000] + [10] * (COMPACTION_INTERVAL - 2)):
        open_table().upsert(make_updates(num_keys), batch_id)
    open_table().upsert(make_updates(10), batch_id)
    written_df = spark.read.parquet(f"{tmp_path}/data", recursiveFileLookup=True)
    assert written_df.count() == 1_000_000 + 10 * (COMPACTION_INTERVAL - 2)

    open_table().upsert(make_updates(10), COMPACTION_INTERVAL - 1)
    assert (
        len({os.path.dirname(file) for file in open_table().read().inputFiles()}) == 1
    )
    assert collect_sorted_rows(open_table().read().groupBy("n").count()) == [
        (1, 999_990),
        (COMPACTION_INTERVAL, 10),
    ]


def test_every_compaction_leaves_one_snapshot(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(spark, str(tmp_path), "id long, n long", sum_by_id)
    for batch_id in range(2 * COMPACTION_INTERVAL):
        table.upsert(spark.range(batch_id + 1).withColumn("n", lit(1)), batch_id)

    assert len({os.path.dirname(file) for file in table.read().inputFiles()}) == 1
    assert sorted(collect_sorted_rows(table.read())) == [
        (key, 2 * COMPACTION_INTERVAL - key) for key in range(2 * COMPACTION_INTERVAL)
    ]


def test_late_success_clears_only_earlier_failures_even_if_uncommitted_batch_is_replayed(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, LOGIN_EVENTS, start_account_state)
    first_failure, success, *later_failures = login_records(["F0 S1 F1 F2"])
    columns = "last_success_ts", "fail_count", "fails_since_success"

    harness.deliver(first_failure, later_failures[0])
    assert collect_sorted_rows(harness.started.read(), *columns) == [(None, 2, 2)]

    harness.deliver(success, later_failures[1])
    assert collect_sorted_rows(harness.started.read(), *columns) == [(at(1), 3, 2)]

    delete_last_commits(tmp_path / "out")
    max((tmp_path / "out/accounts/commits").glob("*.json")).unlink()
    harness.run()
    assert collect_sorted_rows(harness.started.read(), *columns) == [(at(1), 3, 2)]


def test_late_routing_preserves_watermark_when_arrival_batch_spans_restart(
    spark, tmp_path
):
    def make_log_record(line_id, arrival_second, event_second):
        text = f"10.0.0.1 - - {at(event_second):%d/%m/%Y:%H:%M:%S} +0000 GET /"
        return {
            "line_id": line_id,
            "arrived_at": f"{at(arrival_second).isoformat()}Z",
            "line_text": text,
        }

    harness = StreamJobHarness(spark, tmp_path, ACCESS_LINES, start_late_routing)
    harness.deliver(
        make_log_record(1, 100, 100),
        make_log_record(2, 101, 0),
        make_log_record(3, 3600, 3600),
    )
    harness.deliver(
        make_log_record(4, 3601, 90),
        make_log_record(5, 3602, 89),
        make_log_record(6, 7200, 3589),
    )
    delete_last_commits(tmp_path / "out")
    job = harness.run()

    assert collect_sorted_rows(job.table(ON_TIME), "line_id", "watermark_ts") == [
        (1, None),
        (2, None),
        (3, at(90)),
        (4, at(90)),
    ]
    assert collect_sorted_rows(job.table(LATE), "line_id", "watermark_ts") == [
        (5, at(90)),
        (6, at(3590)),
    ]


def test_archive_and_quarantine_write_each_message_exactly_once(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(
            spark.createDataFrame(
                [(f"1,2,3,pv,{START_EPOCH_SECONDS}",), ("é",)], "line_text string"
            )
        )
        delete_last_commits(tmp_path / "out")
        job = StreamJob(spark, str(tmp_path / "out"))
        start_archive(job, topic.subscribe(job, StartingPosition.EARLIEST))
        job.wait()

    assert (
        collect_sorted_rows(job.table(ARCHIVE_TABLE), "event_date")
        == [(at(0).date(),)] * 2
    )
    assert (
        collect_sorted_rows(job.table(QUARANTINE_TABLE), "payload")
        == [("é".encode(),)] * 2
    )
    assert (
        topic.messages(spark).select("partition_no", "offset_no").distinct().count()
        == 4
    )


def test_replay_emits_incrementally_with_no_rows_dropped_by_watermark(
    spark, shop_tables, tmp_path
):
    replay = replay_table(spark, shop_tables, LOGIN_EVENTS, screen_logins)
    job = StreamJob(spark, str(tmp_path), layout=replay.layout)
    start_burst_alerts(job, replay.feed, replay.delay)
    job.wait()

    operators = [
        operator
        for progress in job.queries[-1].recentProgress
        for operator in progress.stateOperators
    ]
    assert sum(operator.numRowsDroppedByWatermark for operator in operators) == 0
    assert (
        spark.read.parquet(job.path(ALERTS_TABLE)).select("batch_id").distinct().count()
        == 3
    )


def test_initial_state_layout_persists_across_restarts(spark, tmp_path):
    StreamJob(spark, str(tmp_path), layout=StateLayout(tasks=3))
    assert (
        StreamJob(spark, str(tmp_path), layout=StateLayout(tasks=5)).layout.tasks == 3
    )


def test_intermediate_tables_are_deleted_after_batch(spark, tmp_path):
    input_folder = InputFolder(tmp_path / "in")
    files = []
    input_folder.lines("anything")
    job = StreamJob(spark, str(tmp_path / "out"))
    lines_df = line_feed(spark, input_folder.path).rows
    job.each_batch(
        "any",
        StreamResults(lines_df),
        lambda batch_df, _: files.extend(materialize(batch_df, "any").inputFiles()),
    )
    job.wait()
    assert files and not any(SharedPath(spark, file).exists() for file in files)


def test_query_failure_stops_all_queries_in_job(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("sink is broken")

    input_folder = InputFolder(tmp_path / "in")
    input_folder.lines("anything")
    job = StreamJob(spark, str(tmp_path / "out"), every=SECOND)
    job.emit("copy", StreamResults(line_feed(spark, input_folder.path).rows))
    job.each_batch(
        "broken", StreamResults(line_feed(spark, input_folder.path).rows), fail_batch
    )

    with pytest.raises(StreamingQueryException, match="sink is broken"):
        job.wait()
    assert not any(query.isActive for query in job.queries)
