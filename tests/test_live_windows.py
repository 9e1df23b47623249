"""Tests for streaming rankings and other windowed jobs: window finalization, late data and exactly-once output."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    START_EPOCH_SECONDS,
    InputFolder,
    StreamJobHarness,
    at,
    delete_last_commits,
    collect_sorted_rows,
    collect_sql_rows,
    count_state_rows,
)
from tidewatch.operators.screening import QUARANTINE_TABLE
from tidewatch.operators.sliding import SlidingWindow
from tidewatch.plans.defaults import RANKINGS_TABLE
from tidewatch.plans.inputs import screen_access_lines
from tidewatch.plans.items.live import (
    AUDIENCE_TABLE,
    CLEAN_EVENTS_TABLE,
    start_audience_estimate,
    start_dashboard,
    start_deduplicated_hot_items,
    start_hot_items,
)
from tidewatch.plans.items.queries import stream_hot_items_from_latest
from tidewatch.plans.shoppers.activity import SESSIONS_TABLE, start_sessions
from tidewatch.plans.traffic.live import (
    FLOODS_TABLE,
    start_flood_alerts,
    start_hot_urls,
)
from tidewatch.plans.traffic.queries import stream_hot_urls_topn
from tidewatch.sources.tables import ACCESS_LINES, BEHAVIOR_EVENTS
from tidewatch.streaming.feeds import close_feed, line_feed
from tidewatch.streaming.jobs import StreamResults, StreamJob
from tidewatch.streaming.layout import StateLayout
from tidewatch.streaming.topics import FolderTopic, StartingPosition
from tidewatch.streaming.windows import window_counts

TWO_SLIDE_WINDOW = SlidingWindow(timedelta(seconds=60), timedelta(seconds=30))


def log_line(offset_seconds, url, method="GET"):
    return f"10.0.0.1 - - {at(offset_seconds):%d/%m/%Y:%H:%M:%S} +0000 {method} {url}"


def behavior_event(event_id, offset_seconds, behavior="pv"):
    return {
        "event_id": event_id,
        "user_id": 1,
        "item_id": 5,
        "behavior": behavior,
        "event_time": START_EPOCH_SECONDS + offset_seconds,
    }


def publish(spark, topic, *events):
    lines = [
        (f"1,{item_id},1,{behavior},{START_EPOCH_SECONDS + offset_seconds}",)
        for item_id, behavior, offset_seconds in events
    ]
    topic.publish(spark.createDataFrame(lines, "line_text string").coalesce(1))


def test_late_request_counts_only_in_open_windows(spark, tmp_path):
    input_folder = InputFolder(tmp_path / "in")
    for line in [
        log_line(75, "/early"),
        log_line(76, "/x", "POST"),
        log_line(45, "/late"),
        "not a log line",
    ]:
        input_folder.lines(line)
    close_feed(spark, input_folder.path, "text")

    job = StreamJob(spark, str(tmp_path / "out"))
    start_hot_urls(
        job,
        line_feed(spark, input_folder.path, files_per_batch=1),
        window=TWO_SLIDE_WINDOW,
    )

    expected = [
        (at(90), 1, "/early", 1),
        (at(90), 2, "/late", 1),
        (at(120), 1, "/early", 1),
    ]
    assert collect_sorted_rows(job.result(RANKINGS_TABLE)) == expected
    assert collect_sorted_rows(job.table(QUARANTINE_TABLE), "line_text", "reason") == [
        ("not a log line", "too_few_fields")
    ]
    assert count_state_rows(job) == 0


def test_any_message_type_finalizes_window_exactly_once_despite_batch_replay(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))

    def run_job():
        job = StreamJob(spark, str(tmp_path / "out"))
        start_hot_items(
            job,
            topic.subscribe(job, StartingPosition.EARLIEST),
            window=TWO_SLIDE_WINDOW,
        )
        return collect_sorted_rows(job.result(RANKINGS_TABLE))

    publish(spark, topic, (10, "pv", 0), (9, "pv", 29))
    assert run_job() == []

    publish(spark, topic, (10, "pv", 29), (9, "buy", 31))
    assert run_job() == [(at(30), 1, 10, 2), (at(30), 2, 9, 1)]

    delete_last_commits(tmp_path / "out")
    assert run_job() == [(at(30), 1, 10, 2), (at(30), 2, 9, 1)]


@pytest.mark.parametrize(
    "start, settings, table, expected",
    [
        (start_hot_urls, {"n": 1}, RANKINGS_TABLE, (at(30), 1, "/a", 2)),
        (
            start_flood_alerts,
            {"min_requests": 3},
            FLOODS_TABLE,
            ("10.0.0.1", at(30), 3, 2),
        ),
    ],
    ids=["urls", "floods"],
)
def test_log_windows_survive_restart_and_emit_exactly_once(
    spark, tmp_path, start, settings, table, expected
):
    harness = StreamJobHarness(
        spark, tmp_path, ACCESS_LINES, start, window=TWO_SLIDE_WINDOW, **settings
    )
    for requests in ([(0, "/a"), (1, "/b")], [(29, "/a"), (41, "/c")]):
        harness.deliver(
            *({"line_text": log_line(*request)} for request in requests),
            {"line_text": ""},
        )
    delete_last_commits(tmp_path / "out")
    job = harness.run()
    assert collect_sorted_rows(job.table(table)) == [expected]
    assert job.table(QUARANTINE_TABLE).count() == 2


def test_request_flood_uses_one_state_row_until_all_its_windows_close(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ACCESS_LINES, start_flood_alerts)
    lines = [log_line(i % 10, f"/{i % 100}") for i in range(300)] + [log_line(21, "/0")]
    job = harness.deliver(*({"line_text": line} for line in lines))
    counts = [(5, 150, 50), (10, 300, 100)]
    assert collect_sorted_rows(job.table(FLOODS_TABLE)) == [
        ("10.0.0.1", at(end), *metrics) for end, *metrics in counts
    ]
    assert count_state_rows(job) == 1

    job = harness.close()
    counts += [(end, 300 + (end > 21), 100) for end in range(15, 65, 5)]
    counts += [(65, 151, 51)]
    assert collect_sorted_rows(job.table(FLOODS_TABLE)) == [
        ("10.0.0.1", at(end), *metrics) for end, *metrics in counts
    ]
    assert count_state_rows(job) == 0


def test_audience_sketches_survive_restart_and_emit_exactly_once(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for events in [[(1, "pv", 0)], [(2, "pv", 29), (2, "buy", 31)], [(3, "pv", 32)]]:
        publish(spark, topic, *events)
        delete_last_commits(tmp_path / "out")
        job = StreamJob(spark, str(tmp_path / "out"), layout=StateLayout(tasks=2))
        start_audience_estimate(
            job,
            topic.subscribe(job, StartingPosition.EARLIEST),
            window=TWO_SLIDE_WINDOW,
        )
        job.wait()
    assert collect_sorted_rows(job.table(AUDIENCE_TABLE)) == [(at(30), 2, 1)]


def test_latest_starting_offsets_skip_only_messages_before_first_start(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for events in [[(1, "pv", 0)], [(2, "pv", 1), (3, "pv", 31)]]:
        publish(spark, topic, *events)
        job = StreamJob(spark, str(tmp_path / "out"))
        start_hot_items(
            job, topic.subscribe(job, StartingPosition.LATEST), window=TWO_SLIDE_WINDOW
        )
        job.wait()
    assert collect_sorted_rows(job.table(RANKINGS_TABLE)) == [(at(30), 1, 2, 1)]


def test_running_dashboard_updates_open_windows_and_drops_closed_ones(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    publish(spark, topic, (1, "pv", 0), (1, "pv", 1), (2, "pv", 2))
    job = StreamJob(spark, str(tmp_path / "out"), every=timedelta(milliseconds=100))
    dashboard = start_dashboard(
        job,
        topic.subscribe(job, StartingPosition.EARLIEST),
        window=TWO_SLIDE_WINDOW,
        n=1,
    )

    def collect_top_items():
        for query in job.queries:
            query.processAllAvailable()
        return collect_sorted_rows(
            dashboard.read(), "window_end", "item_id", "view_count"
        )

    try:
        assert collect_top_items() == [(at(30), 1, 2), (at(60), 1, 2)]
        publish(spark, topic, (2, "pv", 3), (2, "pv", 4), (1, "buy", 31))
        assert collect_top_items() == [(at(60), 2, 3)]
    finally:
        job.stop()


@pytest.mark.parametrize("bundle", [1, 2, 5])
def test_window_counts_are_independent_of_bundle_size(spark, tmp_path, bundle):
    seconds = [0, 3, 4, 9, 10, 19, 20, 57]
    input_folder = InputFolder(tmp_path / "in")
    input_folder.lines(*(log_line(second, "/") for second in seconds))
    close_feed(spark, input_folder.path, "text")

    job = StreamJob(spark, str(tmp_path / "out"), layout=StateLayout(tasks=1))
    feed = line_feed(spark, input_folder.path)
    requests = feed.on_event_time(screen_access_lines(feed.rows).accepted, timedelta(0))
    window = SlidingWindow(timedelta(seconds=10), timedelta(seconds=4))
    job.emit("counts", StreamResults(window_counts(requests, ["url"], window, bundle)))

    counts = [
        (at(end), sum(end - 10 <= second < end for second in seconds))
        for end in range(0, 100, 4)
    ]
    assert collect_sorted_rows(job.result("counts"), "window_end", "event_count") == [
        row for row in counts if row[1]
    ]


def test_deduplicates_across_restarts_and_evicts_state_after_watermark_delay(
    spark, tmp_path
):
    settings = {"delay": timedelta(seconds=10), "window": TWO_SLIDE_WINDOW}
    harness = StreamJobHarness(
        spark, tmp_path, BEHAVIOR_EVENTS, start_deduplicated_hot_items, **settings
    )
    harness.deliver(behavior_event(1, 0), behavior_event(1, 0), behavior_event(2, 0))
    job = harness.deliver(behavior_event(2, 0), behavior_event(3, 500, "buy"))
    assert count_state_rows(job) == 1

    job = harness.deliver(behavior_event(1, 0))
    assert collect_sorted_rows(job.table(CLEAN_EVENTS_TABLE), "event_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        job.table(RANKINGS_TABLE), "window_end", "view_count"
    ) == [(at(30), 2), (at(60), 2)]


def test_deduplication_uses_few_state_rows_and_drops_late_events_individually(
    spark, tmp_path
):
    settings = {"delay": timedelta(seconds=10), "window": TWO_SLIDE_WINDOW, "n": 1}
    harness = StreamJobHarness(
        spark, tmp_path, BEHAVIOR_EVENTS, start_deduplicated_hot_items, **settings
    )
    views = [
        behavior_event(event_id, 20)
        | {"item_id": 2**63 - 1 - event_id, "user_id": None}
        for event_id in range(500)
    ]
    assert count_state_rows(harness.deliver(*views)) <= 4

    harness.inbox.records(*views, behavior_event(500, 5), views[1] | {"event_id": 501})
    job = harness.close()
    assert collect_sorted_rows(job.table(CLEAN_EVENTS_TABLE), "event_id") == [
        (event_id,) for event_id in [*range(500), 501]
    ]
    assert collect_sorted_rows(job.table(RANKINGS_TABLE)) == [
        (at(30), 1, 2**63 - 2, 2),
        (at(60), 1, 2**63 - 2, 2),
    ]
    assert count_state_rows(job) == 0


def test_out_of_order_event_merges_two_sessions_across_restart(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, BEHAVIOR_EVENTS, start_sessions, delay=timedelta(hours=2)
    )
    harness.deliver(
        behavior_event(1, 0), behavior_event(2, 3600), behavior_event(3, 5401)
    )
    job = harness.deliver(behavior_event(4, 1800, "buy"), behavior_event(5, 13000))
    assert collect_sorted_rows(job.table(SESSIONS_TABLE)) == [
        (1, at(0), at(3600), 3, 2, 1)
    ]
    assert count_state_rows(job) == 2


def test_streaming_url_ranking_counts_every_on_time_request(spark, tables):
    bounds = defaultdict(dict)
    rankings = defaultdict(list)
    for url, window, on_time, late in collect_sql_rows(
        tables, "url_window_counts_with_lateness"
    ):
        bounds[window][url] = on_time, on_time + late
    for window, rank, url, count in collect_sorted_rows(
        stream_hot_urls_topn(spark, tables)
    ):
        rankings[window].append((-count, url))
        assert rank == len(rankings[window])
        assert max(bounds[window][url][0], 1) <= count <= bounds[window][url][1]

    for window, url_bounds in bounds.items():
        ranked_urls = {url for _, url in rankings[window]}
        omitted = [
            (-on_time, url)
            for url, (on_time, _) in url_bounds.items()
            if on_time and url not in ranked_urls
        ]
        assert rankings[window] == sorted(rankings[window] + omitted)[:5]
