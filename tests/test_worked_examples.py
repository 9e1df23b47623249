"""Test boundary conditions of the analyses with small, hand-computed examples."""

from datetime import timedelta

from tests.rule_cases import order_records
from tests.support import START_EPOCH_SECONDS, at, collect_sorted_rows
from tidewatch.operators.ranking import find_rank_changes, find_rank_streaks
from tidewatch.operators.sliding import SlidingWindow
from tidewatch.plans.ingest.loading import write_rejects
from tidewatch.plans.inputs import screen_access_lines, screen_actions, screen_orders
from tidewatch.plans.items import variants
from tidewatch.plans.items.ranking import rank_items
from tidewatch.plans.orders.insights import find_anomalies, snapshot_backlog
from tidewatch.plans.shoppers.journeys import count_funnel
from tidewatch.plans.traffic.ranking import find_spikes, rank_urls
from tidewatch.sources.tables import BEHAVIOR_EVENTS, ORDER_EVENTS

HOURLY = SlidingWindow(timedelta(hours=1), timedelta(hours=1))


def actions(spark, *events):
    """Create a behavior events DataFrame from ``(user, item, behavior, second)`` tuples."""
    records = [
        (event_id, user, item, 1, behavior, START_EPOCH_SECONDS + second)
        for event_id, (user, item, behavior, second) in enumerate(events)
    ]
    return BEHAVIOR_EVENTS.from_records(spark, records).coalesce(1)


def views(spark, seconds_by_item):
    return actions(
        spark,
        *(
            (1, item, "pv", second)
            for item, seconds in seconds_by_item.items()
            for second in seconds
        ),
    )


def lines(spark, *texts):
    return screen_access_lines(
        spark.createDataFrame([(text,) for text in texts], "line_text string").coalesce(
            1
        )
    )


def create_access_log_df(spark, seconds_by_url):
    requests = [
        (url, at(second))
        for url, seconds in seconds_by_url.items()
        for second in seconds
    ]
    return lines(
        spark,
        *(
            f"10.0.0.1 - - {ts:%d/%m/%Y:%H:%M:%S} +0000 GET {url}"
            for url, ts in requests
        ),
    ).accepted


def orders(spark, *scenarios):
    return screen_orders(
        ORDER_EVENTS.from_records(spark, order_records(scenarios)).coalesce(1)
    ).accepted


def test_trending_requires_increase_over_previous_window(spark):
    ranking = variants.rank_by_gain(
        views(spark, {1: [0, 3599, 3600, 3600], 2: [0, 3600, 7199], 3: [3600]}), HOURLY
    )
    assert collect_sorted_rows(ranking) == [
        (at(3600), 1, 1, 2, 0, 2),
        (at(3600), 2, 2, 1, 0, 1),
        (at(7200), 1, 2, 2, 1, 1),
        (at(7200), 2, 3, 1, 0, 1),
    ]


def test_conversion_window_is_half_open_hour_from_first_view(spark):
    view_events = [(user, 9, "pv", 100) for user in (1, 2, 3, 4, None)] + [
        (3, 9, "pv", 200)
    ]
    purchase_events = [
        (1, 9, "buy", 100),
        (2, 9, "buy", 3699),
        (3, 9, "buy", 3700),
        (4, 9, "buy", 99),
    ]
    ranking = variants.measure_conversion(
        actions(spark, *view_events, *purchase_events, (None, 8, "pv", 0)), HOURLY
    )
    assert collect_sorted_rows(ranking) == [
        (at(3600), 1, 9, 6, 4, 2, 0.5),
        (at(3600), 2, 8, 1, 0, 0, None),
    ]


def test_streak_ends_when_item_is_unranked_in_a_window(spark):
    events = views(spark, {1: [0, 3600, 3601, 7200, 10800, 18000], 2: [7200, 7201]})
    assert collect_sorted_rows(
        find_rank_streaks(
            rank_items(screen_actions(events).accepted, HOURLY, 1), "item_id", HOURLY
        )
    ) == [
        (1, at(3600), at(7200), 2, 1, 2),
        (1, at(14400), at(14400), 1, 1, 1),
        (1, at(21600), at(21600), 1, 1, 1),
        (2, at(10800), at(10800), 1, 1, 2),
    ]


def test_eleventh_view_in_under_a_minute_exceeds_rate_limit(spark, tmp_path):
    events = [
        (user, 9, "pv", second)
        for user, last_second in ((1, 59), (2, 60), (None, 1))
        for second in [0] * 10 + [last_second]
    ]
    ranking = variants.run_rate_limited_ranking(
        actions(spark, *events), str(tmp_path), HOURLY
    )
    assert collect_sorted_rows(ranking) == [(at(3600), 1, 9, 32, 1)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/floods")) == [(1, 9, 1)]


def test_urls_leave_ranking_in_first_empty_window(spark):
    ranking = rank_urls(
        create_access_log_df(
            spark, {"/a": [0, 1, 3600], "/b": [0, 3600, 3601], "/c": [0, 3600]}
        ),
        HOURLY,
    )
    assert collect_sorted_rows(find_rank_changes(ranking, "url", HOURLY)) == [
        *(
            (at(3600), url, None, rank, "entered")
            for url, rank in (("/a", 1), ("/b", 2), ("/c", 3))
        ),
        (at(7200), "/a", 1, 2, "down"),
        (at(7200), "/b", 2, 1, "up"),
        *(
            (at(10800), url, rank, None, "left")
            for url, rank in (("/a", 2), ("/b", 1), ("/c", 3))
        ),
    ]


def test_spike_requires_ten_requests_and_over_five_times_previous_hour_rate(spark):
    spike_seconds = [3600] * 5 + [3659] * 5
    requests = {
        "/few": spike_seconds[1:],
        "/level": [0] * 120 + spike_seconds,
        "/over": [-1] + [0] * 119 + spike_seconds,
    }
    assert collect_sorted_rows(
        find_spikes(create_access_log_df(spark, requests)).where("view_count < 100")
    ) == [("/over", at(3600), 10, 119, 1)]


def test_backlog_includes_order_at_creation_and_excludes_it_at_close(spark):
    backlog = snapshot_backlog(
        orders(spark, "C0 C299", "C0 P0", "C1 P300", "C300 P301")
    )
    assert collect_sorted_rows(backlog) == [
        (at(0), 1, 1, 0),
        (at(300), 3, 2, 300),
        (at(600), 2, 1, 600),
        (at(900), 1, 1, 601),
    ]


def test_anomalous_order_event_gets_first_matching_anomaly_type(spark):
    anomalies = find_anomalies(
        orders(spark, "P0 C0 P899", "C0 P900 P901", "C0 P1 C5 P904")
    )
    assert collect_sorted_rows(anomalies.drop("event_id")) == [
        (0, at(0), "orphan_pay", None),
        (1, at(900), "late_pay", 900),
        (1, at(901), "extra_pay", 901),
        (2, at(5), "repeat_create", 5),
    ]


def test_funnel_counts_only_ordered_steps_on_same_day(spark):
    journeys = {1: "pv cart buy", 2: "cart pv buy", 3: "pv buy cart", 4: "cart buy"}
    events = [
        (user, 9, behavior, 0)
        for user, journey in journeys.items()
        for behavior in journey.split()
    ]
    funnel = count_funnel(
        actions(spark, *events, (5, 9, "pv", 86399), (5, 9, "cart", 86400))
    )
    assert collect_sorted_rows(funnel) == [(at(0).date(), 9, 4, 2, 1)]


def test_rejects_are_counted_by_source_and_reason(spark, tmp_path):
    write_rejects(
        {"east": lines(spark, "", "", "too short"), "west": lines(spark, "")},
        str(tmp_path),
    )
    counts = spark.read.parquet(f"{tmp_path}/counts")
    assert collect_sorted_rows(counts) == [
        ("east", "empty", 2),
        ("east", "too_few_fields", 1),
        ("west", "empty", 1),
    ]
