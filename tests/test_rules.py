"""Test the login and order rules against hand-computed examples. Users, IPs and timestamps are sample values."""

from datetime import timedelta

import pytest

from tests.rule_cases import (
    BURST_CASES,
    ORDER_CASES,
    SEQUENCE_CASES,
    expected_times,
    login_records,
    order_records,
)
from tests.support import at, collect_sorted_rows
from tidewatch.functions.times import TimeUnit
from tidewatch.plans.inputs import screen_logins, screen_orders
from tidewatch.plans.logins.accounts import compute_lockouts, find_takeovers
from tidewatch.plans.logins.alerts import (
    burst_alerts,
    merge_incidents,
    find_repeat_alerts,
    sequence_alerts,
)
from tidewatch.plans.orders.payments import payment_status
from tidewatch.sources.tables import LOGIN_EVENTS, ORDER_EVENTS


@pytest.fixture(params=["whole", "sliced"], autouse=True)
def slicing(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


def logins(spark, *scenarios):
    return screen_logins(
        LOGIN_EVENTS.from_records(spark, login_records(scenarios))
    ).accepted


def test_burst_alerts(spark):
    assert collect_sorted_rows(
        burst_alerts(logins(spark, *BURST_CASES)), "user_id", "ts"
    ) == expected_times(BURST_CASES)


def test_sequence_alerts(spark):
    assert collect_sorted_rows(
        sequence_alerts(logins(spark, *SEQUENCE_CASES)), "user_id", "first_ts"
    ) == expected_times(SEQUENCE_CASES)


def test_payment_status(spark):
    orders = screen_orders(
        ORDER_EVENTS.from_records(spark, order_records(ORDER_CASES))
    ).accepted
    assert collect_sorted_rows(
        payment_status(orders), "order_id", "paid_ts"
    ) == expected_times(ORDER_CASES)


def create_df_with_ids(spark, table, *records):
    return table.from_records(
        spark, [(event_id, *record, None) for event_id, record in enumerate(records, 1)]
    )


def test_three_failures_one_second_apart_trigger_one_burst_alert(spark):
    events = create_df_with_ids(
        spark,
        LOGIN_EVENTS,
        (1, "192.168.0.1", "fail", 1558430842),
        (1, "192.168.0.2", "fail", 1558430843),
        (1, "192.168.0.3", "fail", 1558430844),
        (2, "192.168.10.10", "success", 1558430845),
    )
    attempts = screen_logins(events, TimeUnit.SECONDS).accepted
    first_ts = at(0, 1558430842)
    assert collect_sorted_rows(burst_alerts(attempts)) == [
        (1, first_ts + timedelta(seconds=2), 1, "192.168.0.1", first_ts, 3)
    ]
    assert collect_sorted_rows(find_repeat_alerts(attempts)) == [
        (1, 1, "192.168.0.1", first_ts, 3)
    ]


def test_four_rapid_failures_trigger_two_sequence_alerts(spark):
    events = create_df_with_ids(
        spark,
        LOGIN_EVENTS,
        (1, "192.168.0.1", "fail", 1558430842001),
        (1, "192.168.0.2", "fail", 1558430843002),
        (1, "192.168.0.2", "fail", 1558430843003),
        (1, "192.168.0.3", "fail", 1558430844000),
        (2, "192.168.0.3", "fail", 1558430845000),
        (2, "192.168.10.10", "success", 1558430845000),
    )
    alerts = sequence_alerts(screen_logins(events).accepted)
    assert collect_sorted_rows(
        alerts, "user_id", "first_ip", "second_ip", "event_type"
    ) == [
        (1, "192.168.0.1", "192.168.0.2", "fail"),
        (1, "192.168.0.2", "192.168.0.2", "fail"),
    ]


def test_on_time_payment_succeeds_when_it_arrives_out_of_order(spark):
    events = create_df_with_ids(
        spark,
        ORDER_EVENTS,
        (1, "create", 1558430842),
        (2, "create", 1558430843),
        (1, "pay", 1558436842),
        (2, "pay", 1558430844),
    )
    statuses = payment_status(screen_orders(events).accepted)
    assert collect_sorted_rows(statuses, "order_id", "status") == [
        (1, "timeout"),
        (2, "success"),
    ]


def test_rules_accept_custom_thresholds(spark):
    events = logins(spark, "F0 F4 F5 S6 F9", "F0 F9")
    assert collect_sorted_rows(
        burst_alerts(events, timedelta(seconds=5), min_count=3), "user_id", "fail_count"
    ) == [(0, 3)]
    assert collect_sorted_rows(
        sequence_alerts(events, 3, timedelta(seconds=10)), "user_id", "first_ts"
    ) == [(0, at(0))]


def test_repeat_alerts_have_no_time_limit(spark):
    assert collect_sorted_rows(
        find_repeat_alerts(logins(spark, "F0 S1", "F5 F90000")), "user_id", "ts"
    ) == [(1, at(5))]


def test_incident_continues_after_gap_of_exactly_fifteen_minutes(spark):
    incidents = merge_incidents(logins(spark, "F0 F1 F900 F900 F900 F1800.001 F1801"))
    assert collect_sorted_rows(incidents) == [
        (0, at(0), at(900), 2, 1, 0),
        (0, at(1800.001), at(1800.001), 1, 0, 0),
    ]


def test_takeover_requires_three_recent_consecutive_failures(spark):
    events = logins(spark, "F0 F1 F2 S901.999", "F0 F1 F2 S902", "F0 S1 F2 F3 S4")
    assert collect_sorted_rows(
        find_takeovers(events), "user_id", "fail_count", "first_fail_ts"
    ) == [(0, 3, at(0))]


def test_blocked_attempts_do_not_trigger_or_extend_lockouts(spark):
    lockouts = compute_lockouts(
        logins(spark, "F0 F1 F2 F2 S3 F901 F902 F903 F50000 F50001", "F0 F1 S2 F3 F4")
    )
    expected = [(0, at(2), 2, 1), (0, at(50000), 1, 0)]
    assert (
        collect_sorted_rows(
            lockouts, "user_id", "locked_ts", "blocked_fails", "blocked_successes"
        )
        == expected
    )
