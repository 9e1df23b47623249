"""Tests for the streaming login and order rules: emission timing, state eviction and restart recovery."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.rule_cases import (
    BURST_CASES,
    ORDER_CASES,
    SEQUENCE_CASES,
    expected_times,
    login_records,
    order_records,
)
from tests.support import (
    FINE_GRAINED_LAYOUT,
    START_EPOCH_SECONDS,
    LOW_HOT_KEY_THRESHOLD_LAYOUT,
    InputFolder,
    StreamJobHarness,
    at,
    collect_sorted_rows,
    count_state_rows,
)
from tidewatch.cli import main
from tidewatch.operators.patterns import find_sequences
from tidewatch.operators.screening import QUARANTINE_TABLE
from tidewatch.plans.inputs import (
    FAIL,
    SUCCESS,
    screen_actions,
    screen_logins,
    screen_orders,
    type_is,
)
from tidewatch.plans.logins.alerts import ALERTS_TABLE, burst_alerts, sequence_alerts
from tidewatch.plans.logins.live import (
    ACTION_QUARANTINE_TABLE,
    start_burst_alerts,
    start_purchase_alerts,
    start_sequence_alerts,
)
from tidewatch.plans.logins.purchases import purchase_alerts
from tidewatch.plans.orders.live import (
    TIMEOUT_RATES_TABLE,
    start_payment_status,
    start_timeout_rate,
)
from tidewatch.plans.orders.payments import SUCCESSES, TIMEOUTS, payment_status
from tidewatch.sources.tables import BEHAVIOR_EVENTS, LOGIN_EVENTS, ORDER_EVENTS
from tidewatch.streaming import patterns
from tidewatch.streaming.feeds import close_feed, folder_feed


@pytest.mark.parametrize(
    "table, start, records, cases, outputs, columns",
    [
        (
            LOGIN_EVENTS,
            start_burst_alerts,
            login_records,
            BURST_CASES,
            [ALERTS_TABLE],
            ["user_id", "ts"],
        ),
        (
            LOGIN_EVENTS,
            start_sequence_alerts,
            login_records,
            SEQUENCE_CASES,
            [ALERTS_TABLE],
            ["user_id", "first_ts"],
        ),
        (
            ORDER_EVENTS,
            start_payment_status,
            order_records,
            ORDER_CASES,
            [SUCCESSES, TIMEOUTS],
            ["order_id", "paid_ts"],
        ),
    ],
    ids=["bursts", "sequences", "payments"],
)
def test_rules_handle_events_in_reverse_order(
    spark, tmp_path, table, start, records, cases, outputs, columns
):
    harness = StreamJobHarness(spark, tmp_path, table, start, delay=timedelta(hours=1))
    reversed_records = records(cases)[::-1]
    harness.inbox.records(*reversed_records[0::2])
    harness.inbox.records(*reversed_records[1::2])
    assert collect_sorted_rows(
        harness.close().result(*outputs), *columns
    ) == expected_times(cases)


def stream_random_events(spark, base_dir, table, start_job, event_codes, tick):
    """Stream random out-of-order events a few ticks apart, exercising a restart and hot-key transitions."""
    rng, delay = random.Random(0), 3 * tick
    build_records, units_per_second = (
        (login_records, 1000) if table is LOGIN_EVENTS else (order_records, 1)
    )
    event_specs = [
        " ".join(
            f"{rng.choice(event_codes)}{rng.randrange(60) * tick}"
            for _ in range(rng.randrange(25))
        )
        for _ in range(90)
    ]
    records = sorted(
        build_records(event_specs),
        key=lambda record: record["event_time"] / units_per_second
        + rng.uniform(0, delay),
    )

    harness = StreamJobHarness(
        spark,
        base_dir,
        table,
        start_job,
        LOW_HOT_KEY_THRESHOLD_LAYOUT,
        delay=timedelta(seconds=delay),
    )
    for offset in range(0, len(records), 110):
        harness.inbox.records(*records[offset : offset + 110])
        if offset == 440:
            harness.run()
    job = harness.close()
    assert count_state_rows(job) == 0
    return job, table.from_records(spark, records)


@pytest.mark.parametrize(
    "start, rule",
    [(start_burst_alerts, burst_alerts), (start_sequence_alerts, sequence_alerts)],
)
def test_streaming_alerts_match_batch_as_watermark_advances(
    spark, tmp_path, start, rule
):
    job, events_df = stream_random_events(
        spark, tmp_path, LOGIN_EVENTS, start, "FFFS", tick=0.25
    )
    assert collect_sorted_rows(job.table(ALERTS_TABLE)) == collect_sorted_rows(
        rule(screen_logins(events_df).accepted)
    )


def test_streaming_payment_statuses_match_batch_as_watermark_advances(spark, tmp_path):
    job, events_df = stream_random_events(
        spark, tmp_path, ORDER_EVENTS, start_payment_status, "CCP", tick=100
    )
    assert collect_sorted_rows(job.result(SUCCESSES, TIMEOUTS)) == collect_sorted_rows(
        payment_status(screen_orders(events_df).accepted)
    )


def test_burst_alert_fires_when_any_valid_login_advances_watermark_past_timer(
    spark, tmp_path, caplog
):
    harness = StreamJobHarness(spark, tmp_path, LOGIN_EVENTS, start_burst_alerts)
    first, second, at_timer, past_timer, much_later = login_records(
        ["F0 F1 F2", "S2.001 S10"]
    )
    invalid_records = [
        {**much_later, "event_id": 8, "user_id": None},
        {**first, "event_id": 9, "event_time": 2**62},
    ]

    job = harness.deliver(first, at_timer, *invalid_records)
    assert job.table(ALERTS_TABLE).isEmpty()
    assert collect_sorted_rows(job.table(QUARANTINE_TABLE), "event_id", "reason") == [
        (8, "no_user_id"),
        (9, "bad_time"),
    ]

    job = harness.deliver({**at_timer, "event_id": 7}, past_timer)
    assert collect_sorted_rows(job.table(ALERTS_TABLE), "ts", "fail_count") == [
        (at(0), 3)
    ]
    assert "dropped" not in caplog.text

    job = harness.deliver(second, much_later)
    assert caplog.text.count("dropped") == 1
    assert collect_sorted_rows(job.table(ALERTS_TABLE), "ts", "fail_count") == [
        (at(0), 3)
    ]
    assert count_state_rows(job) == 0


def test_sequence_alert_waits_for_out_of_order_events(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, LOGIN_EVENTS, start_sequence_alerts, delay=timedelta(seconds=5)
    )
    delayed_success, *failures, later_login = login_records(
        ["S0.1 F0 F0.2 F0.4", "F0 F0.2 F0.4", "S5.5"]
    )

    assert harness.deliver(*failures).table(ALERTS_TABLE).isEmpty()
    assert collect_sorted_rows(
        harness.deliver(delayed_success, later_login).table(ALERTS_TABLE), "user_id"
    ) == [(1,)]


def test_order_succeeds_on_payment_or_times_out_after_deadline(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ORDER_EVENTS, start_payment_status)
    created, paid, unpaid, after_payment, at_deadline, past_deadline = order_records(
        ["C0 P5", "C10", "X6 X910 X911"]
    )

    job = harness.deliver(created, paid, after_payment)
    assert collect_sorted_rows(job.table(SUCCESSES), "order_id") == [(0,)]
    assert count_state_rows(job) == 0

    assert harness.deliver(unpaid, at_deadline).table(TIMEOUTS).isEmpty()

    job = harness.deliver(past_deadline)
    assert collect_sorted_rows(job.table(TIMEOUTS), "order_id", "deadline") == [
        (1, at(910))
    ]
    assert collect_sorted_rows(job.table(SUCCESSES), "order_id") == [(0,)]
    assert count_state_rows(job) == 0


def test_timeout_rate_waits_for_all_orders_created_in_window(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ORDER_EVENTS, start_timeout_rate)
    records = order_records(["C0 P10", "C299", "C400 P401 X402", "C1300 P1301 X1302"])

    assert harness.deliver(*records[:6]).table(TIMEOUT_RATES_TABLE).isEmpty()
    assert collect_sorted_rows(
        harness.deliver(*records[6:]).table(TIMEOUT_RATES_TABLE)
    ) == [(at(300), 2, 1, 0.5, 10.0)]
    assert harness.close().table(TIMEOUT_RATES_TABLE).count() == 16


def test_timeout_rate_emission_depends_only_on_event_time(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ORDER_EVENTS, start_timeout_rate)
    *initial_records, at_limit, past_limit, much_later = order_records(
        ["C0 P10", "C20", "X1200 X1201 P20000"]
    )

    assert (
        harness.deliver(*initial_records, at_limit).table(TIMEOUT_RATES_TABLE).isEmpty()
    )
    assert collect_sorted_rows(
        harness.deliver(past_limit).table(TIMEOUT_RATES_TABLE)
    ) == [(at(300), 2, 1, 0.5, 10.0)]
    assert harness.deliver(much_later).table(TIMEOUT_RATES_TABLE).count() == 12


def test_hot_key_state_is_split_into_small_groups_across_partitions(spark, tmp_path):
    input_folder = InputFolder(tmp_path / "in")
    output_dir = tmp_path / "out"
    records = order_records(
        ["C0 P1"] * 10 + ["C100 P100"] * 6000 + ["C100 C100 P100 " * 2000 + "C100"]
    )

    def run_job():
        assert (
            main(
                [
                    "watch-orders",
                    input_folder.path,
                    str(output_dir),
                    "--format",
                    "json",
                    "--once",
                ],
                spark,
            )
            == 0
        )

    for batch in (records[:20], records[20:]):
        input_folder.records(*random.Random(0).sample(batch, len(batch)))
        run_job()
    state_df = spark.read.format("statestore").load(
        f"{output_dir}/_progress/{SUCCESSES}-{TIMEOUTS}"
    )
    size = length("value.groupState.pending")
    total_sizes, max_sizes = zip(
        *state_df.groupBy("partition_id")
        .agg(F.sum(size), F.max(size))
        .drop("partition_id")
        .collect()
    )
    assert max(total_sizes) < sum(total_sizes) / 3 and max(max_sizes) < sum(
        total_sizes
    ) / len(total_sizes)

    close_feed(spark, input_folder.path, "json")
    run_job()
    statuses_df = spark.read.parquet(
        f"{output_dir}/{SUCCESSES}/*", f"{output_dir}/{TIMEOUTS}/*"
    )
    orders_df = screen_orders(ORDER_EVENTS.from_records(spark, records)).accepted
    assert collect_sorted_rows(statuses_df) == collect_sorted_rows(
        payment_status(orders_df)
    )


@pytest.mark.parametrize(
    "layout",
    [FINE_GRAINED_LAYOUT, LOW_HOT_KEY_THRESHOLD_LAYOUT],
    ids=["groups", "crowds"],
)
def test_each_sequence_stage_has_its_own_condition(spark, tmp_path, layout):
    rule_args = "user_id", type_is(SUCCESS), type_is(FAIL), 2, timedelta(seconds=2)
    records = login_records(
        ["S0 F1 S1.2 F1.5", "S0 S0.5 F1 F2.5", "F0 F0.1 F0.2", "S0 F1 F2"]
    )

    def start_job(job, feed):
        logins = feed.on_event_time(
            job.set_aside(screen_logins(feed.rows)), timedelta(0)
        )
        job.emit(ALERTS_TABLE, patterns.find_sequences(logins, *rule_args, job.layout))

    harness = StreamJobHarness(spark, tmp_path, LOGIN_EVENTS, start_job, layout)
    harness.inbox.records(*records)
    batch_matches_df = find_sequences(
        screen_logins(LOGIN_EVENTS.from_records(spark, records)).accepted, *rule_args
    )
    for matches_df in (harness.close().table(ALERTS_TABLE), batch_matches_df):
        assert collect_sorted_rows(
            matches_df, "user_id", "ts", "second.event_type", "last_ts"
        ) == [(0, at(0), FAIL, at(1.5))]


def watch_purchases(spark, base_dir, layout=FINE_GRAINED_LAYOUT, **settings):
    """Return a purchase alert harness that reads logins, and a separate input folder for actions."""
    actions_folder = InputFolder(base_dir / "actions")

    def start_job(job, login_feed):
        action_feed = folder_feed(
            spark,
            actions_folder.path,
            BEHAVIOR_EVENTS.schema,
            "json",
            files_per_batch=3,
        )
        start_purchase_alerts(job, action_feed, login_feed, **settings)

    return (
        StreamJobHarness(spark, base_dir, LOGIN_EVENTS, start_job, layout),
        actions_folder,
    )


def buy(event_id, user_id, offset_seconds):
    columns = "event_id", "user_id", "item_id", "category_id", "behavior", "event_time"
    return dict(
        zip(
            columns,
            (event_id, user_id, 7, 1, "buy", START_EPOCH_SECONDS + offset_seconds),
        )
    )


def test_duplicate_purchases_on_hot_key_emit_one_alert(spark, tmp_path):
    harness, actions_folder = watch_purchases(
        spark, tmp_path, LOW_HOT_KEY_THRESHOLD_LAYOUT, delay=timedelta(hours=1)
    )
    *failures, later_login = login_records(["F0 F1 F2", "S600"])
    for _ in range(3):
        actions_folder.records(*[buy(1, 0, 10)] * 3)
    harness.deliver(*failures)

    actions_folder.records(*[buy(1, 0, 10)] * 3, buy(2, 1, 600), buy(3, None, 600))
    harness.inbox.records(later_login)
    close_feed(spark, actions_folder.path, "json")
    job = harness.close()
    assert collect_sorted_rows(job.table(ALERTS_TABLE), "event_id", "fail_count") == [
        (1, 3)
    ]
    assert collect_sorted_rows(
        job.table(ACTION_QUARANTINE_TABLE), "event_id", "reason"
    ) == [(3, "no_user_id")]


def test_purchase_alerts_match_batch_with_cross_file_duplicates_and_restart(
    spark, tmp_path
):
    rng = random.Random(0)
    logins = login_records(
        " ".join(f"F{rng.randrange(60) * 100}" for _ in range(20)) for _ in range(20)
    )
    purchases = [
        buy(event_id, event_id % 20, rng.randrange(60) * 100) for event_id in range(100)
    ] * 3
    logins.sort(key=lambda record: record["event_time"] / 1000 + rng.uniform(0, 900))
    purchases.sort(key=lambda record: record["event_time"] + rng.uniform(0, 900))

    harness, actions_folder = watch_purchases(
        spark, tmp_path, LOW_HOT_KEY_THRESHOLD_LAYOUT, delay=timedelta(seconds=900)
    )
    for batch_index in range(5):
        harness.inbox.records(*logins[80 * batch_index : 80 * batch_index + 80])
        for offset in range(60 * batch_index, 60 * batch_index + 60, 20):
            actions_folder.records(*purchases[offset : offset + 20])
        if batch_index == 2:
            harness.run()
    close_feed(spark, actions_folder.path, "json")
    job = harness.close()

    purchases_df = screen_actions(
        BEHAVIOR_EVENTS.from_records(spark, purchases)
    ).accepted
    expected = collect_sorted_rows(
        purchase_alerts(
            purchases_df,
            screen_logins(LOGIN_EVENTS.from_records(spark, logins)).accepted,
        )
    )
    assert (
        20 < len(expected) < 80
        and collect_sorted_rows(job.table(ALERTS_TABLE)) == expected
    )
    assert count_state_rows(job) == 0


def test_buffered_failures_use_under_30_bytes_of_state_each(spark, tmp_path):
    harness, actions_folder = watch_purchases(spark, tmp_path, delay=timedelta(hours=1))
    actions_folder.records(buy(1, 0, 10))
    harness.deliver(*login_records(["F0 F1 F2"] * 2000))
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "out" / "_progress" / ALERTS_TABLE)
    )
    assert (
        0
        < state_df.agg(F.sum(length("value.groupState.pending"))).first()[0]
        < 6000 * 30
    )


def test_purchase_alert_waits_for_lagging_login_stream(spark, tmp_path):
    harness, actions_folder = watch_purchases(spark, tmp_path)
    purchase = {
        "event_id": 1,
        "user_id": 0,
        "item_id": 2**63 - 1,
        "behavior": "buy",
        "event_time": START_EPOCH_SECONDS + 900,
    }
    actions_folder.records(
        purchase,
        purchase,
        {
            **purchase,
            "event_id": 2,
            "behavior": "pv",
            "event_time": START_EPOCH_SECONDS + 9000,
        },
    )
    logins = login_records(["F0 F0.001 F500 F900 F900.001", "S2000"])

    assert harness.deliver(*logins[:3]).table(ALERTS_TABLE).isEmpty()

    job = harness.deliver(*logins[3:])
    assert collect_sorted_rows(job.table(ALERTS_TABLE)) == [
        (1, 0, 2**63 - 1, at(900), 3, at(900))
    ]
    assert count_state_rows(job) == 0
