"""Entry points for the login queries, each reading its input tables from a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.inputs import screen_actions, screen_logins
from tidewatch.plans.logins import accounts, alerts, attacks, live, purchases
from tidewatch.plans.logins.account_state import start_account_state
from tidewatch.plans.logins.classifier import run_attack_classifier
from tidewatch.sources.folders import new_workspace
from tidewatch.sources.tables import BEHAVIOR_EVENTS, IP_REVIEWS, LOGIN_EVENTS
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.replay import TableReplay, replay_table

REVIEWS_HOLDOUT_START = datetime(2025, 3, 10, tzinfo=timezone.utc)


def login_fail_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for users with more than one failed login within two seconds."""
    return alerts.run_burst_alerts(
        LOGIN_EVENTS.load(spark, data_dir), new_workspace(spark, "login-bursts")
    )


def login_fail_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for users with three failed logins in under two seconds, the first two consecutive."""
    return alerts.run_sequence_alerts(
        LOGIN_EVENTS.load(spark, data_dir), new_workspace(spark, "login-sequences")
    )


def login_fail_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failure of each user with more than one failed login, regardless of the time between them."""
    return alerts.find_repeat_alerts(_load_logins(spark, data_dir))


def login_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge burst and sequence alerts into one incident per attack on an account."""
    return alerts.merge_incidents(_load_logins(spark, data_dir))


def login_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible account takeovers: successful logins directly after three or more failures."""
    return accounts.find_takeovers(_load_logins(spark, data_dir))


def login_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15-minute lockouts triggered by three consecutive failures, with blocked attempt counts."""
    return accounts.compute_lockouts(_load_logins(spark, data_dir))


def login_password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with failed logins on five or more accounts within a one-hour sliding window."""
    return attacks.find_password_spraying(_load_logins(spark, data_dir))


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of IPs with repeated failed logins on the same accounts."""
    return attacks.find_attack_rings(_load_logins(spark, data_dir))


def purchases_after_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical purchases made within 15 minutes after three or more failed logins."""
    actions = screen_actions(BEHAVIOR_EVENTS.load(spark, data_dir), "user_id").accepted
    return purchases.purchase_alerts(actions, _load_logins(spark, data_dir))


def login_attack_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = REVIEWS_HOLDOUT_START
) -> DataFrame:
    """Predict each IP's attack probability with a model trained on the reviews before ``cutoff``."""
    events = LOGIN_EVENTS.load(spark, data_dir)
    reviews = IP_REVIEWS.load(spark, data_dir)
    return run_attack_classifier(
        events, reviews, cutoff, new_workspace(spark, "attack-classifier")
    )


def stream_login_fail_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logins through the streaming job and return the burst alerts it emits."""
    replay = replay_table(spark, data_dir, LOGIN_EVENTS, screen_logins)
    job = StreamJob.in_workspace(spark, "live-login-bursts", replay.layout)
    live.start_burst_alerts(job, replay.feed, replay.delay)
    return job.result(alerts.ALERTS_TABLE)


def stream_login_fail_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logins through the streaming job and return the sequence alerts it emits."""
    replay = replay_table(spark, data_dir, LOGIN_EVENTS, screen_logins)
    job = StreamJob.in_workspace(spark, "live-login-sequences", replay.layout)
    live.start_sequence_alerts(job, replay.feed, replay.delay)
    return job.result(alerts.ALERTS_TABLE)


def stream_purchases_after_login_failures(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay the action and login streams to find purchases within 15 minutes after three or more failed logins."""
    action_replay = replay_table(spark, data_dir, BEHAVIOR_EVENTS, screen_actions)
    login_replay = replay_table(spark, data_dir, LOGIN_EVENTS, screen_logins)
    job = StreamJob.in_workspace(spark, "purchase-alerts", login_replay.layout)
    live.start_purchase_alerts(
        job,
        action_replay.feed,
        login_replay.feed,
        max(action_replay.delay, login_replay.delay),
    )
    return job.result(alerts.ALERTS_TABLE)


def stream_account_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logins and return each account's last successful login and the number of failures since."""
    job = StreamJob.in_workspace(spark, "account-state")
    table = start_account_state(
        job, TableReplay(spark, data_dir, LOGIN_EVENTS).deliver()
    )
    job.wait()
    return table.read()


def _load_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_logins(LOGIN_EVENTS.load(spark, data_dir)).accepted
