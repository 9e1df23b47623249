"""Detect purchases that follow repeated login failures, which may indicate a guessed password."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidewatch.functions.times import MINUTE
from tidewatch.operators.patterns import find_preceded_events
from tidewatch.plans.inputs import BUY, FAIL, behavior_is, type_is

LOOKBACK = 15 * MINUTE
MIN_FAILURES = 3


def purchase_alerts(
    actions: DataFrame,
    logins: DataFrame,
    lookback: timedelta = LOOKBACK,
    min_failures: int = MIN_FAILURES,
) -> DataFrame:
    """Find purchases in validated actions that occur less than ``lookback`` after ``min_failures`` failed logins."""
    combined_events = union_with_failures(
        actions.where(behavior_is(BUY)), logins.where(type_is(FAIL))
    )
    return as_purchase_alerts(
        find_preceded_events(
            combined_events, "user_id", col("is_failure"), lookback, min_failures
        )
    )


def union_with_failures(purchases: DataFrame, failures: DataFrame) -> DataFrame:
    """Union purchases and login failures into one batch or streaming DataFrame to avoid a join."""
    return purchases.select(
        "user_id", "ts", "event_id", "item_id", lit(False).alias("is_failure")
    ).unionByName(
        failures.select("user_id", "ts", "event_id", lit(True).alias("is_failure")),
        allowMissingColumns=True,
    )


def as_purchase_alerts(flagged_purchases: DataFrame) -> DataFrame:
    """Project flagged purchases from the batch or streaming operator to the alert table schema."""
    column_mapping = {
        "ts": "buy_ts",
        "sign_count": "fail_count",
        "last_sign_ts": "last_fail_ts",
    }
    return flagged_purchases.select(
        "event_id", "user_id", "item_id", *column_mapping
    ).withColumnsRenamed(column_mapping)
