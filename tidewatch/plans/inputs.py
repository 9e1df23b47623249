"""Validation rules for each input feed. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidewatch.functions.lines import AccessLogFormat, BehaviorFormat, decode_utf8
from tidewatch.functions.times import TimeUnit
from tidewatch.operators.screening import (
    ValidationResult,
    ValidatedLines,
    validate_events,
    validate_lines,
)

# Event type values used by the input feeds.
VIEW = "pv"
CART = "cart"
FAVORITE = "fav"
BUY = "buy"
GET = "GET"
SUCCESS, FAIL = "success", "fail"
CREATE, PAY = "create", "pay"


def behavior_is(*behaviors: str) -> Column:
    return col("behavior").isin(*behaviors)


def type_is(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def is_get_request() -> Column:
    return col("method") == GET


def validate_behavior_lines(lines: DataFrame) -> ValidatedLines:
    """Validate behavior lines and parse them into ``user_id, item_id, category_id, behavior, ts``."""
    return validate_lines(lines, BehaviorFormat())


def screen_messages(messages: DataFrame) -> ValidationResult:
    """Validate each message's ``payload`` as a behavior line. Rejected messages keep their raw bytes."""
    result = validate_behavior_lines(
        messages.withColumn("line_text", decode_utf8(col("payload")))
    )
    return ValidationResult(
        result.accepted.drop("payload"),
        result.rejected.drop("line_text"),
        result.source,
    )


def screen_access_lines(lines: DataFrame, zone: str = "UTC") -> ValidatedLines:
    """Validate access log lines written in time zone ``zone`` and parse them into ``ip, user_id, ts, method, url``."""
    return validate_lines(lines, AccessLogFormat(zone))


def screen_actions(events: DataFrame, *required: str) -> ValidationResult:
    """Validate that typed behavior events have a valid timestamp and no nulls in the ``required`` columns."""
    return validate_events(events, TimeUnit.SECONDS, *required)


def screen_logins(
    events: DataFrame, unit: TimeUnit = TimeUnit.MILLISECONDS
) -> ValidationResult:
    """Validate that login attempts have a ``user_id`` and a valid timestamp."""
    return validate_events(events, unit, "user_id")


def screen_orders(events: DataFrame) -> ValidationResult:
    """Validate that order events have an ``order_id`` and a valid timestamp."""
    return validate_events(events, TimeUnit.SECONDS, "order_id")


def get_valid_views(events: DataFrame, *required: str) -> DataFrame:
    """Return the valid page views from typed behavior events."""
    return screen_actions(events, *required).accepted.where(behavior_is(VIEW))
