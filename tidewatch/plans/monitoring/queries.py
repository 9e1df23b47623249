"""Entry points that run the monitoring jobs on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions.times import TimeUnit
from tidewatch.operators.screening import validate_events
from tidewatch.plans.inputs import validate_behavior_lines
from tidewatch.plans.monitoring.overview import run_overview
from tidewatch.plans.monitoring.time_order import audit_time_order
from tidewatch.sources.folders import new_workspace
from tidewatch.sources.tables import (
    ACCESS_LINES,
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    LOGIN_EVENTS,
    ORDER_EVENTS,
)


def hourly_monitoring_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top item, top URL, login alert counts and order timeout count for each hour."""
    source_dfs = (
        table.load(spark, data_dir)
        for table in (BEHAVIOR_EVENTS, ACCESS_LINES, LOGIN_EVENTS, ORDER_EVENTS)
    )
    return run_overview(*source_dfs, output or new_workspace(spark, "overview"))


def event_time_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly out-of-order metrics for behavior lines, login events and order events."""
    validation_results = {
        BEHAVIOR_LINES: validate_behavior_lines(BEHAVIOR_LINES.load(spark, data_dir)),
        LOGIN_EVENTS: validate_events(
            LOGIN_EVENTS.load(spark, data_dir), TimeUnit.MILLISECONDS
        ),
        ORDER_EVENTS: validate_events(
            ORDER_EVENTS.load(spark, data_dir), TimeUnit.SECONDS
        ),
    }
    return audit_time_order(
        {table: result.accepted for table, result in validation_results.items()}
    )
