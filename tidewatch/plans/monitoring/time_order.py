"""Measure out-of-order arrivals in sources expected to be in event-time order, to help tune watermark delays."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, lit, unix_millis

from tidewatch.functions.times import HOUR, period_start
from tidewatch.operators.disorder import with_latest_seen
from tidewatch.sources.tables import Table


def audit_time_order(sources: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows whose ``ts`` lags an earlier arrival's and report the maximum lag, per source and arrival hour."""
    labeled_dfs = (
        df.select(lit(table.name), *table.arrival_order, "ts").toDF(
            "source", "arrived_at", "row_id", "ts"
        )
        for table, df in sources.items()
    )
    lag_ms = greatest(unix_millis("latest_seen") - unix_millis("ts"), lit(0))
    return (
        with_latest_seen(
            reduce(DataFrame.union, labeled_dfs),
            ["arrived_at", "row_id"],
            feeds=["source"],
        )
        .groupBy("source", period_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            count("*").alias("row_count"),
            count_if(lag_ms > 0).alias("out_of_order_count"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )
