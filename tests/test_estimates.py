"""Tests that approximate results stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit, timestamp_seconds, when

from tests.support import START_EPOCH_SECONDS, at, collect_sorted_rows, collect_sql_rows
from tidewatch.plans.items.queries import stream_approx_window_viewers
from tidewatch.plans.orders.queries import approx_payment_delay_quantiles
from tidewatch.plans.shoppers.activity import estimate_reach, write_viewer_sketches
from tidewatch.plans.shoppers.queries import approx_category_weekly_reach
from tidewatch.plans.traffic.queries import approx_heavy_urls
from tidewatch.plans.traffic.ranking import estimate_heavy_urls


def is_close(estimate, true):
    return abs(estimate - true) <= max(0.05 * true, 2)


def test_heavy_hitter_urls_within_error_bounds(spark, tables):
    exact = {
        (hour, url): count
        for hour, url, count in collect_sql_rows(tables, "exact_hourly_url_counts")
    }
    totals = Counter()
    for (hour, _), count in exact.items():
        totals[hour] += count

    heavy_hitters = collect_sorted_rows(approx_heavy_urls(spark, tables))

    assert {row[:2] for row in heavy_hitters} >= {
        key for key, count in exact.items() if count >= 0.01 * totals[key[0]]
    }
    for hour, url, estimate, total in heavy_hitters:
        assert total == totals[hour]
        assert exact[hour, url] >= 0.005 * total
        assert abs(estimate - exact[hour, url]) <= 0.0025 * total


def test_finds_heavy_hitters_when_url_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    url = (
        when(row_id % 100 == 0, "/heavy")
        .when(row_id % 250 == 1, "/light")
        .otherwise(row_id.cast("string"))
    )
    columns = {
        "url": url,
        "method": lit("GET"),
        "ts": timestamp_seconds(lit(START_EPOCH_SECONDS)),
    }
    log_df = spark.range(400_000).withColumns(columns)

    ((_, heavy_url, estimate, total),) = collect_sorted_rows(
        estimate_heavy_urls(log_df)
    )

    assert (heavy_url, total) == ("/heavy", 400_000)
    assert abs(estimate - 4000) <= 1000


def test_weekly_reach_within_error_bounds(spark, tables):
    estimates = collect_sorted_rows(approx_category_weekly_reach(spark, tables))
    exact = collect_sql_rows(tables, "exact_weekly_reach")
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert all(
        is_close(actual[2], expected[2]) and is_close(actual[3], expected[3])
        for actual, expected in zip(estimates, exact)
    )


def test_merged_daily_sketches_count_returning_viewers_once(spark, tmp_path):
    def build_views(day, first_user_id):
        return spark.range(first_user_id, first_user_id + 100_000).selectExpr(
            "id AS user_id",
            "1 AS category_id",
            "'pv' AS behavior",
            f"{START_EPOCH_SECONDS + 86400 * day}L AS event_time",
        )

    for day, first_user_id in [(0, 0), (6, 50_000), (7, 100_000)]:
        sketches = write_viewer_sketches(build_views(day, first_user_id), str(tmp_path))

    weekly_viewers = [
        viewers
        for _, viewers in collect_sorted_rows(
            estimate_reach(sketches), "event_date", "week_viewers"
        )
    ]
    assert len(weekly_viewers) == 3 and all(
        map(is_close, weekly_viewers, [100_000, 150_000, 150_000])
    )


def test_streaming_window_viewers_within_error_bounds(spark, tables):
    estimates = collect_sorted_rows(stream_approx_window_viewers(spark, tables))
    exact = collect_sql_rows(tables, "exact_window_viewers")
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert all(
        is_close(actual[2], expected[2]) for actual, expected in zip(estimates, exact)
    )


def test_payment_delay_quantiles_within_error_bounds(spark, tables):
    delays = defaultdict(list)
    for delay, created_at in collect_sql_rows(
        tables, "payment_delays", "SELECT delay, t FROM defined WHERE delay IS NOT NULL"
    ):
        delays[at(created_at, start=0).date()].append(delay)

    daily_quantiles = collect_sorted_rows(approx_payment_delay_quantiles(spark, tables))

    assert {day: count for day, count, *_ in daily_quantiles} == {
        day: len(values) for day, values in delays.items()
    }
    for day, count, *estimates in daily_quantiles:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert delays[day][min_rank - 1] <= estimate <= delays[day][max_rank - 1]
