"""Forecast each category's views one hour ahead.

The baseline is the category's historical share of views multiplied by the average shop-wide views
for that hour of day. A regression on recent residuals then predicts a correction for the next hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    try_divide,
)

from tidewatch.functions.times import EPOCH, HOUR, to_millis, period_number
from tidewatch.operators.learning import fit_regression, with_prediction
from tidewatch.plans.inputs import get_valid_views
from tidewatch.sources.sinks import materialize

_HOURS_PER_DAY = 24

_FEATURES = ("expected", "shop_surprise", "last_hour_surprise", "last_day_surprise")


def run_view_forecast(
    events: DataFrame, cutoff: datetime, hours: int, output: str
) -> DataFrame:
    """Train on data before ``cutoff``, save the model to ``<output>/model`` and forecast ``hours`` hours.

    Each forecast is one step ahead and uses all views before the start of its hour.
    """
    first_hour = (cutoff - EPOCH) // HOUR
    series = materialize(
        _with_hourly_features(
            count_hourly_views(events, first_hour, first_hour + hours)
        ),
        "category-hours",
    )
    model = _train(series.where(col("hour") < first_hour))
    model.write().overwrite().save(f"{output}/model")

    predictions = with_prediction(
        series.where(col("hour") >= first_hour), _feature_columns(), model, "correction"
    )
    return predictions.select(
        "category_id",
        timestamp_millis(col("hour") * to_millis(HOUR)).alias("hour_start"),
        "view_count",
        greatest(col("expected") + col("correction"), lit(0.0)).alias("forecast"),
    )


def count_hourly_views(events: DataFrame, first_hour: int, stop_hour: int) -> DataFrame:
    """Return zero-filled hourly view counts up to ``stop_hour`` for each category seen before ``first_hour``.

    Past days with no views in any category are skipped, so an outlier date adds one day of zeros rather than years.
    """
    hour = col("hour")
    counts = (
        get_valid_views(events, "category_id")
        .groupBy("category_id", period_number("ts", HOUR).alias("hour"))
        .count()
    )
    counts = materialize(
        counts.withColumnRenamed("count", "view_count"), "category-views"
    )
    history = counts.where(hour < first_hour)
    # Valid timestamps span a century, which bounds the number of days collected to the driver.
    day_starts = {
        row[0]
        for row in history.select(hour - hour % _HOURS_PER_DAY).distinct().collect()
    }
    day_starts.update(
        range(first_hour - first_hour % _HOURS_PER_DAY, stop_hour, _HOURS_PER_DAY)
    )
    return (
        history.groupBy("category_id")
        .agg(F.min(hour).alias("known_since"))
        .withColumn("midnight", explode(lit(sorted(day_starts)).cast("array<bigint>")))
        .withColumn(
            "hour", explode(sequence("midnight", col("midnight") + _HOURS_PER_DAY - 1))
        )
        .where((hour >= col("known_since")) & (hour < stop_hour))
        .join(counts, ["category_id", "hour"], "left")
        .select("category_id", hour, coalesce("view_count", lit(0)).alias("view_count"))
    )


def _with_hourly_features(series: DataFrame) -> DataFrame:
    """Add features from earlier hours only. Window partitions are bounded by the number of categories or hours."""
    views = col("view_count")
    shop_views = col("shop_views")
    shop_baseline = col("usual_shop_views")
    hour_window = Window.partitionBy("hour")
    hour_of_day_window = Window.partitionBy(
        "category_id", pmod("hour", lit(_HOURS_PER_DAY))
    ).orderBy("hour")
    residual = views - col("expected")
    features = {
        "shop_surprise": col("share")
        * avg(shop_views - shop_baseline).over(_trailing_hours_window(3)),
        "last_hour_surprise": avg(residual).over(_trailing_hours_window(1)),
        "last_day_surprise": avg(residual).over(_trailing_hours_window(_HOURS_PER_DAY)),
    }
    return (
        series.withColumn("so_far", F.sum(views).over(_trailing_hours_window(None)))
        .withColumn("share", try_divide("so_far", F.sum("so_far").over(hour_window)))
        .withColumn("shop_views", F.sum(views).over(hour_window))
        .withColumn(
            "usual_shop_views",
            avg(shop_views).over(
                hour_of_day_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("expected", col("share") * shop_baseline)
        .withColumn("has_history", col("expected").isNotNull())
        .withColumns(features)
        .fillna(0.0, _FEATURES)
    )


def _trailing_hours_window(hours: int | None) -> WindowSpec:
    start = Window.unboundedPreceding if hours is None else -hours
    return Window.partitionBy("category_id").orderBy("hour").rangeBetween(start, -1)


def _train(history: DataFrame) -> LinearRegressionModel:
    # The variance of a count grows with its mean; these weights keep the busiest category from dominating the fit.
    weight = 1 / (1 + col("expected"))
    return fit_regression(
        history.where("has_history"),
        _feature_columns(),
        col("view_count") - col("expected"),
        weight,
    )


def _feature_columns() -> list[Column]:
    return [col(name) for name in _FEATURES]
