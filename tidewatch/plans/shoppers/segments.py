"""Cluster shoppers by their view, cart, favorite and purchase counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, log1p

from tidewatch.operators.learning import fit_clusters, with_prediction
from tidewatch.plans.inputs import behavior_is, screen_actions
from tidewatch.plans.shoppers.activity import COUNT_NAMES, behavior_counts
from tidewatch.sources.sinks import materialize, replace_table


def run_segmentation(events: DataFrame, output: str, segments: int = 5) -> DataFrame:
    """Assign shoppers a ``segment`` by k-means on ln(1 + count); write centroids and sizes to ``<output>/segments``."""
    actions = screen_actions(events, "user_id").accepted.where(
        behavior_is(*COUNT_NAMES)
    )
    distinct_actions = actions.select("event_id", "user_id", "behavior").distinct()
    shoppers = materialize(
        distinct_actions.groupBy("user_id").agg(*behavior_counts(*COUNT_NAMES)),
        "shoppers",
    )

    # Many shoppers have identical counts, so fit the model on distinct points weighted by frequency.
    weighted_points = materialize(
        shoppers.groupBy(*COUNT_NAMES.values()).count(), "shopper-points"
    )
    if weighted_points.isEmpty():
        assignments = shoppers.withColumn("segment", lit(0))
    else:
        model = fit_clusters(
            weighted_points, _feature_columns(), col("count"), segments
        )
        assignments = with_prediction(shoppers, _feature_columns(), model, "segment")

    centroid_cols = [
        avg(feature).alias(f"log_{name}")
        for feature, name in zip(_feature_columns(), COUNT_NAMES.values())
    ]
    replace_table(
        assignments.groupBy("segment").agg(count("*").alias("size"), *centroid_cols),
        f"{output}/segments",
    )
    return assignments


def _feature_columns() -> list[Column]:
    return [log1p(name) for name in COUNT_NAMES.values()]
