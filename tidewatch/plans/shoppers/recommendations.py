"""Personalized item recommendations for each shopper.

Uses a mixture model: a shopper either picks a category in proportion to the items they have interacted with
in it or browses the whole shop, and then picks an item there in proportion to its number of users.

The item ranking within a category is the same for all shoppers, so a shopper's best items are among
the top unseen items in the popularity rankings of their categories and in the global ranking.
Only these candidates are scored, which gives exactly the same result as scoring every item.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    mode,
    when,
)

from tidewatch.operators.ranking import top_n
from tidewatch.operators.skew import salted_join
from tidewatch.operators.timeline import RunningAggregate, Timeline
from tidewatch.plans.inputs import BUY, CART, FAVORITE, VIEW
from tidewatch.plans.shoppers.journeys import item_actions
from tidewatch.sources.sinks import materialize, replace_table

# Sentinel that cannot collide with a 32-bit category ID.
_GLOBAL_RANKING_ID = 2**32


def run_recommendations(
    events: DataFrame,
    cutoff: datetime,
    output: str,
    n: int = 10,
    global_weight: float = 8.0,
) -> DataFrame:
    """Train on data before ``cutoff`` and write the top ``n`` unseen items per user to ``<output>/lists``.

    ``global_weight`` is the weight of the global popularity prior, as a pseudo-count of items interacted with.
    """
    training_actions = item_actions(events, VIEW, CART, FAVORITE, BUY).where(
        col("ts") < lit(cutoff)
    )
    interactions = training_actions.groupBy("user_id", "item_id").agg(
        F.min("category_id").alias("category_id")
    )
    interactions = materialize(interactions, "contacts")
    rankings = materialize(_build_popularity_rankings(interactions), "charts")

    category_score = when(col("chart") == _GLOBAL_RANKING_ID, 0).otherwise(
        col("touched") * col("chart_share")
    )
    candidate_ranks = materialize(
        _find_top_unseen_ranks(interactions, rankings, n), "places"
    )
    scores = (
        salted_join(candidate_ranks, rankings, "chart", "place", by="user_id")
        .groupBy("user_id", "item_id")
        .agg(F.max(category_score + global_weight * col("shop_share")).alias("score"))
    )
    return replace_table(
        top_n(scores, "item_id", n, by="score", within=["user_id"]), f"{output}/lists"
    )


def _build_popularity_rankings(interactions: DataFrame) -> DataFrame:
    """Compute each item's zero-based rank (``place``) and share, both in its most frequent category and globally."""
    items = interactions.groupBy("item_id").agg(
        count("*").alias("users"),
        mode("category_id", deterministic=True).alias("category_id"),
    )
    ranking_id = explode(
        array_compact(array("category_id", lit(_GLOBAL_RANKING_ID)))
    ).alias("chart")
    entries = materialize(
        items.select(ranking_id, "item_id", "users", (-col("users")).alias("fewer")),
        "items",
    )
    totals = materialize(
        entries.groupBy("chart").agg(F.sum("users").alias("chart_users")),
        "chart-totals",
    )
    return (
        Timeline.of(entries, ["chart"], ["fewer", "item_id"])
        .running(place=RunningAggregate.count(lit(True)))
        .rows()
        .join(totals, "chart")
        .select(
            "chart",
            "place",
            "item_id",
            (col("users") / col("chart_users")).alias("chart_share"),
            (col("users") / interactions.count()).alias("shop_share"),
        )
    )


def _find_top_unseen_ranks(
    interactions: DataFrame, rankings: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` unseen ranks in every ranking that contains an item they have interacted with.

    The k-th unseen rank is k plus the number of seen items with at most k unseen items ranked above them.
    """
    seen_ranks = salted_join(interactions, rankings, "item_id", by="user_id").select(
        "user_id", "chart", "place"
    )
    num_unseen_above = col("place") - col("touched_ahead")
    unseen_ranks = array(*(k + count_if(num_unseen_above <= k) for k in range(n)))
    return (
        Timeline.of(seen_ranks, ["user_id", "chart"], ["place"])
        .running(touched_ahead=RunningAggregate.count(lit(True)))
        .rows()
        .groupBy("user_id", "chart")
        .agg(count("*").alias("touched"), unseen_ranks.alias("places"))
        .select("user_id", "chart", "touched", explode("places").alias("place"))
    )
