"""Predict at add-to-cart time whether the item will be purchased within the conversion window."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tidewatch.operators.learning import fit_classifier, with_probability
from tidewatch.operators.sizing import repartition_by_keys, estimate_task_count
from tidewatch.operators.timeline import RunningAggregate, Timeline
from tidewatch.plans.inputs import BUY, CART, VIEW, behavior_is
from tidewatch.plans.shoppers.journeys import (
    CART_LIMIT,
    label_cart_outcomes,
    item_actions,
)
from tidewatch.sources.sinks import materialize

# Smoothing weight per scope: the number of cart events after which observed history outweighs the 50% prior.
_SMOOTHING_WEIGHTS = {"user": 3, "item": 10, "category": 10}
_PAIR_SCOPE = "pair"


def build_cart_features(events: DataFrame, limit: timedelta = CART_LIMIT) -> DataFrame:
    """Return each cart event with its ``bought`` label and counts of strictly earlier events."""
    bought = col("buy_ts").isNotNull().alias("bought")
    outcomes = label_cart_outcomes(events, limit).select("event_id", "cart_ts", bought)
    return repartition_by_keys(
        outcomes, ["event_id"], estimate_task_count(events)
    ).join(_compute_history_counts(events), "event_id")


def train(
    carts: DataFrame, cutoff: datetime, limit: timedelta = CART_LIMIT
) -> LogisticRegressionModel:
    """Fit the model on the cart events whose outcome was known by ``cutoff``."""
    return fit_classifier(
        carts.where(col("cart_ts") <= lit(cutoff - limit)),
        _feature_columns(),
        col("bought"),
    )


def score(carts: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return the predicted ``buy_probability`` and actual outcome of each cart event."""
    scored = with_probability(carts, _feature_columns(), model, "buy_probability")
    return scored.select("event_id", "bought", "buy_probability")


def run_conversion_model(events: DataFrame, cutoff: datetime, output: str) -> DataFrame:
    """Train on data before ``cutoff``, save the model to ``<output>/model`` and score cart events from then on."""
    carts = materialize(build_cart_features(events), "carts")
    model = train(carts, cutoff)
    model.write().overwrite().save(f"{output}/model")
    return score(carts.where(col("cart_ts") >= lit(cutoff)), model)


def _compute_history_counts(events: DataFrame) -> DataFrame:
    """For each cart event, count prior carts and purchases in each scope, and the user's prior views of the item.

    The user, item, category and user-item histories share one timeline, keyed by scope. Each cart appears twice:
    as a point-in-time lookup row sorted before all events in the same second, and as an event for later carts to count.
    """

    def build_scope_key(scope: str, entity_col: str, item: Column) -> Column:
        return struct(
            lit(scope).alias("scope"),
            col(entity_col).cast("bigint").alias("owner"),
            item.alias("item"),
        )

    scope_keys = [
        build_scope_key(scope, f"{scope}_id", lit(0)) for scope in _SMOOTHING_WEIGHTS
    ]
    scope_keys.append(build_scope_key(_PAIR_SCOPE, "user_id", col("item_id")))
    is_event_flags = when(behavior_is(CART), array(lit(False), lit(True))).otherwise(
        array(lit(True))
    )
    scoped_events = (
        item_actions(events, VIEW, CART, BUY)
        .select("event_id", "ts", "behavior", inline(array(*scope_keys)))
        .where(
            col("owner").isNotNull()
            & (~behavior_is(VIEW) | (col("scope") == _PAIR_SCOPE))
        )
        .withColumn("is_event", explode(is_event_flags))
    )
    metrics = {"views": VIEW, "carts": CART, "buys": BUY}

    def pivot_count(scope: str, metric: str) -> Column:
        return F.max(when(col("scope") == scope, col(metric)).otherwise(0)).alias(
            f"{scope}_{metric}"
        )

    conversion_counts = [
        pivot_count(scope, metric)
        for scope in (*_SMOOTHING_WEIGHTS, _PAIR_SCOPE)
        for metric in ("carts", "buys")
    ]
    history_counts = (
        Timeline.of(
            scoped_events, ["scope", "owner", "item"], ["ts", "is_event", "event_id"]
        )
        .distinct()
        .running(
            **{
                metric: RunningAggregate.count(col("is_event") & behavior_is(behavior))
                for metric, behavior in metrics.items()
            }
        )
        .rows()
        .where(~col("is_event"))
    )
    return (
        repartition_by_keys(history_counts, ["event_id"], estimate_task_count(events))
        .groupBy("event_id")
        .agg(pivot_count(_PAIR_SCOPE, "views"), *conversion_counts)
    )


def _feature_columns() -> list[Column]:
    def log_conversion_lift(scope: str, prior_weight: int) -> Column:
        return log(
            (col(f"{scope}_buys") + prior_weight / 2)
            / (col(f"{scope}_carts") + prior_weight)
            * 2
        )

    return [
        *(
            log_conversion_lift(scope, prior_weight)
            for scope, prior_weight in _SMOOTHING_WEIGHTS.items()
        ),
        log1p(least("pair_views", lit(3))),
        log1p("pair_views"),
        log1p("pair_carts"),
        log1p("pair_buys"),
    ]
