"""Train a classifier on analyst labels to detect attacking IPs, including slow attacks that trigger no alert rule."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log1p, max_by, struct

from tidewatch.operators.learning import fit_classifier, with_probability
from tidewatch.plans.inputs import FAIL, SUCCESS, type_is
from tidewatch.sources.sinks import materialize


def build_ip_profiles(events: DataFrame) -> DataFrame:
    """Aggregate all raw login events into per-IP counts of attempts and accounts by outcome."""
    has_failure = col("failures") > 0
    has_success = col("successes") > 0
    has_user_id = col("user_id").isNotNull()
    return (
        events.where(col("ip").isNotNull())
        .groupBy("ip", "user_id")
        .agg(
            count("*").alias("attempt_count"),
            count_if(type_is(FAIL)).alias("failures"),
            count_if(type_is(SUCCESS)).alias("successes"),
        )
        .groupBy("ip")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempt_count", "failures", "successes")
            ),
            count_if(has_user_id & has_failure).alias("accounts_failed"),
            count_if(has_user_id & has_success).alias("accounts_entered"),
            count_if(has_user_id & has_failure & ~has_success).alias(
                "accounts_never_entered"
            ),
        )
    )


def train(
    profiles: DataFrame, reviews: DataFrame, cutoff: datetime
) -> LogisticRegressionModel:
    """Fit the model using each IP's latest labeled review before ``cutoff``."""
    labels = (
        reviews.where(col("is_attack").isNotNull() & (col("reviewed_at") < lit(cutoff)))
        .groupBy("ip")
        .agg(max_by("is_attack", struct("reviewed_at", "review_id")).alias("is_attack"))
    )
    return fit_classifier(
        profiles.join(labels, "ip"), _feature_columns(), col("is_attack")
    )


def score(profiles: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Predict an ``attack_score`` between 0 and 1 for each IP."""
    return with_probability(profiles, _feature_columns(), model, "attack_score").select(
        "ip", "attempt_count", "attack_score"
    )


def run_attack_classifier(
    events: DataFrame, reviews: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on the reviews before ``cutoff``, save the model to ``<output_dir>/model`` and score every IP."""
    profiles = materialize(build_ip_profiles(events), "address-profiles")
    model = train(profiles, reviews, cutoff)
    model.write().overwrite().save(f"{output_dir}/model")
    return score(profiles, model)


def _feature_columns() -> list[Column]:
    count_cols = (
        "failures",
        "successes",
        "accounts_failed",
        "accounts_entered",
        "accounts_never_entered",
    )
    return [
        *(log1p(name) for name in count_cols),
        col("failures") / col("attempt_count"),
        col("accounts_never_entered")
        / (col("accounts_never_entered") + col("accounts_entered") + 1),
    ]
