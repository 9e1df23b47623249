"""Tests for the ML jobs: holdout accuracy, absence of data leakage and valid output on edge-case input."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import at, collect_sorted_rows, collect_sql_rows
from tidewatch.plans.logins import classifier
from tidewatch.plans.logins.queries import (
    REVIEWS_HOLDOUT_START,
    login_attack_classifier,
)
from tidewatch.plans.shoppers import conversion, queries
from tidewatch.plans.shoppers.forecast import count_hourly_views, run_view_forecast
from tidewatch.plans.shoppers.queries import ACTIONS_HOLDOUT_START
from tidewatch.plans.shoppers.segments import run_segmentation
from tidewatch.sources.tables import BEHAVIOR_EVENTS, IP_REVIEWS, LOGIN_EVENTS

HOLDOUT_CUTOFF = int(ACTIONS_HOLDOUT_START.timestamp())
INTERACTION_FILTER = "behavior IN ('pv', 'cart', 'fav', 'buy')"


def area_under_curve(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


class TestAttackClassifier:
    def test_meets_auc_threshold_on_holdout_ips(self, spark, shop_tables):
        scores = dict(
            collect_sorted_rows(
                login_attack_classifier(spark, shop_tables), "ip", "attack_score"
            )
        )
        reviews = pd.read_parquet(f"{shop_tables}/ip_reviews.parquet").dropna()
        reviews_by_ip = (
            reviews[reviews.ip.isin(scores)]
            .sort_values(["reviewed_at", "review_id"])
            .groupby("ip")
        )
        holdout_labels = reviews_by_ip.is_attack.last()[
            reviews_by_ip.reviewed_at.min() >= REVIEWS_HOLDOUT_START
        ].astype(bool)
        assert (
            area_under_curve(
                holdout_labels, [scores[ip] for ip in holdout_labels.index]
            )
            >= 0.8
        )

    def test_saved_model_ignores_holdout_reviews(self, spark, shop_tables, tmp_path):
        events_df = LOGIN_EVENTS.load(spark, shop_tables)
        reviews_df = IP_REVIEWS.load(spark, shop_tables)
        flipped_label = col("is_attack") != (
            col("reviewed_at") >= lit(REVIEWS_HOLDOUT_START)
        )
        relabeled_df = reviews_df.withColumn("is_attack", flipped_label)
        classifier.run_attack_classifier(
            events_df, relabeled_df, REVIEWS_HOLDOUT_START, str(tmp_path)
        )

        model = LogisticRegressionModel.load(f"{tmp_path}/model")
        scored_df = classifier.score(classifier.build_ip_profiles(events_df), model)

        expected = dict(
            collect_sorted_rows(
                login_attack_classifier(spark, shop_tables), "ip", "attack_score"
            )
        )
        assert dict(
            collect_sorted_rows(scored_df, "ip", "attack_score")
        ) == pytest.approx(expected)

    def test_scores_every_ip_in_edge_case_data(self, spark, odd_tables):
        scored_rows = collect_sorted_rows(login_attack_classifier(spark, odd_tables))
        attempts = pd.read_parquet(
            f"{odd_tables}/login_events.parquet"
        ).ip.value_counts()
        assert {ip: count for ip, count, _ in scored_rows} == attempts.to_dict()
        assert all(0 <= score <= 1 for *_, score in scored_rows)


class TestCartConversion:
    def test_returns_label_and_probability_for_each_holdout_cart(
        self, spark, tables, shop_tables
    ):
        ids, labels, probabilities = zip(
            *collect_sorted_rows(queries.cart_conversion_model(spark, tables))
        )
        holdout_carts_sql = f"SELECT event_id, status = 'bought' FROM defined WHERE epoch(cart_ts) >= {HOLDOUT_CUTOFF}"
        assert list(zip(ids, labels)) == collect_sql_rows(
            tables, "cart_abandonment", holdout_carts_sql
        )
        assert all(0 <= probability <= 1 for probability in probabilities)
        if tables == shop_tables:
            assert area_under_curve(labels, probabilities) >= 0.65
            assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.08

    def test_future_and_simultaneous_events_do_not_leak_into_predictions(
        self, spark, shop_tables, tmp_path
    ):
        events_df = BEHAVIOR_EVENTS.load(spark, shop_tables)
        as_of_time = HOLDOUT_CUTOFF + 86400
        cart = [(-1, 1, 1, 1, "cart", as_of_time)]
        purchase = [(-2, 1, 1, 1, "buy", as_of_time)]
        truncated_df = events_df.where(col("event_time") < as_of_time).union(
            BEHAVIOR_EVENTS.from_records(spark, cart)
        )
        full_df = events_df.union(BEHAVIOR_EVENTS.from_records(spark, cart + purchase))

        truncated_scores = conversion.run_conversion_model(
            truncated_df, ACTIONS_HOLDOUT_START, f"{tmp_path}/early"
        )
        full_scores = conversion.run_conversion_model(
            full_df, ACTIONS_HOLDOUT_START, f"{tmp_path}/late"
        )

        truncated_scores, full_scores = (
            dict(collect_sorted_rows(df, "event_id", "buy_probability"))
            for df in (truncated_scores, full_scores)
        )
        assert -1 in truncated_scores and truncated_scores == pytest.approx(
            {cart_id: full_scores[cart_id] for cart_id in truncated_scores}
        )
        assert LogisticRegressionModel.load(f"{tmp_path}/early/model").numClasses == 2


class TestViewForecast:
    def test_covers_each_known_category_and_hour(self, spark, tables, shop_tables):
        hourly_sql = "SELECT category_id, t // 3600 * 3600, count(*) FROM defined WHERE behavior = 'pv' GROUP BY ALL"
        views = Counter(
            {
                (category, at(hour, 0)): n
                for category, hour, n in collect_sql_rows(
                    tables, "valid_actions", hourly_sql
                )
            }
        )
        known_categories = sorted(
            {
                category
                for category, hour in views
                if category is not None and hour < at(0, HOLDOUT_CUTOFF)
            }
        )
        grid = [
            (category, at(3600 * hour, HOLDOUT_CUTOFF))
            for category in known_categories
            for hour in range(72)
        ]

        forecasts = collect_sorted_rows(queries.category_view_forecast(spark, tables))

        assert [row[:3] for row in forecasts] == [(*key, views[key]) for key in grid]
        assert all(0 <= forecast < math.inf for *_, forecast in forecasts)
        if tables == shop_tables:
            naive_error = sum(
                abs(actual - views[c, hour - timedelta(days=1)])
                for c, hour, actual, _ in forecasts
            )
            assert (
                sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
                <= 0.9 * naive_error
            )
            assert sum(row[3] for row in forecasts) == pytest.approx(
                sum(row[2] for row in forecasts), rel=0.25
            )

    def test_hourly_forecast_uses_only_earlier_views(
        self, spark, shop_tables, tmp_path
    ):
        events_df = BEHAVIOR_EVENTS.load(spark, shop_tables)
        truncated_df = events_df.where(col("event_time") < HOLDOUT_CUTOFF + 29 * 3600)

        truncated_forecasts, full_forecasts = (
            collect_sorted_rows(
                run_view_forecast(df, ACTIONS_HOLDOUT_START, 30, str(tmp_path))
            )
            for df in (truncated_df, events_df)
        )

        assert [row[3] for row in truncated_forecasts] == pytest.approx(
            [row[3] for row in full_forecasts]
        )
        assert LinearRegressionModel.load(f"{tmp_path}/model").numFeatures > 0

    def test_series_covers_long_history_but_skips_gap_after_outlier_date(self, spark):
        first_hour = HOLDOUT_CUTOFF // 3600
        history_hours = 200 * 24
        times = [
            HOLDOUT_CUTOFF - 3600 * hours_ago
            for hours_ago in (*range(1, history_hours + 1), 9000 * 24)
        ]
        events_df = BEHAVIOR_EVENTS.from_records(
            spark, [(n, 1, 1, 1, "pv", time) for n, time in enumerate(times)]
        )
        series_df = count_hourly_views(events_df, first_hour, first_hour + 5)
        assert tuple(series_df.agg(F.count("*"), F.sum("view_count")).first()) == (
            24 + history_hours + 5,
            history_hours + 1,
        )


class TestRecommendations:
    @staticmethod
    def contacts(data_dir, time_filter):
        statement = f"SELECT user_id, item_id, min(category_id) FROM defined WHERE {INTERACTION_FILTER} AND {time_filter} GROUP BY ALL"
        return collect_sql_rows(data_dir, "item_actions", statement)

    def test_matches_brute_force_scoring(self, spark, tables):
        interactions = self.contacts(tables, f"t < {HOLDOUT_CUTOFF}")
        item_popularity = Counter()
        items_by_user = defaultdict(set)
        categories_by_item = defaultdict(Counter)
        for user, item, category in interactions:
            item_popularity[item] += 1
            items_by_user[user].add(item)
            categories_by_item[item].update([] if category is None else [category])
        primary_category = {
            item: min(counts, key=lambda c: (-counts[c], c), default=None)
            for item, counts in categories_by_item.items()
        }
        category_totals = Counter(primary_category[item] for _, item, _ in interactions)

        expected = []
        for user, items in items_by_user.items():
            affinity = Counter(
                primary_category[item]
                for item in items
                if primary_category[item] is not None
            )
            scores = {
                item: affinity[primary_category[item]]
                * (count / category_totals[primary_category[item]])
                + 8 * (count / len(interactions))
                for item, count in item_popularity.items()
                if item not in items
            }
            top_items = sorted(scores, key=lambda item: (-scores[item], item))[:10]
            expected += [
                (user, rank, item, scores[item])
                for rank, item in enumerate(top_items, 1)
            ]

        assert collect_sorted_rows(
            queries.item_recommendations(spark, tables)
        ) == sorted(expected)

    def test_outperforms_popularity_baseline(self, spark, shop_tables):
        train_pairs, holdout_pairs = (
            {row[:2] for row in self.contacts(shop_tables, f"t {op} {HOLDOUT_CUTOFF}")}
            for op in ("<", ">=")
        )
        item_popularity = Counter(item for _, item in train_pairs)
        ranked_items = sorted(
            item_popularity, key=lambda item: (-item_popularity[item], item)
        )
        baseline_pairs = {
            (user, item)
            for user in {user for user, _ in train_pairs}
            for item in [
                item for item in ranked_items if (user, item) not in train_pairs
            ][:10]
        }
        recommended_pairs = set(
            collect_sorted_rows(
                queries.item_recommendations(spark, shop_tables), "user_id", "item_id"
            )
        )
        assert len(recommended_pairs & holdout_pairs) >= 1.5 * len(
            baseline_pairs & holdout_pairs
        )


class TestSegments:
    COUNTS = f"""
        SELECT user_id, count_if(behavior = 'pv'), count_if(behavior = 'cart'), count_if(behavior = 'fav'),
            count_if(behavior = 'buy')
        FROM (SELECT DISTINCT * FROM defined WHERE user_id IS NOT NULL AND {INTERACTION_FILTER})
        GROUP BY user_id"""

    def test_clusters_are_compact_and_converged(self, spark, shop_tables):
        shoppers = np.array(
            collect_sorted_rows(queries.shopper_segments(spark, shop_tables))
        )
        points = np.log1p(shoppers[:, 1:5])
        segments = shoppers[:, 5]
        activity_quintiles = np.array_split(
            np.lexsort((shoppers[:, 0], shoppers[:, 1:5].sum(axis=1))), 5
        )

        assert [tuple(row) for row in shoppers[:, :5]] == collect_sql_rows(
            shop_tables, "valid_actions", self.COUNTS
        )
        assert set(segments) == set(range(5))
        squared_distances = np.array(
            [
                ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in range(5)
            ]
        )
        assert (squared_distances.argmin(axis=0) == segments).mean() >= 0.99
        baseline_sse = sum(
            ((points[quintile] - points[quintile].mean(axis=0)) ** 2).sum()
            for quintile in activity_quintiles
        )
        assert (
            squared_distances[segments, np.arange(len(points))].sum()
            < 0.9 * baseline_sse
        )

    def test_centers_and_sizes_are_stored(self, spark, tmp_path):
        actions = [(1, "pv"), (2, "pv"), (3, "buy"), (3, "buy"), (3, "buy")]
        records = [
            (event_id, user, 1, 1, behavior, HOLDOUT_CUTOFF)
            for event_id, (user, behavior) in enumerate(actions)
        ]
        run_segmentation(
            BEHAVIOR_EVENTS.from_records(spark, records), str(tmp_path), segments=2
        )
        centers = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/segments").drop("segment")
        )
        assert np.allclose(
            centers, [(1, 0, 0, 0, math.log(4)), (2, math.log(2), 0, 0, 0)]
        )

    def test_assigns_every_shopper_in_edge_case_data(self, spark, odd_tables):
        shoppers = collect_sorted_rows(queries.shopper_segments(spark, odd_tables))
        assert [row[:5] for row in shoppers] == collect_sql_rows(
            odd_tables, "valid_actions", self.COUNTS
        )
        assert {row[5] for row in shoppers} <= set(range(5))
