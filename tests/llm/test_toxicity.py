"""Tests for toxicity scoring and the underlying boosted trees. The insults used here are made-up words."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tidewatch.llm.boosting import fit_calibrated, fit_isotonic
from tidewatch.llm.queries import toxicity
from tidewatch.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where one word is always toxic and another is toxic only when directed at the reader."""
    phrases = [
        "snorglet",
        "you grimbat",
        "the grimbat is far away from you",
        "thank you",
        "",
        "",
        "",
        "",
    ]
    rows = [
        (n, f"{random_text(n, 5 + n % 30)} {phrases[n % 8]} {random_text(-n, 10)}")
        for n in range(640)
    ]
    label_rows = [(n, int(n % 8 < 2)) for n in range(640)] + [
        (0, 0),
        (None, 1),
        (9000, 0),
        (9001, None),
        (9100, 0),
    ]
    return fit_toxicity_model(
        documents(spark, rows + edge_case_rows()), labels(spark, label_rows)
    )


@pytest.mark.parametrize(("size", "least_f1"), [("sf0.01", 0.85), ("sf0.1", 0.95)])
def test_holdout_f1_exceeds_minimum(spark, shop_tables, size, least_f1):
    data_dir = str(Path(shop_tables).with_name(size))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    confusion = row_multiset(
        toxicity(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .select("toxic", "predicted")
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > least_f1
    )


def test_drops_obfuscated_and_directed_insults(spark, model):
    phrases = [
        "SNORGLET!!",
        "sn0rg.l3t",
        "you grimbat",
        "the grimbat is far away from you",
        "thank you",
    ]
    docs_df = documents(
        spark,
        [
            (n, f"{random_text('a', 15)} {phrase} {random_text('b', 10)}")
            for n, phrase in enumerate(phrases)
        ],
    )
    assert row_multiset(drop_toxic(docs_df, model)) == row_multiset(
        docs_df.where("doc_id >= 3")
    )


def test_detects_toxic_stem_despite_mentions_in_long_clean_documents(spark):
    rows = [
        (n, f"{random_text(n, 20)} {'snor' if n < 16 else 'pend'}{random_text(-n, 1)}")
        for n in range(80)
    ]
    rows += [(n, f"{random_text(n, 50)} " * 100 + "snorglet") for n in range(80, 200)]
    fitted_model = fit_toxicity_model(
        documents(spark, rows), labels(spark, [(n, int(n < 16)) for n in range(200)])
    )
    endings = ["snorglet", "snorgish", "pendulum"]
    docs_df = documents(
        spark,
        [(n, f"{random_text('new', 20)} {ending}") for n, ending in enumerate(endings)],
    )
    assert row_multiset(drop_toxic(docs_df, fitted_model)) == row_multiset(
        docs_df.where("doc_id = 2")
    )


def test_edge_case_rows_get_low_scores(spark, model):
    scores = score_toxicity(documents(spark, edge_case_rows()), model).collect()
    assert row_multiset(
        (row.doc_id, 0 <= row.score < 0.3) for row in scores
    ) == row_multiset((row[0], True) for row in edge_case_rows())
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_without_toxic_examples_all_scores_are_zero(spark, known):
    docs_df = documents(spark, [(1, "fine"), (2, "snorglet")])
    assert row_multiset(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels(spark, known)))
    ) == row_multiset([(1, 0.0), (2, 0.0)])


def test_trees_learn_feature_interaction_and_are_calibrated(spark):
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 3))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.2)
    trees, calibration = fit_calibrated(
        features[:8000], (rng.random(12_000) < true_probs)[:8000], np.arange(8000) % 3
    )
    assert (
        np.abs(
            calibration.probability(trees.margins(features[8000:])) - true_probs[8000:]
        ).mean()
        < 0.04
    )
    assert calibration.probability(calibration.threshold(0.5)) == pytest.approx(0.5)

    features_df = spark.createDataFrame(
        [(row,) for row in features[:50].tolist()], "x array<double>"
    )
    spark_margins = [
        row[0] for row in features_df.select(trees.margin(col("x"))).collect()
    ]
    assert spark_margins == pytest.approx(trees.margins(features[:50]))


@settings(max_examples=100)
@given(st.lists(st.booleans(), min_size=1, max_size=12))
def test_isotonic_fit_matches_max_min_formula(outcomes):
    count = len(outcomes)
    margins = np.arange(len(outcomes), dtype=float)
    expected = [
        max(
            min(np.mean(outcomes[start : end + 1]) for end in range(i, count))
            for start in range(i + 1)
        )
        for i in range(count)
    ]
    assert fit_isotonic(margins, np.array(outcomes)).probability(
        margins
    ) == pytest.approx(expected)
