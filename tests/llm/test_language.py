"""Tests for language identification."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tidewatch.llm.language import (
    LanguageFilters,
    identify_languages,
    fit_language_filters,
)
from tidewatch.llm.queries import language_id
from tidewatch.llm.words import TokenizedTexts

# Synthetic languages with overlapping alphabets; there are enough to require a multi-byte bitmask.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöüжщ漢字"[3 * n : 3 * n + 6] for n in range(10)
}


def random_text_from_alphabet(alphabet, seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def create_examples_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string").coalesce(2)
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (random_text_from_alphabet(alphabet, seed), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(10)
    ]
    return fit_language_filters(
        create_examples_df(
            spark, [*rows, (None, "none"), ("123", "digits"), ("abc", None), *rows[:3]]
        )
    )


def test_held_out_accuracy(spark, shop_tables):
    labeled_df = spark.read.parquet(f"{shop_tables}/documents.parquet")
    held_out_df = (
        language_id(spark, shop_tables).where("held_out").join(labeled_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), avg((col("lang") == col("lang_pred")).cast("int"))
    ).first()
    assert 150 < count < 250 and accuracy > 0.97


def test_classifies_unseen_texts_using_all_words(spark, filters):
    rows = [
        (n, random_text_from_alphabet(alphabet, "new").upper())
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    rows.append(
        (
            17,
            random_text_from_alphabet(ALPHABETS["l0"], 1, 5000)
            + " "
            + random_text_from_alphabet(ALPHABETS["l7"], 2, 50_000),
        )
    )
    predictions = identify_languages(documents(spark, rows), filters).collect()
    assert filters.languages == tuple(ALPHABETS)
    assert all(
        row.lang_pred == f"l{row.doc_id % 10}" and 0.3 < row.score <= 1
        for row in predictions
    )


def test_handles_edge_case_rows(spark, filters):
    rows = [*edge_case_rows(), (1, "12 ?!"), (2, "אבג")]
    predictions = identify_languages(documents(spark, rows), filters).collect()
    has_letters = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert row_multiset(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == row_multiset(has_letters)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_handles_empty_tables(spark, filters):
    assert identify_languages(documents(spark, []), filters).isEmpty()
    untrained_filters = fit_language_filters(create_examples_df(spark, []))
    assert row_multiset(
        identify_languages(documents(spark, [(1, "word")]), untrained_filters)
    ) == row_multiset([(1, "und", 0.0)])


def test_scores_are_corrected_for_false_positive_rate():
    random_bits = np.random.default_rng(0).integers(0, 2, (1 << 16, 1), np.uint8)
    noise_filters = LanguageFilters(("noise",), random_bits, np.array([0.25]))
    assert (
        noise_filters.shares(
            TokenizedTexts.of(
                pa.array(
                    [random_text_from_alphabet("abcdefghijklmnopqrstuvwxyz", 0, 5000)]
                )
            )
        )[0, 0]
        < 0.03
    )
