"""Tests for substring deduplication and the underlying count-min sketch."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    row_multiset,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tidewatch.llm.countmin import BLOCK_BYTES, DocumentBlocks
from tidewatch.llm.substrings import remove_repeated_passages
from tidewatch.llm.words import TokenizedTexts
from tidewatch.session import session_settings


def brute_force(rows, window):
    tokenized_rows = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]

    def iter_ngrams(doc_id, words):
        for start in range(len(words) - window + 1):
            yield tuple(words[start : start + window]), (
                doc_id is None,
                doc_id or 0,
                start,
            )

    first_seen = {}
    for row in tokenized_rows:
        for ngram, position in iter_ngrams(*row):
            first_seen[ngram] = min(first_seen.get(ngram, position), position)
    for doc_id, words in tokenized_rows:
        starts = [
            position[-1]
            for ngram, position in iter_ngrams(doc_id, words)
            if first_seen[ngram] < position
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def test_deduplication_requires_full_window_match(spark):
    rows = [
        (2, "a b c d x"),
        (1, "a\tb\nc d"),
        (3, "y b c y"),
        (4, "A b c"),
        (5, "k k k k"),
    ]
    assert row_multiset(
        remove_repeated_passages(documents(spark, rows), window=3)
    ) == row_multiset(
        [
            (1, 4, 0, "a b c d"),
            (2, 5, 4, "x"),
            (3, 4, 0, "y b c y"),
            (4, 3, 0, "A b c"),
            (5, 4, 3, "k"),
        ]
    )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(1, 1 << 20), (20, 1 << 20), (20, 5000)]
)
def test_matches_brute_force(spark, window, block_bytes):
    passage = random_text("passage", 55)
    rows = [
        (
            50 - n,
            f"{random_text(n, n)} {replace_random_words(passage, n, n % 3)} {random_text(-n, 25, 2)}",
        )
        for n in range(90)
    ]
    rows += [
        *edge_case_rows(),
        (None, passage),
        (7000, f"{random_text('echo', 21)} " * 5),
    ]
    with session_settings(spark, {BLOCK_BYTES: str(block_bytes)}):
        assert row_multiset(
            remove_repeated_passages(documents(spark, rows), window)
        ) == row_multiset(brute_force(rows, window))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_tables_and_texts(spark, rows):
    assert row_multiset(
        remove_repeated_passages(documents(spark, rows))
    ) == row_multiset(brute_force(rows, 20))


def test_heavily_duplicated_rows_are_collapsed_in_blocks_and_restored_in_output(spark):
    text = random_text("flood", 50)
    rows = [(2, text)] * 20_001 + [(3, text), (None, None), (None, None)]
    assert DocumentBlocks.of(documents(spark, rows)).rows.count() == 3
    assert row_multiset(
        remove_repeated_passages(documents(spark, rows))
    ) == row_multiset(brute_force(rows, 20))


def test_texts_are_shuffled_once(spark, shop_tables):
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(f"{shop_tables}/documents.parquet")
    )
    deduplicated_df.collect()
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_sketch_never_underestimates_and_rarely_overcounts_singletons(spark):
    rows = [(n, random_text(n, 200, 100_000)) for n in range(100)]
    blocks = DocumentBlocks.of(documents(spark, rows))
    sharding = blocks.sharding

    def estimate_word_counts(block, sketch_counts):
        words = TokenizedTexts.of(block["text"])
        estimates = sharding.estimates(words.hashes(), sketch_counts).astype(np.int64)
        return pa.table(
            {"word": words.vocabulary.take(words.codes), "estimate": estimates}
        )

    sketch_counts = blocks.count(
        lambda block: TokenizedTexts.of(block["text"]).hashes()
    )
    estimated_counts = (
        blocks.revisit(
            sketch_counts, estimate_word_counts, "word string, estimate long"
        )
        .distinct()
        .collect()
    )
    exact_counts = Counter(word for _, text in rows for word in text.split())
    assert len(estimated_counts) == len(exact_counts) and all(
        estimate >= exact_counts[word] for word, estimate in estimated_counts
    )
    assert (
        np.mean(
            [
                estimate > 1
                for word, estimate in estimated_counts
                if exact_counts[word] == 1
            ]
        )
        < 0.03
    )
