"""Tests for benchmark contamination detection."""

import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    row_multiset,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tidewatch.llm.alignment import best_alignment
from tidewatch.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tidewatch.llm.queries import benchmark_contamination

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment(item, passage):
    """Return the best Smith-Waterman score and the earliest item and passage end offsets that reach it."""
    best = (0, 0, 0)
    prev_row = [0] * (len(passage) + 1)
    for item_end, item_word in enumerate(item, 1):
        row = [0]
        for pos, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[pos] + (2 if item_word == passage_word else -1),
                    prev_row[pos + 1] - 1,
                    row[pos] - 1,
                )
            )
            if row[-1] > best[0]:
                best = (row[-1], item_end, pos + 1)
        prev_row = row
    return best


def reference_score(item, passage):
    """Return the contamination score, or None if the match falls below the default thresholds."""
    clause_scores = []
    while (best := reference_alignment(item, passage))[0] >= 8:
        score, item_end, end = best
        _, item_length, length = reference_alignment(
            item[:item_end][::-1], passage[:end][::-1]
        )
        item[item_end - item_length : item_end], passage[end - length : end] = (
            "?" * item_length,
            "!" * length,
        )
        clause_scores.append(score)
    total = sum(clause_scores) - 2 * len(clause_scores[1:])
    return (
        total / (2 * len(item))
        if total >= len(item) or max(clause_scores, default=0) >= 26
        else None
    )


def seeds(text):
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string").coalesce(2)
    )


@settings(max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_smith_waterman_reference(item, passage):
    assert best_alignment(np.array(item), np.array(passage)) == reference_alignment(
        item, passage
    )


def test_matches_brute_force_on_pairs_sharing_two_seeds(spark):
    items = [(n, random_text(f"item {n}", 15 + 9 * n)) for n in range(5)]

    def perturb_item(n):
        words = replace_random_words(items[n % 5][1], n, n % 7).split()
        return [
            words,
            words[: len(words) // 3],
            words[8:] + words[:8],
            words[:6] + ["so", "to"] + words[7:],
        ][n % 4]

    rows = [
        (n, " ".join([random_text(n, 30), *perturb_item(n), random_text(-n, n)]))
        for n in range(60)
    ]
    rows += [(n, random_text(n, 100)) for n in range(60, 80)]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in rows
        for item_id, item in items
        if len(seeds(item) & seeds(text)) >= 2
        if (score := reference_score(item.split(), text.split()))
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    assert 30 < len(expected) < 60
    assert row_multiset(leaks_df.select("doc_id", "item_id", "score")) == row_multiset(
        expected
    )


def test_detects_reordered_clauses_but_ignores_sparse_phrase_overlap(spark):
    clauses = [random_text(f"clause {n}", 5) for n in range(20)]
    items = [(1, " ".join(clauses[:4])), (2, " ".join(clauses[4:]))]
    rows = [
        (1, f"{random_text('a', 7)} {', '.join(clauses[3::-1])} {random_text('b', 7)}"),
        (2, " and ".join(clauses[:4:-3])),
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    assert row_multiset(leaks_df.drop("row_key")) == row_multiset([(1, 1, 0.85, 7, 27)])


def test_normalizes_case_punctuation_and_unicode(spark):
    item = f"l'été {random_text('item', 15)} Straße"
    variants = [
        item.replace(" ", separator) for separator in ("\u00a0", "\u2009", "-", '","')
    ]
    variants += [
        unicodedata.normalize("NFD", item),
        item.replace("'", "’").upper(),
        "\u00ad".join(item),
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate([*variants, "- '' …"])),
        benchmark(spark, [(1, item)]),
    )
    assert row_multiset(leaks_df.drop("row_key")) == row_multiset(
        (n, 1, 1.0, 0, 17) for n in range(len(variants))
    )


def test_detects_repeated_leaks_but_ignores_shared_instructions(spark):
    instruction = random_text("instruction", 20)
    items = [
        (n, f"{instruction} {random_text(f'question {n}', 12)}") for n in range(20)
    ]
    rows = [
        (n, f"{random_text(n, 5)} {items[3][1]} {random_text(-n, 5)}")
        for n in range(300)
    ] + [(300, instruction)]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    assert row_multiset(leaks_df.drop("row_key")) == row_multiset(
        (n, 3, 1.0, 5, 37) for n in range(300)
    )


def test_detects_shared_passage_covering_most_of_each_item(spark):
    passage = random_text("passage", 45)
    prefix = random_text("opening", 10)
    suffix = random_text("closing", 9)
    items = [(n, f"{passage} {random_text(f'question {n}', 5)}") for n in range(17)]
    items += [(n, f"{prefix} {n} {suffix}") for n in range(100, 140)]
    rows = [
        (1, f"{random_text('a', 5)} {passage}"),
        (2, f"{prefix} 999 {suffix}"),
        (3, " ".join(passage.split()[:8])),
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    expected = [(1, n, 0.9, 5, 50) for n in range(17)] + [
        (2, n, 37 / 40, 0, 20) for n in range(100, 140)
    ]
    assert row_multiset(leaks_df.drop("row_key")) == row_multiset(expected)


def test_detects_distinct_edited_copies_regardless_of_frequency(spark):
    item = random_text("item", 40)

    def make_variant(n):
        # Build a synthetic variant by using the item as a template and replacing every fourth word.
        return " ".join(
            f"x{n}y{pos}" if pos % 4 == 3 else word
            for pos, word in enumerate(item.split())
        )

    phrase = " ".join(item.split()[:5])
    rows = [
        (n, f"{random_text(n, 5)} {make_variant(n)} {random_text(-n, 5)}")
        for n in range(300)
    ]
    rows += [
        (n, f"{random_text(n, 20)} {phrase} {random_text(-n, 20)}")
        for n in range(300, 450)
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, [(1, item)]))
    assert row_multiset(leaks_df.drop("row_key")) == row_multiset(
        (n, 1, 51 / 80, 5, 44) for n in range(300)
    )


def test_handles_edge_case_rows(spark):
    item = random_text("item", 30)
    uppercase_variant = "!! ".join(item.upper().split())
    contaminated_rows = [
        (1, uppercase_variant),
        (1, uppercase_variant),
        (None, item),
        (9101, f"{random_text('start', 50_000)} {item}"),
    ]
    docs = documents(spark, edge_case_rows() + contaminated_rows)
    leaks_df = find_leaks(
        docs,
        benchmark(
            spark, [(5, item), (5, item), (4, item), (6, None), (7, ""), (None, "one")]
        ),
    )

    expected = [(row[0], True, 2, 4, 1.0) for row in contaminated_rows] + [
        (row[0], False, 0, None, 0.0) for row in edge_case_rows()
    ]
    assert row_multiset(contamination_report(docs, leaks_df)) == row_multiset(expected)
    assert row_multiset(drop_contaminated(docs, leaks_df)) == row_multiset(
        documents(spark, edge_case_rows())
    )


@pytest.mark.parametrize(("texts", "items"), [([], ["a b c"]), (["a b c"], [])])
def test_handles_empty_tables(spark, texts, items):
    assert find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, shop_tables):
    def load_normalized_texts(table_name):
        rows = spark.read.parquet(f"{shop_tables}/{table_name}.parquet").collect()
        return {
            row[0]: "".join(filter(str.isalnum, row.text.casefold())) for row in rows
        }

    items = load_normalized_texts("benchmark").values()
    expected = {
        doc_id
        for doc_id, text in load_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    actual = benchmark_contamination(spark, shop_tables).where("contaminated").collect()
    assert expected and {row.doc_id for row in actual if row.score == 1} == expected
    assert len(actual) <= 1.2 * len(expected)
