"""Tests for the Jaccard similarity join and its T-occurrence search."""

import itertools
import re
from collections import Counter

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
)
from tidewatch.llm.arrays import bounds_from_lengths
from tidewatch.llm.divideskip import InvertedLists, merge_skip
from tidewatch.llm.jaccard import JaccardJoin, SimilarityConfig, drop_near_duplicates

SETS = st.sets(st.integers(0, 15), min_size=1).map(sorted)


def shingles(text, length):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[pos : pos + length])
        for pos in range(max(len(words) - length + 1, bool(words)))
    )


def brute_force(rows, similarity):
    """Return each row's shingle count and connected component, plus the edges between distinct shingle sets."""
    doc_shingles = [
        (doc_id, shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    valid_docs = sorted(
        (
            (doc_id, shingle_set)
            for doc_id, shingle_set in doc_shingles
            if doc_id is not None and shingle_set
        ),
        key=lambda row: row[0],
    )
    min_id_by_set = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(valid_docs)
    }
    roots, edges = {doc_id: doc_id for doc_id, _ in doc_shingles}, set()
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        valid_docs, 2
    ):
        overlap = len(left_set & right_set)
        if 100 * overlap >= similarity.percent * (
            union_size := len(left_set) + len(right_set) - overlap
        ):
            low, high = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
            if left_set != right_set:
                edges.add(
                    (
                        *sorted((min_id_by_set[left_set], min_id_by_set[right_set])),
                        overlap / union_size,
                    )
                )
    return [
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in doc_shingles
    ], edges


def near_duplicate_rows():
    """Return exact duplicates, near duplicates around the threshold, a long transitive chain, and templated texts."""
    base = random_text("base", 120)
    chain = random_text("chain", 400).split()
    template = random_text("template", 100)
    texts = (
        [base] * 5
        + [base.upper()]
        + [replace_random_words(base, n, 1 + n % 5) for n in range(70)]
    )
    texts += [
        replace_random_words(replace_random_words(base, "branch", 4), n, n % 2)
        for n in range(12)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 5)]
    texts += [f"{template} {random_text(n, n)}" for n in range(30)] + [
        random_text(n, n % 7, 2) for n in range(30)
    ]
    return (
        [(n * 37 % 211, text) for n, text in enumerate(texts)]
        + edge_case_rows()
        + [(None, base)]
    )


@settings(max_examples=300)
@given(st.lists(SETS), st.integers(1, 5))
def test_merge_skip_matches_naive_count(posting_lists, min_count):
    counts = Counter(itertools.chain(*posting_lists))
    assert list(merge_skip(posting_lists, min_count)) == sorted(
        item for item in counts.items() if item[1] >= min_count
    )


@settings(max_examples=300)
@given(st.lists(st.tuples(SETS, st.integers(1, 6)), min_size=1), SETS)
def test_divide_skip_matches_naive_count(entries, query):
    sets, min_overlaps = zip(*entries)
    inverted_index = InvertedLists(
        np.concatenate(sets), bounds_from_lengths(list(map(len, sets)))
    )
    overlaps = [len(set(candidate) & set(query)) for candidate in sets]
    expected = [
        (set_id, overlap)
        for set_id, overlap in enumerate(overlaps)
        if overlap >= min_overlaps[set_id]
    ]
    assert (
        list(inverted_index.search(np.array(query), np.array(min_overlaps))) == expected
    )


@pytest.mark.parametrize(
    ("similarity", "cell_size"),
    [(SimilarityConfig(4, 85), 4), (SimilarityConfig(5, 80), 256)],
)
def test_matches_brute_force(spark, similarity, cell_size):
    components, edges = brute_force(near_duplicate_rows(), similarity)
    join = JaccardJoin(documents(spark, near_duplicate_rows()), similarity, cell_size)
    assert row_multiset(join.components()) == row_multiset(components)
    assert row_multiset(join.pairs()) == row_multiset(edges)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{letter}" for letter in "abcdefghijklmnopqrst"]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:17])),
        (3, " ".join(words[4:])),
        (4, "É"),
        (5, "é"),
        (6, "WA"),
    ]
    join = JaccardJoin(documents(spark, [*rows, (7, "wa")]), SimilarityConfig(1, 85))
    assert row_multiset(join.pairs()) == row_multiset([(1, 2, 0.85)])
    assert row_multiset(join.members()) == row_multiset([(7, 6)])


def test_empty_table_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_deduplication_keeps_one_row_per_component(spark):
    text = random_text("text", 200)
    expected = [
        (1, text),
        (4, None),
        (5, ""),
        (6, "a first text"),
        (None, text),
        (None, text),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (1, text),
            (2, replace_random_words(text, 2, 2)),
            (3, text),
            (6, "another text"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        expected
    )
