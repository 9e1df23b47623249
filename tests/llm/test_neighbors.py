"""Tests for exact top-k inner product search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import row_multiset, with_conflicting_columns
from tidewatch.llm.neighbors import VoronoiJoin, quantize
from tidewatch.session import session_settings


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    )


def brute_force(queries, vectors, k):
    def filter_valid_rows(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    for query_id, query in set(filter_valid_rows(queries)):
        candidates = [row for row in filter_valid_rows(vectors) if row[0] != query_id]
        scored = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def random_vectors():
    rng = np.random.default_rng(0)
    return list(
        enumerate(
            (rng.integers(-9, 10, (300, 3)) * rng.integers(1, 20, (300, 1))).tolist()
        )
    )


EDGE_CASE_VECTORS = [
    (0, None),
    (0, [1, None]),
    (None, [9, 9]),
    (5, []),
    (10, [0, 0]),
    (15, [7]),
]
EDGE_CASE_VECTORS += [(20, [1, 2]), (20, [1, 2]), (20, [-3, 1])]
CASES = {
    "lengths differ": random_vectors(),
    "a third are one vector": [
        (n, [50, 50, 50] if n % 3 == 0 else vector) for n, vector in random_vectors()
    ],
    "odd rows": EDGE_CASE_VECTORS + random_vectors()[21:60],
    "one id crowds a cell": [(0, [100, 0])] * 40
    + [(n, [-100, n]) for n in range(1, 9)],
    "fewer than k": [(0, [1]), (1, [-2]), (5, [3])],
    "beyond exact doubles": [(n, [2**30 + n, 2**30 - 3 * n]) for n in range(12)],
    "no queries": [(1, [1])],
    "no rows": [],
}


@pytest.mark.parametrize("case", CASES)
def test_matches_brute_force(spark, case):
    queries = [row for row in CASES[case] if not (row[0] or 0) % 5]
    neighbors_df = VoronoiJoin(
        table(spark, queries), table(spark, CASES[case]), k=4
    ).neighbors()
    assert row_multiset(neighbors_df) == row_multiset(
        brute_force(queries, CASES[case], 4)
    )


def test_prunes_cross_cluster_comparisons(spark):
    centers = 1000 * np.eye(8, dtype=int)[np.arange(2400) % 8]
    rows = list(
        enumerate(
            (
                centers + np.random.default_rng(1).integers(-20, 21, centers.shape)
            ).tolist()
        )
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        join = VoronoiJoin(table(spark, rows[:48]), table(spark, rows), k=3)
    assert row_multiset(join.neighbors()) == row_multiset(
        brute_force(rows[:48], rows, 3)
    )
    assert join.comparisons() < 0.5 * 48 * len(rows)


def test_raises_on_potential_score_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        VoronoiJoin(table(spark, [(0, [2**40])]), table(spark, [(1, [2**40])]))


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001, 0.9999], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = spark.createDataFrame([(row,) for row in rows], "x array<float>")
    actual = [row[0] for row in vectors_df.select(quantize(col("x"), 1024)).collect()]
    assert actual == [[512, -1, 1023], [], None, None, None, None]
