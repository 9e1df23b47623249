"""Tests that compare connected components and PageRank against exact solutions."""

import random

import numpy as np
import pytest

from tests.support import collect_sorted_rows, collect_sql_rows
from tidewatch.operators.components import find_connected_components
from tidewatch.operators.pagerank import page_rank
from tidewatch.plans.traffic.queries import page_importance


def test_connected_components_span_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    memberships = [
        (group, member) for group in range(199) for member in chain[group : group + 2]
    ]
    memberships += [(1000, member) for member in range(500, 560)]
    memberships += [(2000, 7), (2001, 7)]

    components_df = find_connected_components(
        spark.createDataFrame(memberships, "team int, member int"), "team", "member"
    )

    assert collect_sorted_rows(components_df) == [(n, 100) for n in range(100, 300)] + [
        (n, 500) for n in range(500, 560)
    ]


def test_page_importance_matches_stationary_distribution(spark, tables):
    requests = collect_sql_rows(tables, "page_moves")
    page_index = {
        page: index
        for index, page in enumerate(sorted({source for source, _ in requests}))
    }
    transitions = np.zeros((len(page_index), len(page_index)))
    for source, target in requests:
        if target is not None:
            transitions[page_index[target], page_index[source]] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    teleport_probs = np.full(len(page_index), 0.15 / len(page_index))
    exact = np.linalg.solve(
        np.eye(len(page_index)) - 0.85 * transitions / transitions.sum(axis=0),
        teleport_probs,
    )

    assert dict(collect_sorted_rows(page_importance(spark, tables))) == pytest.approx(
        dict(zip(page_index, exact)), rel=1e-6
    )


def test_page_rank_splits_hub_edges_and_bounds_job_count(spark, tiny_slices):
    nodes_df = spark.range(41).toDF("node")
    spokes_df = spark.range(1, 41)
    edges_df = spokes_df.selectExpr(
        "0L AS source", "id AS target", "1 AS weight"
    ).union(spokes_df.selectExpr("id", "0", "1"))
    spark.sparkContext.setJobGroup("page rank", "counted by a test")
    try:
        ranks = dict(collect_sorted_rows(page_rank(nodes_df, edges_df)))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    hub_rank = (0.85 + 0.15 / 41) / 1.85
    assert ranks == pytest.approx(
        {0: hub_rank} | dict.fromkeys(range(1, 41), (1 - hub_rank) / 40), rel=1e-6
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("page rank")) < 50


def test_page_rank_includes_dangling_and_isolated_nodes(spark):
    nodes_df = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "node string")
    edges_df = spark.createDataFrame(
        [("a", "b", 5)], "source string, target string, weight bigint"
    )

    assert dict(collect_sorted_rows(page_rank(nodes_df, edges_df))) == pytest.approx(
        {"a": 1 / 3.85, "b": 1.85 / 3.85, "c": 1 / 3.85}
    )
    assert dict(
        collect_sorted_rows(page_rank(nodes_df, edges_df.limit(0)))
    ) == pytest.approx(dict.fromkeys("abc", 1 / 3))
