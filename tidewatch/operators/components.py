"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of steps grows with the logarithm of a component's size, not with its diameter, and no
step adds edges. Each step needs only a node's minimum neighbor, which a :class:`Timeline` computes
without collecting all neighbors of a high-degree node in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, when

from tidewatch.operators.timeline import RunningAggregate, Timeline
from tidewatch.sources.sinks import materialize


def find_connected_components(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return ``<member_col>, root`` for members connected by shared groups, directly or transitively.

    ``root`` is the component's smallest member. Members that share no group with another are omitted.
    ``memberships`` must not contain duplicate pairs.
    """
    by_group = _with_min_neighbor(
        memberships.select(
            col(group_col).alias("node"), col(member_col).alias("neighbor")
        )
    )
    edges = _materialize_edges(by_group.select("neighbor", "smallest").dropna())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF(member_col, "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbor").alias("smallest"), count("*").alias("degree"))
    )
    return nodes.where((col("smallest") < col("node")) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of its neighborhood, including the node itself."""
    larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).where(
        col("neighbor") > col("node")
    )
    return _materialize_edges(
        larger_neighbors.select("neighbor", least("node", "smallest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    smaller_neighbors = _with_min_neighbor(edges.toDF("node", "neighbor"))
    high = when(col("smallest").isNull(), col("node")).otherwise(col("neighbor"))
    return _materialize_edges(
        smaller_neighbors.select(high, coalesce("smallest", "neighbor"))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("low", "high")).toDF("node", "neighbor")


def _with_min_neighbor(neighbors: DataFrame) -> DataFrame:
    """Add ``smallest``: the node's minimum neighbor, or null on that neighbor's own row."""
    return (
        Timeline.of(neighbors, ["node"], ["neighbor"])
        .running(smallest=RunningAggregate.min(col("neighbor")))
        .rows()
    )


def _materialize_edges(pairs: DataFrame) -> DataFrame:
    return materialize(pairs.toDF("high", "low").distinct(), "components")
