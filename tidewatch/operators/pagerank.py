"""PageRank over weighted links (Page et al., 1999), implemented with iterative joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidewatch.operators.skew import salted_join
from tidewatch.session import hot_key_limits, session_settings, task_count
from tidewatch.sources.folders import SharedPath, new_scratch_folder
from tidewatch.sources.sinks import cached, materialize, replace_table

_STEPS_PER_ROUND = 12
_MAX_VIRTUAL_NODES = 4096
_MIN_LINKS_PER_TASK = 250_000
# All join strategies are fixed here, and AQE would run each step as a separate job.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the PageRank (``share``) of each distinct ``node`` from ``source, target, weight`` links.

    A random walk follows a link with probability ``damping``; otherwise, or at a dangling node, it teleports
    to a random node. Since teleportation is uniform, ranks are proportional to the expected visits of one walk
    per node that stops instead of teleporting. This takes one join per step and no global sum between steps.
    Iteration stops when further steps would add less than ``tolerance`` relative to each node's own rank,
    regardless of graph size.
    """
    if not 0 < damping < 1 or tolerance < 1e-12:
        raise ValueError(
            "damping must lie between 0 and 1, and the tolerance must exceed rounding errors"
        )
    # Node names can be long, so iterate on numeric ids.
    node_ids = materialize(
        nodes.distinct().withColumn("id", monotonically_increasing_id()), "nodes"
    )
    transitions = _compute_transition_probabilities(links, node_ids, damping)
    num_partitions = min(
        task_count(nodes.sparkSession), 2 + transitions.count() // _MIN_LINKS_PER_TASK
    )
    settings = _DISABLE_AQE_CONF | {"spark.sql.shuffle.partitions": str(num_partitions)}
    with session_settings(nodes.sparkSession, settings), cached(
        transitions.repartition(num_partitions, "source")
    ) as by_source:
        # The remaining gain is a geometric series whose first term is the last round's gain after damping.
        contributions = _accumulate_contributions(
            by_source, min_gain=tolerance * (damping**-_STEPS_PER_ROUND - 1)
        )
    total_rank = node_ids.count() + (
        contributions.where(col("source") >= 0).agg(F.sum("arrivals")).first()[0] or 0
    )
    node_contributions = node_ids.toDF("node", "source").join(
        contributions, "source", "left"
    )
    return node_contributions.select(
        "node", (_unnormalized_rank() / total_rank).alias("share")
    )


def _compute_transition_probabilities(
    links: DataFrame, node_ids: DataFrame, damping: float
) -> DataFrame:
    """Map links to numeric node ids and compute each link's damped transition probability.

    A hub with too many links for one task forwards its full rank to virtual nodes, which have negative ids
    and split its links between them. This delays its contributions by one step but does not change any rank.
    """
    for endpoint in ("source", "target"):
        links = (
            links.join(node_ids.toDF(endpoint, "id"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("id", endpoint)
        )
    links = materialize(links, "links")
    hot_key_divisor, min_rows = hot_key_limits(links.sparkSession)
    num_virtual_nodes = least(
        ceil(count("*") / max(links.count() // hot_key_divisor, min_rows)),
        lit(_MAX_VIRTUAL_NODES),
    )
    out_weights = links.groupBy("source").agg(
        F.sum("weight").alias("outflow"), num_virtual_nodes.alias("helpers")
    )
    out_weights = materialize(out_weights, "outflows")
    is_hub = col("helpers") > 1

    def make_virtual_id(index: Column) -> Column:
        return -1 - col("source") * _MAX_VIRTUAL_NODES - index

    source_id = when(
        is_hub, make_virtual_id(pmod(xxhash64("target"), "helpers"))
    ).otherwise(col("source"))
    transitions = salted_join(links, out_weights, "source", by="target").select(
        source_id.alias("source"),
        "target",
        (damping * col("weight") / col("outflow")).alias("chance"),
    )
    virtual_nodes = out_weights.where(is_hub).withColumn(
        "number", explode(sequence(lit(0), col("helpers") - 1))
    )
    return materialize(
        transitions.union(
            virtual_nodes.select("source", make_virtual_id(col("number")), lit(1.0))
        ),
        "chances",
    )


def _accumulate_contributions(links: DataFrame, min_gain: float) -> DataFrame:
    """Sum incoming rank per ``source`` until convergence. Each round is one job and replaces the last checkpoint."""
    spark = links.sparkSession
    previous_checkpoint_dir = None
    contributions = links.select("source", lit(0.0).alias("arrivals")).where(lit(False))
    contribution_sum = F.sum(col("chance") * _unnormalized_rank()).alias("arrivals")
    while True:
        previous = contributions.withColumnRenamed("arrivals", "before")
        for _ in range(_STEPS_PER_ROUND):
            # Both sides grow with the graph, so neither is broadcast; the links keep their initial partitioning.
            outgoing = links.join(contributions.hint("shuffle_hash"), "source", "left")
            contributions = outgoing.groupBy(col("target").alias("source")).agg(
                contribution_sum
            )

        gain = (col("arrivals") - coalesce("before", lit(0.0))) / _unnormalized_rank()
        joined = contributions.join(previous.hint("shuffle_hash"), "source", "left")
        checkpoint_dir = SharedPath(spark, new_scratch_folder(spark, "arrivals"))
        checkpoint = replace_table(
            joined.select("source", "arrivals", gain.alias("gain")),
            str(checkpoint_dir / "rows"),
        )
        contributions = checkpoint.drop("gain")
        if previous_checkpoint_dir:
            previous_checkpoint_dir.remove()
        if checkpoint.where(col("gain") >= min_gain).isEmpty():
            return contributions
        previous_checkpoint_dir = checkpoint_dir


def _unnormalized_rank() -> Column:
    """Return a node's base rank (1, or 0 for a virtual node) plus its incoming contributions."""
    return (col("source") >= 0).cast("double") + coalesce("arrivals", lit(0.0))
