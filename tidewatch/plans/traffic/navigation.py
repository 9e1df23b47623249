"""Page importance based on visitor navigation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidewatch.functions.times import MINUTE
from tidewatch.functions.urls import is_known_address
from tidewatch.operators.pagerank import page_rank
from tidewatch.operators.patterns import count_transitions
from tidewatch.operators.timeline import Timeline
from tidewatch.plans.traffic.ranking import select_page_requests
from tidewatch.sources.sinks import materialize


def compute_page_importance(
    log_df: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Compute each page's ``importance`` as its PageRank over per-IP page-to-page transitions."""
    requests = select_page_requests(log_df).where(is_known_address(col("ip")))
    visits = materialize(requests.select("ip", "ts", "line_id", "page"), "visits")
    transitions = count_transitions(
        Timeline.of(visits, ["ip"], ["ts", "line_id"]), "page", max_gap
    )
    ranks = page_rank(
        visits.select(col("page").alias("node")),
        transitions.withColumnRenamed("move_count", "weight"),
    )
    return ranks.toDF("page", "importance")
