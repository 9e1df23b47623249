"""Test that skew-aware joins, counts and rankings match the standard versions and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import collect_sorted_rows
from tidewatch.operators.ranking import top_n
from tidewatch.operators.skew import count_pairs, salted_join
from tidewatch.session import session_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(40_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    lookup = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined = salted_join(df, lookup, "key", by="id")
        partition_sizes = [
            size
            for _, size in joined.where("key = -value")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert joined.columns == ["key", "id", "value"]
    assert sum(partition_sizes) == 35_000 and max(partition_sizes) < 4000


@pytest.mark.parametrize("size", [0, 60_000])
def test_pairs_are_counted_across_batches_and_tasks(spark, size):
    df = spark.range(size, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS key", "string(id % 7) AS partner"
    )
    assert collect_sorted_rows(
        count_pairs(df, "key", "partner", "n", 5)
    ) == collect_sorted_rows(df.groupBy("key", "partner").count())


def test_count_pairs_distributes_hot_key_across_partitions(spark):
    counts = count_pairs(
        spark.range(40_000).selectExpr("id % 1 AS key", "id"), "key", "id", "n", 32
    )
    partition_sizes = [
        size for _, size in counts.groupBy(spark_partition_id()).sum("n").collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 8000


def test_top_n_preserves_ranks_and_tie_breaking_when_repartitioned(spark):
    scores = spark.range(1000).selectExpr(
        "id", "nullif(least(id, 2), 0) AS shelf", "id % 7 AS score"
    )
    ranking = top_n(scores, "id", 3, "score", ["shelf"], tasks=5)
    assert ranking.columns == ["shelf", "rank", "id", "score"]
    assert collect_sorted_rows(ranking) == [
        (None, 1, 0, 0),
        (1, 1, 1, 1),
        (2, 1, 6, 6),
        (2, 2, 13, 6),
        (2, 3, 20, 6),
    ]
