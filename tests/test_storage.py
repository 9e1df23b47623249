"""Test text file I/O, result tables, versioned tables and the ranking store."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from tests.support import START_EPOCH_SECONDS, collect_sorted_rows
from tidewatch.plans.inputs import screen_actions, validate_behavior_lines
from tidewatch.plans.items.backfill import RankingStore
from tidewatch.plans.items.ranking import rank_items
from tidewatch.session import session_settings
from tidewatch.sources.folders import CHECKPOINT_DIR, new_workspace
from tidewatch.sources.sinks import replace_partitions
from tidewatch.sources.tables import BEHAVIOR_EVENTS, BEHAVIOR_LINES
from tidewatch.sources.text import read_lines, read_numbered_lines, restore_files
from tidewatch.sources.versioned import VersionedTable


def test_lines_round_trip_through_text_files(spark):
    texts = [
        "\ufefffirst",
        "",
        " padded ",
        '"quoted',
        "tab\tand\0nul",
        "\u2028",
        "x" * 100_000,
        "\ufeff",
        "",
    ]
    lines = spark.createDataFrame(
        [(text,) for text in texts], "line_text string"
    ).coalesce(2)
    assert collect_sorted_rows(read_lines(spark, restore_files(lines))) == sorted(
        (text,) for text in texts
    )


@pytest.mark.parametrize("block_bytes", ["100", "1m"])
def test_line_numbers_do_not_depend_on_input_splits(spark, tmp_path, block_bytes):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name}{line_number}\r\n" for line_number in range(1, 201))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        lines = collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))
    assert len(lines) == 400 and all(
        text == f"{file[-1]}{line_number}" for file, line_number, text in lines
    )


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    replace_partitions(
        spark.createDataFrame([("a", 1), ("b", 2)], "value string, day int"),
        str(tmp_path),
        "day",
    )
    table = replace_partitions(
        spark.createDataFrame([("c", 2)], "value string, day int"), str(tmp_path), "day"
    )
    assert collect_sorted_rows(table) == [("a", 1), ("c", 2)]


def test_workspace_is_under_shared_checkpoint_dir(spark):
    assert Path(new_workspace(spark, "any")).is_relative_to(
        spark.conf.get(CHECKPOINT_DIR)
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_workspace(cluster_session, "any")


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), "id bigint")
        table.commit("first", spark.range(3).withColumn("part", col("id")))
        return table

    def test_overwrites_and_clears_only_specified_partitions(self, spark, table):
        table.commit(
            "second",
            table.read([1]).selectExpr("id + 10 AS id", "1 AS part"),
            parts=[1, 2],
        )
        assert collect_sorted_rows(table.read()) == [(0,), (11,)]
        assert (
            table.holds("first") and table.holds("second") and not table.holds("third")
        )

    def test_failed_commit_leaves_table_unchanged(self, spark, table):
        failing_df = spark.range(9).selectExpr(
            "if(id < 8, id, raise_error('midway')) AS id", "0 AS part"
        )
        with pytest.raises(Exception, match="midway"):
            table.commit("second", failing_df)
        assert collect_sorted_rows(table.read()) == [
            (0,),
            (1,),
            (2,),
        ] and not table.holds("second")

    def test_cleanup_deletes_only_files_from_current_run(self, spark, table, tmp_path):
        earlier_snapshot = table.read()
        reopened_table = VersionedTable(spark, str(tmp_path), "id bigint")
        for label in range(6):
            reopened_table.commit(label, spark.range(1).withColumn("part", lit(7)))
        assert earlier_snapshot.count() == 3
        assert len(list(tmp_path.glob("data/*/part=7"))) == 3
        assert len(reopened_table.unused_folders()) == 6


class TestRankingStore:
    def test_merge_is_idempotent_after_interruption_and_retry(
        self, spark, odd_tables, tmp_path
    ):
        events = BEHAVIOR_EVENTS.load(spark, odd_tables)
        lines = BEHAVIOR_LINES.load(spark, odd_tables)
        store = RankingStore(spark, str(tmp_path))
        store.load_history(events)
        with mock.patch.object(
            store.rankings, "commit", side_effect=InterruptedError
        ), pytest.raises(InterruptedError):
            store.merge("monday", lines)

        store = RankingStore(spark, str(tmp_path))
        store.load_history(events)
        assert collect_sorted_rows(store.merge("monday", lines)) == collect_sorted_rows(
            store.merge("monday", lines)
        )

        columns = "item_id", "behavior", "ts"
        history_df = screen_actions(events, "item_id").accepted
        new_df = validate_behavior_lines(lines).accepted
        assert collect_sorted_rows(store.rankings.read()) == collect_sorted_rows(
            rank_items(history_df.select(*columns).union(new_df.select(*columns)))
        )

    def test_days_without_new_views_are_not_rewritten(self, spark, tmp_path):
        store = RankingStore(spark, str(tmp_path))
        store.load_history(
            BEHAVIOR_EVENTS.from_records(
                spark, [(1, 1, 1, 1, "pv", START_EPOCH_SECONDS)]
            )
        )
        original_files = {
            *store.counts.read().inputFiles(),
            *store.rankings.read().inputFiles(),
        }

        store.merge(
            "next-day",
            spark.createDataFrame(
                [(f"1,1,1,pv,{START_EPOCH_SECONDS + 86400}",)], "line_text string"
            ),
        )

        assert store.window_counts().count() == 24
        assert original_files < {
            *store.counts.read().inputFiles(),
            *store.rankings.read().inputFiles(),
        }

    def test_merge_requires_loaded_history_and_safe_delivery_name(
        self, spark, tmp_path
    ):
        store = RankingStore(spark, str(tmp_path))
        lines = spark.createDataFrame([], "line_text string")
        with pytest.raises(RuntimeError):
            store.merge("monday", lines)
        with pytest.raises(ValueError):
            store.merge("../monday", lines)
