"""End-to-end tests that run the jobs through the CLI. The malformed lines are synthetic."""

import pytest

from tests.rule_cases import login_records, order_records
from tests.support import InputFolder, at, collect_sorted_rows, collect_sql_rows
from tidewatch.cli import batch, build_parser, live, main
from tidewatch.sources.versioned import VersionedTable

FIRST_VIEW_TIME = 1511658000
BEHAVIOR_LINES = [
    f"{user},{item},7,{behavior},{FIRST_VIEW_TIME + second}"
    for user, (item, behavior, second) in enumerate(
        [
            (10, "pv", 0),
            (10, "pv", 1),
            (20, "pv", 2),
            (30, "pv", 3),
            (40, "pv", 299),
            (40, "buy", 299),
            (40, "pv", 300),
        ]
    )
]
ACCESS_LOG_LINES = [
    "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a",
    "10.0.0.2 - - 17/05/2015:10:05:04 +0000 GET /a?x=1",
    "10.0.0.3 - - 17/05/2015:10:05:01 +0800 GET /a",
    "10.0.0.4 - - 17/05/2015:10:05:04 +0000 POST /a",
]
FIRST_ITEM_REPORT = """\
时间：2017-11-26 01:05:00.0
No1:  商品ID=10  浏览量=2
No2:  商品ID=20  浏览量=1
No3:  商品ID=30  浏览量=1
====================================

"""


@pytest.fixture
def inbox(tmp_path):
    return InputFolder(tmp_path / "in")


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces the IN, OUT and BROKER placeholders with temporary directories."""
    paths = {name: str(tmp_path / name.lower()) for name in ("IN", "OUT", "BROKER")}
    return lambda command: main([paths.get(arg, arg) for arg in command.split()], spark)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table, *columns: collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / table)), *columns
    )


def test_hot_items_writes_rankings_and_report_and_overwrites_on_rerun(
    inbox, run, stored, tmp_path, capsys
):
    inbox.lines(*BEHAVIOR_LINES[:3], "user,item,category,behavior,time")
    inbox.lines("user,item,category,behavior,time", *BEHAVIOR_LINES[3:])

    assert run("hot-items IN OUT --report --print") == 0

    rankings = stored("rankings")
    assert len(rankings) == 37
    assert [row[1:] for row in rankings[3:6]] == [(1, 10, 2), (2, 40, 2), (3, 20, 1)]
    assert rankings[-1] == (at(3900, FIRST_VIEW_TIME), 1, 40, 1)
    assert stored("quarantine") == [
        ("user,item,category,behavior,time", "bad_number", 2)
    ]
    stdout = capsys.readouterr().out
    assert stdout.startswith("=" * 36 + "\n" + FIRST_ITEM_REPORT)
    assert stdout == "".join(
        file.read_text("utf-8")
        for file in sorted((tmp_path / "out/text").glob("part-*"))
    )

    assert run("hot-items IN OUT --length 1d --slide 1d --top 1") == 0
    assert stored("rankings", "item_id", "view_count") == [(10, 2)]


def test_strict_mode_fails_before_any_result_is_written(inbox, run, tmp_path, capsys):
    inbox.lines(*BEHAVIOR_LINES, "", "", "")
    assert run("hot-items IN OUT --strict") == 1
    assert "3 malformed rows" in capsys.readouterr().err
    assert not (tmp_path / "out/rankings").exists()


def test_hot_urls_applies_source_timezone_and_labels(inbox, run, capsys):
    inbox.lines(*ACCESS_LOG_LINES)
    assert (
        run(
            "hot-urls IN OUT --zone Asia/Shanghai --report --count-label hits --print 1"
        )
        == 0
    )
    banner = "=" * 45
    ranks = "No1:  URL=/a  hits=2\nNo2:  URL=/a?x=1  hits=1"
    assert (
        capsys.readouterr().out
        == f"{banner}\n时间： 2015-05-17 02:05:05.0\n{ranks}\n{banner}\n\n"
    )


def test_incremental_load_ingests_only_new_files(inbox, run, stored, tmp_path, capsys):
    inbox.lines(*BEHAVIOR_LINES, BEHAVIOR_LINES[0], "")
    assert run("load-behavior IN OUT --strict") == 1
    assert not (tmp_path / "out/events").exists()

    run("load-behavior IN OUT")
    assert capsys.readouterr().out == "9 lines read, 8 accepted, 1 rejected\n"

    inbox.lines(BEHAVIOR_LINES[0])
    run("load-behavior IN OUT")
    assert len(stored("events/event_date=2017-11-26")) == 9
    assert stored("quarantine", "line_id", "reason") == [(9, "empty")]


def test_access_log_is_partitioned_by_utc_date(inbox, run, stored):
    inbox.lines(*ACCESS_LOG_LINES)
    run("load-access-log IN OUT --zone +12:00")
    assert len(stored("events/event_date=2015-05-16")) == 4


@pytest.mark.parametrize(
    "prefix, suffix", [("", ""), ("watch-", " --once")], ids=["batch", "live"]
)
@pytest.mark.parametrize(
    "command",
    [
        "login-bursts --horizon 5s --min-count 3",
        "login-sequences --repeats 1 --limit 2001ms",
    ],
)
def test_login_rules_apply_cli_options(inbox, run, stored, prefix, command, suffix):
    logins = [
        {**record, "event_time": record["event_time"] // 1000}
        for record in login_records(["F0 F2 F5"])
    ]
    inbox.records(*logins, {**logins[0], "event_id": 9, "user_id": None})
    if prefix:
        run("close-feed IN json")

    assert run(f"{prefix}{command} IN OUT --format json --unit seconds{suffix}") == 0

    assert stored("alerts", "event_id") == [(0,)]
    assert stored("quarantine", "event_id", "reason") == [(9, "no_user_id")]


def test_order_status_rerun_overwrites_both_outputs(inbox, run, stored):
    inbox.records(*order_records(["C0 P6000", "C1 P2"]))

    run("order-status IN OUT --format json")
    assert (stored("successes", "order_id"), stored("timeouts", "order_id")) == (
        [(1,)],
        [(0,)],
    )

    run("order-status IN OUT --format json --limit 2h")
    assert (stored("successes", "order_id"), stored("timeouts", "order_id")) == (
        [(0,), (1,)],
        [],
    )


def test_watch_items_ranks_messages_published_to_topic(
    inbox, run, tmp_path, stored, capsys
):
    inbox.lines(*BEHAVIOR_LINES)
    run("publish IN BROKER behavior")
    run(f"close-feed {tmp_path}/broker/behavior parquet")

    run("watch-items BROKER behavior OUT --start earliest --once --report --print 1")

    captured = capsys.readouterr()
    reports = [report for _, report in stored("reports", "window_end", "report")]
    assert captured.out == reports[0] == "=" * 41 + FIRST_ITEM_REPORT
    assert "only the first 1 reports" in captured.err
    assert "".join(reports) == "".join(
        file.read_text("utf-8") for file in sorted(tmp_path.glob("out/text/*/part-*"))
    )
    assert (len(stored("rankings")), len(reports)) == (37, 13)


def test_archive_includes_messages_published_before_first_run(inbox, run, stored):
    inbox.lines(*BEHAVIOR_LINES)
    run("publish IN BROKER behavior")
    run("archive-topic BROKER behavior OUT --once")
    assert len(stored("archive")) == len(BEHAVIOR_LINES)


@pytest.mark.parametrize(
    "command",
    [
        *(
            f"{name} BROKER behavior"
            for name in ("keep-item-dashboard", "watch-audience", "archive-topic")
        ),
        *(
            f"watch-{name} IN"
            for name in (
                "distinct-actions",
                "sessions",
                "urls",
                "floods",
                "orders",
                "timeout-rate",
            )
        ),
        *(
            f"{name} IN"
            for name in ("route-late-lines", "keep-account-state", "keep-order-state")
        ),
        "watch-purchases IN IN",
    ],
)
def test_streaming_command_completes_on_empty_input(inbox, run, tmp_path, command):
    (tmp_path / "broker/behavior").mkdir(parents=True)
    assert run(f"{command} OUT --once") == 0
    # Each job has one query that reads the source; two jobs also have a downstream query that reads its output.
    has_downstream_query = command.startswith(
        ("watch-distinct-actions", "watch-timeout-rate")
    )
    assert (
        len(list(tmp_path.glob("out/_progress/*/metadata"))) == 1 + has_downstream_query
    )


def test_overview_is_written_and_overwritten_on_rerun(run, spark, odd_tables, tmp_path):
    for _ in range(2):
        assert run(f"overview {odd_tables} OUT") == 0
    overview_df = spark.read.parquet(str(tmp_path / "out/overview")).drop("date")
    assert collect_sorted_rows(overview_df) == collect_sql_rows(
        odd_tables, "hourly_monitoring_overview"
    )


def test_history_commands_count_store_and_merge_events(
    inbox, run, stored, spark, odd_tables, tmp_path
):
    inbox.lines(*BEHAVIOR_LINES)
    run(
        f"window-counts {odd_tables}/behavior_events.parquet {tmp_path}/out/by-category --key category_id"
    )
    run(f"store-history {odd_tables}/behavior_events.parquet OUT")
    run("merge-delivery IN OUT monday")

    assert stored("by-category/counts", "category_id")
    assert len(stored("deliveries/delivery=monday/revisions")) == 37
    assert (at(3900, FIRST_VIEW_TIME), 1, 40, 1) in collect_sorted_rows(
        VersionedTable(spark, f"{tmp_path}/out/rankings").read()
    )


def test_query_command_runs_query_by_name(run, stored, odd_tables, capsys):
    run(f"query order_limit_sweep {odd_tables} OUT --print")
    assert len(stored("order_limit_sweep")) == 7
    assert "timeout_rate" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", [*batch.COMMANDS, *live.COMMANDS], ids=lambda command: command.name
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.name, "--help"])
    assert command.summary.split()[0] in capsys.readouterr().out


def test_rejects_duration_without_unit(capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args("hot-items in out --length 60".split())
    assert "one of ms, s, m, h, d" in capsys.readouterr().err
