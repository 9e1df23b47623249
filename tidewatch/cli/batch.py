"""Batch commands that process stored input and exit."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tidewatch.cli import options as opt
from tidewatch.operators.reports import ReportLayout, print_reports, publish_reports
from tidewatch.plans.defaults import SLIDING_HOUR, SLIDING_MINUTE
from tidewatch.plans.ingest.loading import load_lines
from tidewatch.plans.inputs import screen_access_lines, validate_behavior_lines
from tidewatch.plans.items import ranking as items
from tidewatch.plans.items.backfill import RankingStore
from tidewatch.plans.logins.alerts import run_burst_alerts, run_sequence_alerts
from tidewatch.plans.monitoring.queries import hourly_monitoring_overview
from tidewatch.plans.orders.payments import run_payment_status
from tidewatch.plans.traffic import ranking as urls
from tidewatch.sources.sinks import print_rows, replace_table
from tidewatch.sources.tables import BEHAVIOR_EVENTS, LOGIN_EVENTS, ORDER_EVENTS
from tidewatch.sources.text import LINE_KEY_COLUMNS, read_lines, read_numbered_lines

COMMANDS: list[opt.Command] = []

_QUERY_PACKAGES = (
    "ingest",
    "items",
    "logins",
    "monitoring",
    "orders",
    "shoppers",
    "traffic",
)
_TABLES = opt.Option("tables", "folder that holds each table as NAME.parquet")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each plan package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"tidewatch.plans.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _register_command(*options: opt.Option) -> Callable[[opt.Runner], opt.Runner]:
    def register(runner: opt.Runner) -> opt.Runner:
        COMMANDS.append(opt.Command.of(runner, options, runner))
        return runner

    return register


@_register_command(
    opt.LINES_INPUT,
    opt.OUTPUT,
    *opt.ranking_options(SLIDING_HOUR, items.TOP_ITEMS),
    opt.STRICT,
    opt.PRINT,
    *opt.report_options(items.ITEM_REPORT),
)
def hot_items(spark: SparkSession, args: Namespace) -> None:
    """Rank the most viewed items per sliding window, from behavior files."""
    lines = read_lines(spark, args.input)
    ranking = items.run_hot_items(
        lines, args.output, opt.window_from_args(args), args.top, args.strict
    )
    _present(
        ranking, "item_id", opt.report_layout_from_args(args, items.ITEM_REPORT), args
    )


@_register_command(
    opt.LINES_INPUT,
    opt.OUTPUT,
    *opt.ranking_options(SLIDING_MINUTE, urls.TOP_URLS),
    opt.ZONE,
    opt.STRICT,
    opt.PRINT,
    *opt.report_options(urls.URL_REPORT),
)
def hot_urls(spark: SparkSession, args: Namespace) -> None:
    """Rank the most requested URLs per sliding window, from web server logs."""
    lines = read_lines(spark, args.input)
    ranking = urls.run_hot_urls(
        lines, args.output, opt.window_from_args(args), args.top, args.zone, args.strict
    )
    _present(ranking, "url", opt.report_layout_from_args(args, urls.URL_REPORT), args)


@_register_command(
    opt.EVENTS_INPUT, opt.OUTPUT, opt.FORMAT, *opt.BURST_OPTIONS, opt.PRINT
)
def login_bursts(spark: SparkSession, args: Namespace) -> None:
    """Alert on bursts of failed logins."""
    events = LOGIN_EVENTS.read(spark, args.input, args.format)
    _show(
        run_burst_alerts(events, args.output, args.unit, args.horizon, args.min_count),
        args,
    )


@_register_command(
    opt.EVENTS_INPUT, opt.OUTPUT, opt.FORMAT, *opt.SEQUENCE_OPTIONS, opt.PRINT
)
def login_sequences(spark: SparkSession, args: Namespace) -> None:
    """Alert on rapid sequences of failed logins."""
    events = LOGIN_EVENTS.read(spark, args.input, args.format)
    _show(
        run_sequence_alerts(events, args.output, args.unit, args.repeats, args.limit),
        args,
    )


@_register_command(opt.EVENTS_INPUT, opt.OUTPUT, opt.FORMAT, opt.ORDER_LIMIT, opt.PRINT)
def order_status(spark: SparkSession, args: Namespace) -> None:
    """Classify each order creation event as paid on time or timed out."""
    _show(
        run_payment_status(
            ORDER_EVENTS.read(spark, args.input, args.format), args.output, args.limit
        ),
        args,
    )


@_register_command(opt.LINES_INPUT, *opt.TOPIC_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each line of the input text files to a topic."""
    opt.topic_from_args(args).publish(read_lines(spark, args.input))


@_register_command(opt.LINES_INPUT, opt.OUTPUT, opt.STRICT)
def load_behavior(spark: SparkSession, args: Namespace) -> None:
    """Load behavior files into a typed table."""
    lines = read_numbered_lines(spark, args.input)
    print(
        load_lines(
            validate_behavior_lines(lines), args.output, LINE_KEY_COLUMNS, args.strict
        )
    )


@_register_command(opt.LINES_INPUT, opt.OUTPUT, opt.ZONE, opt.STRICT)
def load_access_log(spark: SparkSession, args: Namespace) -> None:
    """Load web server logs into a typed table."""
    lines = read_numbered_lines(spark, args.input)
    print(
        load_lines(
            screen_access_lines(lines, args.zone),
            args.output,
            LINE_KEY_COLUMNS,
            args.strict,
        )
    )


@_register_command(
    opt.EVENTS_INPUT,
    opt.OUTPUT,
    opt.FORMAT,
    opt.Option(
        "--key",
        "what to count views of",
        choices=("item_id", "category_id", "user_id"),
        default="item_id",
    ),
    *opt.window_options(SLIDING_HOUR),
)
def window_counts(spark: SparkSession, args: Namespace) -> None:
    """Write view counts per key and sliding window."""
    events = BEHAVIOR_EVENTS.read(spark, args.input, args.format)
    items.write_window_counts(events, args.output, args.key, opt.window_from_args(args))


@_register_command(opt.EVENTS_INPUT, opt.OUTPUT, opt.FORMAT)
def store_history(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store of item counts and rankings from historical events, for later incremental merges."""
    RankingStore(spark, args.output).load_history(
        BEHAVIOR_EVENTS.read(spark, args.input, args.format)
    )


@_register_command(
    opt.LINES_INPUT,
    opt.OUTPUT,
    opt.Option("delivery", "name that identifies these files"),
    opt.STRICT,
    opt.PRINT,
)
def merge_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge new or late-arriving behavior files into a store of item counts and rankings."""
    _show(
        RankingStore(spark, args.output).merge(
            args.delivery, read_lines(spark, args.input), args.strict
        ),
        args,
    )


@_register_command(_TABLES, opt.OUTPUT, opt.PRINT)
def overview(spark: SparkSession, args: Namespace) -> None:
    """Run the item, URL, login and order analyses and write an hourly summary."""
    _show(hourly_monitoring_overview(spark, args.tables, args.output), args)


@_register_command(
    opt.Option(
        "name",
        "one of: %(choices)s",
        choices=sorted(discover_queries()),
        metavar="name",
    ),
    _TABLES,
    opt.OUTPUT,
    opt.PRINT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query with its default settings and write the result to a table of the same name."""
    _show(
        replace_table(
            discover_queries()[args.name](spark, args.tables),
            f"{args.output}/{args.name}",
        ),
        args,
    )


def _present(
    ranking: DataFrame, key: str, layout: ReportLayout | None, args: Namespace
) -> None:
    if layout is None:
        _show(ranking, args)
    else:
        print_reports(publish_reports(ranking, key, layout, args.output), args.print)


def _show(df: DataFrame, args: Namespace) -> None:
    if args.print:
        print_rows(df, args.print)
