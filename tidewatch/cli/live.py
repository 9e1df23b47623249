"""Streaming commands that read from a topic or directory and resume from checkpoints."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import SparkSession

from tidewatch.cli import options as opt
from tidewatch.plans.defaults import SLIDING_HOUR, SLIDING_MINUTE
from tidewatch.plans.ingest.topic import start_archive
from tidewatch.plans.items import live as items
from tidewatch.plans.items.ranking import LIVE_ITEM_REPORT, TOP_ITEMS
from tidewatch.plans.logins import live as logins
from tidewatch.plans.logins.account_state import start_account_state
from tidewatch.plans.orders import live as orders
from tidewatch.plans.shoppers.activity import start_sessions
from tidewatch.plans.traffic import live as traffic
from tidewatch.plans.traffic.ranking import ALLOWED_LATENESS, TOP_URLS, URL_REPORT
from tidewatch.session import task_count
from tidewatch.sources.tables import BEHAVIOR_EVENTS, LOGIN_EVENTS, ORDER_EVENTS, Table
from tidewatch.streaming import feeds
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.layout import StateLayout
from tidewatch.streaming.topics import StartingPosition

JobStarter = Callable[[StreamJob, Namespace], None]

COMMANDS: list[opt.Command] = []

_TRIGGER_OPTIONS = (
    opt.Option("--every", "time between batches", type=opt.duration, default="5s"),
    opt.Option(
        "--once", "work off the input that is there, then stop", action="store_true"
    ),
    opt.Option(
        "--files-per-batch", "most files that one batch takes from a folder", type=int
    ),
)
_SHARDS = opt.Option(
    "--shards-per-task",
    "groups of keys in each task's state; fixed at the first start",
    type=int,
    default=StateLayout.shards_per_task,
)


def _subscription_options(
    default_position: StartingPosition = StartingPosition.LATEST,
) -> tuple[opt.Option, ...]:
    help_text = "where to join without saved progress: earliest or latest"
    return (
        *opt.TOPIC_OPTIONS,
        opt.Option(
            "--start", help_text, type=StartingPosition, default=default_position.value
        ),
    )


def _delay_option(default: timedelta = timedelta(0)) -> opt.Option:
    return opt.Option(
        "--delay",
        "how far an event may lag behind the latest one",
        type=opt.duration,
        default=default,
    )


def _job(*options: opt.Option) -> Callable[[JobStarter], JobStarter]:
    def register(start_job: JobStarter) -> JobStarter:
        def run(spark: SparkSession, args: Namespace) -> None:
            layout = StateLayout(
                task_count(spark),
                getattr(args, "shards_per_task", StateLayout.shards_per_task),
            )
            job = StreamJob(
                spark,
                args.output,
                None if args.once else args.every,
                getattr(args, "print", 0),
                layout,
            )
            try:
                start_job(job, args)
                job.wait()
            finally:
                job.stop()

        COMMANDS.append(
            opt.Command.of(start_job, (*options, opt.OUTPUT, *_TRIGGER_OPTIONS), run)
        )
        return start_job

    return register


@_job(
    *_subscription_options(),
    _delay_option(),
    *opt.ranking_options(SLIDING_HOUR, TOP_ITEMS),
    opt.PRINT,
    *opt.report_options(LIVE_ITEM_REPORT),
)
def watch_items(job: StreamJob, args: Namespace) -> None:
    """Rank the most viewed items per sliding window, from the behavior topic."""
    report_layout = opt.report_layout_from_args(args, LIVE_ITEM_REPORT)
    items.start_hot_items(
        job,
        _topic_feed(job, args),
        args.delay,
        opt.window_from_args(args),
        args.top,
        report_layout,
    )


@_job(
    *_subscription_options(),
    _delay_option(),
    *opt.ranking_options(SLIDING_HOUR, TOP_ITEMS),
)
def keep_item_dashboard(job: StreamJob, args: Namespace) -> None:
    """Maintain a table of provisional item rankings for open windows."""
    items.start_dashboard(
        job, _topic_feed(job, args), args.delay, opt.window_from_args(args), args.top
    )


@_job(
    *_subscription_options(),
    _delay_option(),
    *opt.window_options(SLIDING_HOUR),
    opt.PRINT,
)
def watch_audience(job: StreamJob, args: Namespace) -> None:
    """Estimate distinct viewers per sliding window."""
    items.start_audience_estimate(
        job, _topic_feed(job, args), args.delay, opt.window_from_args(args)
    )


@_job(*_subscription_options(StartingPosition.EARLIEST))
def archive_topic(job: StreamJob, args: Namespace) -> None:
    """Archive the behavior topic into a typed table."""
    start_archive(job, _topic_feed(job, args))


@_job(
    opt.EVENTS_INPUT,
    opt.FORMAT,
    _delay_option(),
    *opt.ranking_options(SLIDING_HOUR, TOP_ITEMS),
    opt.PRINT,
)
def watch_distinct_actions(job: StreamJob, args: Namespace) -> None:
    """Deduplicate redelivered shopper actions, then rank the most viewed items."""
    actions = _event_feed(job, BEHAVIOR_EVENTS, args.input, args)
    items.start_deduplicated_hot_items(
        job, actions, args.delay, opt.window_from_args(args), args.top
    )


@_job(opt.EVENTS_INPUT, opt.FORMAT, _delay_option(), opt.PRINT)
def watch_sessions(job: StreamJob, args: Namespace) -> None:
    """Summarize each shopper's sessions as they close."""
    start_sessions(job, _event_feed(job, BEHAVIOR_EVENTS, args.input, args), args.delay)


@_job(
    opt.LINES_INPUT,
    _delay_option(ALLOWED_LATENESS),
    *opt.ranking_options(SLIDING_MINUTE, TOP_URLS),
    opt.ZONE,
    opt.PRINT,
    *opt.report_options(URL_REPORT),
)
def watch_urls(job: StreamJob, args: Namespace) -> None:
    """Rank the most requested URLs per sliding window, as log files arrive."""
    report_layout = opt.report_layout_from_args(args, URL_REPORT)
    traffic.start_hot_urls(
        job,
        _line_feed(job, args),
        args.delay,
        opt.window_from_args(args),
        args.top,
        args.zone,
        report_layout,
    )


@_job(
    opt.LINES_INPUT,
    _delay_option(ALLOWED_LATENESS),
    *opt.window_options(SLIDING_MINUTE),
    opt.ZONE,
    opt.PRINT,
)
def watch_floods(job: StreamJob, args: Namespace) -> None:
    """Alert on IP addresses that flood the web server with requests."""
    traffic.start_flood_alerts(
        job,
        _line_feed(job, args),
        args.delay,
        opt.window_from_args(args),
        zone=args.zone,
    )


@_job(opt.LINES_INPUT, _delay_option(ALLOWED_LATENESS), opt.ZONE)
def route_late_lines(job: StreamJob, args: Namespace) -> None:
    """Split web server logs into on-time and late-arriving lines."""
    traffic.start_late_routing(job, _line_feed(job, args), args.delay, zone=args.zone)


@_job(
    opt.EVENTS_INPUT,
    opt.FORMAT,
    _delay_option(),
    *opt.BURST_OPTIONS,
    _SHARDS,
    opt.PRINT,
)
def watch_login_bursts(job: StreamJob, args: Namespace) -> None:
    """Alert on bursts of failed logins in real time."""
    events = _event_feed(job, LOGIN_EVENTS, args.input, args)
    logins.start_burst_alerts(
        job, events, args.delay, args.unit, args.horizon, args.min_count
    )


@_job(
    opt.EVENTS_INPUT,
    opt.FORMAT,
    _delay_option(),
    *opt.SEQUENCE_OPTIONS,
    _SHARDS,
    opt.PRINT,
)
def watch_login_sequences(job: StreamJob, args: Namespace) -> None:
    """Alert on rapid sequences of failed logins in real time."""
    events = _event_feed(job, LOGIN_EVENTS, args.input, args)
    logins.start_sequence_alerts(
        job, events, args.delay, args.unit, args.repeats, args.limit
    )


@_job(
    opt.Option("actions", "folder of typed shopper actions"),
    opt.Option("logins", "folder of login events"),
    opt.FORMAT,
    _delay_option(),
    _SHARDS,
    opt.PRINT,
)
def watch_purchases(job: StreamJob, args: Namespace) -> None:
    """Flag purchases that follow repeated login failures."""
    actions = _event_feed(job, BEHAVIOR_EVENTS, args.actions, args)
    logins.start_purchase_alerts(
        job, actions, _event_feed(job, LOGIN_EVENTS, args.logins, args), args.delay
    )


@_job(opt.EVENTS_INPUT, opt.FORMAT)
def keep_account_state(job: StreamJob, args: Namespace) -> None:
    """Maintain a table of each account's last successful login and subsequent failures."""
    start_account_state(job, _event_feed(job, LOGIN_EVENTS, args.input, args))


@_job(
    opt.EVENTS_INPUT, opt.FORMAT, _delay_option(), opt.ORDER_LIMIT, _SHARDS, opt.PRINT
)
def watch_orders(job: StreamJob, args: Namespace) -> None:
    """Report on-time payments and emit timeouts for orders not paid by the deadline."""
    orders.start_payment_status(
        job, _event_feed(job, ORDER_EVENTS, args.input, args), args.delay, args.limit
    )


@_job(
    opt.EVENTS_INPUT,
    opt.FORMAT,
    _delay_option(),
    opt.ORDER_LIMIT,
    _SHARDS,
    *opt.window_options(SLIDING_HOUR),
    opt.PRINT,
)
def watch_timeout_rate(job: StreamJob, args: Namespace) -> None:
    """Report the order timeout rate per sliding window."""
    events = _event_feed(job, ORDER_EVENTS, args.input, args)
    orders.start_timeout_rate(
        job, events, args.delay, args.limit, opt.window_from_args(args)
    )


@_job(opt.EVENTS_INPUT, opt.FORMAT)
def keep_order_state(job: StreamJob, args: Namespace) -> None:
    """Maintain a table of each order's current state."""
    orders.start_order_state(job, _event_feed(job, ORDER_EVENTS, args.input, args))


def close_feed(spark: SparkSession, args: Namespace) -> None:
    """Signal end of input for a source directory so that its streaming jobs flush all pending results."""
    feeds.close_feed(spark, args.input, args.format)


COMMANDS.append(
    opt.Command.of(
        close_feed,
        (
            opt.Option("input", "the followed folder"),
            opt.Option("format", "its file format, such as text or parquet"),
        ),
        close_feed,
    )
)


def _topic_feed(job: StreamJob, args: Namespace) -> feeds.Feed:
    return opt.topic_from_args(args).subscribe(job, args.start)


def _line_feed(job: StreamJob, args: Namespace) -> feeds.Feed:
    return feeds.line_feed(job.spark, args.input, args.files_per_batch)


def _event_feed(job: StreamJob, table: Table, path: str, args: Namespace) -> feeds.Feed:
    return feeds.folder_feed(
        job.spark, path, table.schema, args.format, args.files_per_batch
    )
