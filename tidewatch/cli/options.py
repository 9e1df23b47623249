"""Command-line options shared by multiple commands."""

from __future__ import annotations

import re
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession

from tidewatch.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND, TimeUnit
from tidewatch.operators.reports import ReportLayout
from tidewatch.operators.sliding import SlidingWindow
from tidewatch.plans.logins import alerts
from tidewatch.plans.orders.payments import PAYMENT_LIMIT
from tidewatch.streaming.topics import FolderTopic, KafkaTopic, Topic

_DURATION_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_KAFKA_SCHEME = "kafka://"

Runner = Callable[[SparkSession, Namespace], None]


class Option:
    """An ``argparse`` argument definition for a command."""

    def __init__(self, flag: str, help_text: str, **kwargs: Any) -> None:
        self.flag = flag
        self.settings = {
            "help": help_text
            + (" (default: %(default)s)" if "default" in kwargs else ""),
            **kwargs,
        }


@dataclass(frozen=True)
class Command:
    name: str
    summary: str
    options: tuple[Option, ...]
    run: Runner

    @classmethod
    def of(cls, func: Callable, options: tuple[Option, ...], run: Runner) -> Command:
        """Create a command named after ``func``, using its docstring as the summary."""
        return cls(func.__name__.replace("_", "-"), func.__doc__, options, run)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``10s``, ``5m``, ``1h`` or ``2d``."""
    match = re.fullmatch(r"([0-9]+)(ms|s|m|h|d)", text)
    if not match:
        raise ArgumentTypeError(
            f"expected a number and one of {', '.join(_DURATION_UNITS)}, not {text!r}"
        )
    return int(match[1]) * _DURATION_UNITS[match[2]]


def time_unit(text: str) -> TimeUnit:
    if text.upper() not in TimeUnit.__members__:
        raise ArgumentTypeError(f"expected seconds or milliseconds, not {text!r}")
    return TimeUnit[text.upper()]


LINES_INPUT = Option("input", "folder of text files")
EVENTS_INPUT = Option("input", "folder of typed events")
FORMAT = Option(
    "--format",
    "file format of the events, such as parquet, json or csv",
    default="parquet",
)
OUTPUT = Option("output", "folder under which the job keeps its tables")
PRINT = Option(
    "--print",
    "also print up to this many results",
    type=int,
    nargs="?",
    const=1000,
    default=0,
)
STRICT = Option("--strict", "fail if any line is malformed", action="store_true")
ZONE = Option("--zone", "time zone in which the log is written", default="UTC")
UNIT = Option(
    "--unit",
    "unit of event_time: seconds or milliseconds",
    type=time_unit,
    default="milliseconds",
)
ORDER_LIMIT = Option(
    "--limit", "time allowed for payment", type=duration, default=PAYMENT_LIMIT
)
TOPIC_OPTIONS = (
    Option(
        "broker",
        f"{_KAFKA_SCHEME}HOST:PORT[,HOST:PORT...], or a folder that holds topics",
    ),
    Option("topic", "name of the topic"),
    Option(
        "--kafka-option",
        "a setting for Spark's Kafka connector",
        action="append",
        metavar="KEY=VALUE",
    ),
)
BURST_OPTIONS = (
    UNIT,
    Option(
        "--horizon",
        "time after which a failure's timer fires",
        type=duration,
        default=alerts.BURST_HORIZON,
    ),
    Option(
        "--min-count",
        "failures that make a burst",
        type=int,
        default=alerts.BURST_MIN_FAILURES,
    ),
)
SEQUENCE_OPTIONS = (
    UNIT,
    Option(
        "--repeats",
        "failures that must follow the first",
        type=int,
        default=alerts.SEQUENCE_REPEATS,
    ),
    Option(
        "--limit",
        "time that a sequence must stay under",
        type=duration,
        default=alerts.SEQUENCE_LIMIT,
    ),
)


def window_options(window: SlidingWindow) -> tuple[Option, ...]:
    return (
        Option(
            "--length",
            "length of a window, such as 90s, 5m or 1h",
            type=duration,
            default=window.length,
        ),
        Option(
            "--slide",
            "time from one window to the next",
            type=duration,
            default=window.slide,
        ),
    )


def window_from_args(args: Namespace) -> SlidingWindow:
    return SlidingWindow(args.length, args.slide)


def ranking_options(window: SlidingWindow, top_n: int) -> tuple[Option, ...]:
    return (
        *window_options(window),
        Option("--top", "places in a ranking", type=int, default=top_n),
    )


def report_options(layout: ReportLayout) -> tuple[Option, ...]:
    options = (
        Option(f"--{name.replace('_', '-')}", "replaces this text of the reports")
        for name in asdict(layout)
    )
    return (
        Option("--report", "render the rankings as text reports", action="store_true"),
        *options,
    )


def report_layout_from_args(
    args: Namespace, layout: ReportLayout
) -> ReportLayout | None:
    overrides = {
        name: text
        for name in asdict(layout)
        if (text := getattr(args, name)) is not None
    }
    return replace(layout, **overrides) if args.report else None


def topic_from_args(args: Namespace) -> Topic:
    if args.broker.startswith(_KAFKA_SCHEME):
        options = dict(option.split("=", 1) for option in args.kafka_option or [])
        return KafkaTopic(args.broker.removeprefix(_KAFKA_SCHEME), args.topic, options)
    return FolderTopic(
        f"{args.broker}/{args.topic}",
        files_per_batch=getattr(args, "files_per_batch", None),
    )
