"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

import tidewatch
from tidewatch.cli import batch, live
from tidewatch.operators.screening import MalformedInputError
from tidewatch.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewatch", description=tidewatch.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *live.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    try:
        args.run(spark or build_session(f"tidewatch {args.command}"), args)
    except MalformedInputError as error:
        print(f"tidewatch: {error}", file=sys.stderr)
        return 1
    return 0
