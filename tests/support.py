"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import itertools
import json
import os
import time
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tidewatch.plans.definitions import load_sql_definition
from tidewatch.session import MIN_HOT_KEY_ROWS
from tidewatch.streaming.feeds import close_feed, folder_feed
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.layout import StateLayout

# 2025-03-01 00:00:00 UTC, the base time for handwritten test cases.
START_EPOCH_SECONDS = 1740787200

# Triggers hot-key handling even in the smallest tables.
LOW_HOT_KEY_THRESHOLD_CONF = {MIN_HOT_KEY_ROWS: "2"}

# Both layouts keep state in the shortest time slices; the second also treats any three events arriving together as a hot key.
FINE_GRAINED_LAYOUT = StateLayout(tasks=2, shards_per_task=1, slice_seconds=1)
LOW_HOT_KEY_THRESHOLD_LAYOUT = replace(
    FINE_GRAINED_LAYOUT, min_shares=10_000, min_crowd=2
)

_EVENT_TYPES = {"F": "fail", "S": "success", "C": "create", "P": "pay", "X": "cancel"}


def at(seconds: float, start: int = START_EPOCH_SECONDS) -> datetime:
    """Return the naive UTC datetime ``seconds`` after ``start``."""
    return datetime(1970, 1, 1) + timedelta(seconds=start) + timedelta(seconds=seconds)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _normalize_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_sql_rows(
    data_dir: str, name: str, statement: str = "SELECT * FROM defined"
) -> list[tuple]:
    """Register a SQL definition as the DuckDB view ``defined``, run ``statement`` and return the sorted rows."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        conn.execute(f"CREATE VIEW defined AS {load_sql_definition(name)}")
        return _normalize_rows(conn.execute(statement).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal as multisets, rounding floats to nine decimals and reporting only the differences."""

    def count_rows(rows: list[tuple]) -> Counter:
        return Counter(
            tuple(
                f"{value:.9f}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    unexpected = count_rows(actual) - count_rows(expected)
    missing = count_rows(expected) - count_rows(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:5]}, missing {list(missing)[:5]}"


def parse_event_script(script: str) -> list[tuple[str, int]]:
    """Parse a script into (event type, epoch ms) pairs; ``"F0 S0.5"`` is a failure at the base time and a success 0.5s later."""
    return [
        (
            _EVENT_TYPES[token[0]],
            START_EPOCH_SECONDS * 1000 + int(float(token[1:]) * 1000 + 0.5),
        )
        for token in script.split()
    ]


def count_state_rows(job: StreamJob) -> int:
    """Count the state store rows across a job's queries as of their last micro-batch."""
    return sum(
        operator.numRowsTotal
        for query in job.queries
        for operator in query.lastProgress.stateOperators
    )


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a micro-batch and committing it."""
    for commits_dir in output_dir.glob("_progress/*/commits"):
        last_commit = max(
            (file for file in commits_dir.iterdir() if file.name.isdigit()),
            key=lambda file: int(file.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


class InputFolder:
    """An input directory where each write adds one file with a later modification time than the previous one."""

    def __init__(self, input_dir: Path) -> None:
        input_dir.mkdir(parents=True)
        self.path = str(input_dir)
        self._stamps = itertools.count(int(time.time()) - 3600)

    def lines(self, *lines: str) -> None:
        mtime = next(self._stamps)
        temp_file = Path(self.path, f".{mtime}")
        temp_file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        os.utime(temp_file, (mtime, mtime))
        temp_file.rename(Path(self.path, f"{mtime}.txt"))

    def records(self, *records: Mapping) -> None:
        self.lines(*(json.dumps(record) for record in records))


class StreamJobHarness:
    """A test harness that restarts a streaming job for each new input file."""

    def __init__(
        self, spark, base_dir, table, start, layout=FINE_GRAINED_LAYOUT, **settings
    ):
        self.spark = spark
        self.folder = base_dir
        self.table = table
        self.start = start
        self.settings = settings
        self.layout = layout
        self.inbox = InputFolder(base_dir / "in")

    def deliver(self, *records):
        self.inbox.records(*records)
        return self.run()

    def close(self):
        close_feed(self.spark, self.inbox.path, "json")
        return self.run()

    def run(self):
        job = StreamJob(self.spark, str(self.folder / "out"), layout=self.layout)
        feed = folder_feed(
            self.spark, self.inbox.path, self.table.schema, "json", files_per_batch=1
        )
        self.started = self.start(job, feed, **self.settings)
        job.wait()
        return job


def _normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def nulls_first_key(row):
        return [(value is not None, value) for value in row]

    return sorted(
        (tuple(map(strip_timezone, row)) for row in rows), key=nulls_first_key
    )
