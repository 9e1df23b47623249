"""Load raw lines into typed tables, quarantining malformed lines for repair."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tidewatch.functions.times import utc_date
from tidewatch.operators.screening import (
    QUARANTINE_TABLE,
    MalformedInputError,
    ValidationResult,
    ValidatedLines,
)
from tidewatch.sources.sinks import append_new_rows, replace_table

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The accepted and rejected line counts of one load, and the resulting typed table."""

    accepted: int
    rejected: int
    table: DataFrame

    def __str__(self) -> str:
        return f"{self.accepted + self.rejected} lines read, {self.accepted} accepted, {self.rejected} rejected"


def load_lines(
    lines: ValidatedLines,
    output_dir: str,
    key_cols: Sequence[str] = ("line_id",),
    strict: bool = False,
) -> LoadResult:
    """Append valid lines to ``<output_dir>/events`` and malformed lines to ``<output_dir>/quarantine``.

    Events are partitioned by event date. Lines whose ``key_cols`` are already stored are skipped, so loads are
    idempotent and resumable. In strict mode, any malformed line fails the load before events are written.
    """
    parsed = lines.stored()
    quarantine_path = f"{output_dir}/{QUARANTINE_TABLE}"
    append_new_rows(parsed.rejected, quarantine_path, key_cols)
    rejected_count = parsed.rejected.count()
    if strict and rejected_count:
        raise MalformedInputError(rejected_count, quarantine_path)

    events = parsed.accepted.withColumn("event_date", utc_date("ts"))
    counts_by_date = dict(events.groupBy("event_date").count().collect())
    table = append_new_rows(
        events,
        f"{output_dir}/events",
        key_cols,
        "event_date",
        col("event_date").isin(*counts_by_date),
    )
    result = LoadResult(sum(counts_by_date.values()), rejected_count, table)
    _LOG.info("%s: %s", output_dir, result)
    return result


def write_rejects(
    sources: Mapping[str, ValidationResult], output_dir: str
) -> DataFrame:
    """Write each source's malformed lines to ``<output_dir>/quarantine`` and their counts to ``<output_dir>/counts``."""
    labeled_dfs = (
        result.rejected.select(lit(name).alias("source"), "*")
        for name, result in sources.items()
    )
    rejected_df = replace_table(
        reduce(DataFrame.unionByName, labeled_dfs), f"{output_dir}/{QUARANTINE_TABLE}"
    )
    replace_table(
        rejected_df.groupBy("source", "reason").agg(count("*").alias("line_count")),
        f"{output_dir}/counts",
    )
    return rejected_df
