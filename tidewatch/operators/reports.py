"""Render rankings as text reports for the shop's operators."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from tidewatch.functions.times import format_utc
from tidewatch.sources.sinks import replace_table

REPORTS, TEXT = "reports", "text"


@dataclass(frozen=True)
class ReportLayout:
    """The static text of a report. ``opening`` and ``closing`` must include their own newlines."""

    opening: str
    time_label: str
    key_label: str
    count_label: str
    closing: str


def render_reports(ranking: DataFrame, key: str, layout: ReportLayout) -> DataFrame:
    """Render one ``report`` per ``window_end``: a header, the UTC timestamp, one line per rank, and a footer."""

    def format_rank_line(entry: Column) -> Column:
        format_args = [
            entry["rank"],
            lit(layout.key_label),
            entry[key],
            lit(layout.count_label),
            entry["view_count"],
        ]
        return format_string("No%s:  %s=%s  %s=%s\n", *format_args)

    report = concat(
        lit(layout.opening + layout.time_label),
        format_utc("window_end"),
        when(format_utc("window_end").contains("."), "\n").otherwise(".0\n"),
        array_join(transform("places", format_rank_line), ""),
        lit(layout.closing),
    )
    return (
        ranking.groupBy("window_end")
        .agg(
            sort_array(collect_list(struct("rank", key, "view_count"))).alias("places")
        )
        .select("window_end", report.alias("report"))
    )


def publish_reports(
    ranking: DataFrame, key: str, layout: ReportLayout, output_dir: str
) -> DataFrame:
    """Overwrite the table ``<output_dir>/reports`` and the UTF-8 files in ``<output_dir>/text``.

    Reading the files in filename order yields the reports in window order.
    """
    reports = replace_table(
        render_reports(ranking, key, layout), f"{output_dir}/{REPORTS}"
    )
    to_text_rows(reports).write.mode("overwrite").text(f"{output_dir}/{TEXT}")
    return reports


def to_text_rows(reports: DataFrame) -> DataFrame:
    """Sort reports by window and strip the trailing newline, which Spark's text writer adds back."""
    return reports.orderBy("window_end").select(regexp_replace("report", r"\n\z", ""))


def print_reports(reports: DataFrame, limit: int) -> None:
    """Print the first ``limit`` reports in window order, with a notice on stderr if the output is truncated."""
    rows = reports.orderBy("window_end").take(limit + 1)
    for row in rows[:limit]:
        print(row.report, end="")
    if len(rows) > limit:
        print(
            f"only the first {limit} reports are shown; the table {REPORTS} has all",
            file=sys.stderr,
        )
