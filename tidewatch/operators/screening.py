"""Validate raw input and split it into typed rows and rejected rows. Supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tidewatch.functions.lines import BAD_TIME, LineFormat
from tidewatch.functions.times import TimeUnit, from_epoch, is_valid_epoch
from tidewatch.sources.sinks import materialize, replace_table

QUARANTINE_TABLE = "quarantine"


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters malformed rows."""

    def __init__(self, count: int, quarantine_path: str) -> None:
        super().__init__(f"{count} malformed rows; see {quarantine_path}")


@dataclass(frozen=True)
class ValidationResult:
    """Validated input. Each row is either typed in ``accepted`` or unchanged with a ``reason`` in ``rejected``.

    Both are cheap selections from ``source``, so caching ``source`` avoids reading and parsing the input twice.
    """

    accepted: DataFrame
    rejected: DataFrame
    source: DataFrame

    def set_aside(self, output_dir: str, strict: bool = False) -> DataFrame:
        """Overwrite ``<output_dir>/quarantine`` with the rejected rows and return the accepted rows.

        Raises :class:`MalformedInputError` if ``strict`` is set and any row was rejected.
        """
        quarantine_path = f"{output_dir}/{QUARANTINE_TABLE}"
        quarantine_df = replace_table(self.rejected, quarantine_path)
        row_weight = (
            col("line_count") if "line_count" in quarantine_df.columns else lit(1)
        )
        if strict and (
            rejected_count := quarantine_df.agg(F.sum(row_weight)).first()[0]
        ):
            raise MalformedInputError(rejected_count, quarantine_path)
        return self.accepted


@dataclass(frozen=True)
class ValidatedLines(ValidationResult):
    """Validated text lines. Reading both outputs directly parses every line twice; these methods parse once."""

    def stored(self) -> ValidationResult:
        """Materialize the parsed lines and return a result backed by that table. Only rejected rows keep raw text."""
        reject_struct = when(isnotnull("reason"), struct(self.rejected.columns)).alias(
            "_reject"
        )
        return _split_by_validity(
            materialize(
                self.source.select(*self.accepted.columns, reject_struct),
                "parsed-lines",
            )
        )

    def count_by(
        self, group_cols: Mapping[str, Column], condition: Column | bool = True
    ) -> ValidationResult:
        """Compute ``line_count`` in one pass per distinct rejected row and per group of lines matching ``condition``."""
        is_rejected = isnotnull("reason")
        reject_struct = when(is_rejected, struct(self.rejected.columns)).alias(
            "_reject"
        )
        counts_df = materialize(
            self.source.where(is_rejected | condition)
            .groupBy(
                reject_struct,
                *(
                    when(~is_rejected, column).alias(name)
                    for name, column in group_cols.items()
                ),
            )
            .agg(F.count("*").alias("line_count")),
            "line-counts",
        )
        return _split_by_validity(counts_df, "line_count")


def _split_by_validity(df: DataFrame, *shared_cols: str) -> ValidationResult:
    return ValidationResult(
        accepted=df.where(isnull("_reject")).drop("_reject"),
        rejected=df.where(isnotnull("_reject")).select("_reject.*", *shared_cols),
        source=df,
    )


def validate_lines(lines: DataFrame, line_format: LineFormat) -> ValidatedLines:
    """Parse and validate ``line_text``, preserving all other columns."""
    text, fields = col("line_text"), col("pieces")
    typed_struct = struct(
        *(value.alias(name) for name, value in line_format.typed(fields).items())
    )
    # The three generators block predicate pushdown. Without them, every downstream filter on a
    # typed column would split, cast and validate the line again.
    parsed_df = (
        lines.withColumn("pieces", explode(array(line_format.split(text))))
        .select("*", inline(array(typed_struct)))
        .withColumn("reason", explode(array(line_format.defect(text, fields))))
    )
    return ValidatedLines(
        accepted=parsed_df.where(isnull("reason")).drop(
            "line_text", "pieces", "reason"
        ),
        rejected=parsed_df.where(isnotnull("reason")).select(*lines.columns, "reason"),
        source=parsed_df,
    )


def validate_events(
    events: DataFrame, unit: TimeUnit, *required_cols: str
) -> ValidationResult:
    """Accept typed events with a valid ``event_time`` (converted to ``ts``) and no nulls in ``required_cols``."""
    epoch = col("event_time")
    checks = {f"no_{name}": col(name).isNotNull() for name in required_cols}
    checks[BAD_TIME] = epoch.isNotNull() & is_valid_epoch(epoch, unit)

    accepted_df = events
    for is_valid in checks.values():
        accepted_df = accepted_df.where(is_valid)
    reason = coalesce(*(when(~is_valid, name) for name, is_valid in checks.items()))
    return ValidationResult(
        accepted=accepted_df.withColumn("ts", from_epoch(epoch, unit)).drop(
            "event_time"
        ),
        rejected=events.withColumn("reason", reason).where(col("reason").isNotNull()),
        source=events,
    )
