"""Parsers for two text formats: comma-separated user behavior events and space-separated access logs.

Parsing has three steps, each using the columns from the previous one:
split ``line_text`` into fields, cast the fields to typed columns, and assign an error code to malformed lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    get,
    isnull,
    rtrim,
    size,
    to_utc_timestamp,
    try_validate_utf8,
    unix_seconds,
    when,
)

from tidewatch.functions.times import TimeUnit, from_epoch, from_utc_ntz, is_valid_epoch

NOT_TEXT = "not_text"
EMPTY = "empty"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
BAD_TIME = "bad_time"

# Spark's casts ignore surrounding whitespace, so numbers and timestamps are also validated by regex.
_INTEGER = "[+-]?[0-9]++"
_BEHAVIOR_PATTERN = rf"\A{_INTEGER},{_INTEGER},{_INTEGER},[^,]*+,{_INTEGER}(?:,|\z)"
_LOG_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


class LineFormat(Protocol):
    def split(self, line: Column) -> Column:
        """Split a line into fields, leaving any extra fields unsplit in the last element."""

    def typed(self, fields: Column) -> dict[str, Column]:
        """Return the typed column expressions, keyed by column name."""

    def defect(self, line: Column, fields: Column) -> Column:
        """Return the line's first validation error, or null if it is valid. Requires the typed columns."""


class BehaviorFormat:
    """Parser for unquoted ``user,item,category,behavior,epoch seconds`` lines."""

    _FIELDS = 5

    def split(self, line: Column) -> Column:
        return F.split(line, ",", self._FIELDS + 1)

    def typed(self, fields: Column) -> dict[str, Column]:
        return {
            "user_id": get(fields, 0).try_cast("bigint"),
            "item_id": get(fields, 1).try_cast("bigint"),
            "category_id": get(fields, 2).try_cast("int"),
            "behavior": get(fields, 3),
            "ts": from_epoch(self._seconds(fields), TimeUnit.SECONDS),
        }

    def defect(self, line: Column, fields: Column) -> Column:
        has_invalid_id = isnull("user_id") | isnull("item_id") | isnull("category_id")
        return (
            _structure_error(line, fields, self._FIELDS)
            .when(has_invalid_id | ~line.rlike(_BEHAVIOR_PATTERN), BAD_NUMBER)
            .when(
                isnull("ts"),
                when(self._seconds(fields).isNull(), BAD_NUMBER).otherwise(BAD_TIME),
            )
        )

    @staticmethod
    def _seconds(fields: Column) -> Column:
        return get(fields, 4).try_cast("bigint")


@dataclass(frozen=True)
class AccessLogFormat:
    """Parser for ``ip user - dd/MM/yyyy:HH:mm:ss offset method url`` lines, delimited by single spaces.

    Timestamps are interpreted in the time zone ``zone``; the logged UTC offset is not trusted.
    """

    zone: str = "UTC"

    _TOKENS = 7

    def split(self, line: Column) -> Column:
        return F.split(rtrim(line), " ", self._TOKENS + 1)

    def typed(self, fields: Column) -> dict[str, Column]:
        return {
            "ip": get(fields, 0),
            "user_id": get(fields, 1),
            "ts": self._time(get(fields, 3)),
            "method": get(fields, 5),
            "url": get(fields, 6),
        }

    def defect(self, line: Column, fields: Column) -> Column:
        has_bad_time = isnull("ts") | ~is_valid_epoch(
            unix_seconds("ts"), TimeUnit.SECONDS
        )
        return _structure_error(line, fields, self._TOKENS).when(has_bad_time, BAD_TIME)

    def _time(self, text: Column) -> Column:
        date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
        ts = from_utc_ntz(
            concat_ws(" ", date, text.substr(12, 8)).try_cast("timestamp_ntz")
        )
        return when(
            text.rlike(_LOG_TIME_PATTERN),
            ts if self.zone == "UTC" else to_utc_timestamp(ts, self.zone),
        )


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def _structure_error(line: Column, fields: Column, min_fields: int) -> Column:
    return (
        when(line.isNull(), NOT_TEXT)
        .when(line == "", EMPTY)
        .when(size(fields) < min_fields, TOO_FEW_FIELDS)
    )
