"""Column expression helpers that keep per-row cost near-linear, regardless of the number of matches in a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    element_at,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
)

_CHUNK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return element_at(transform(array(value), body), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array in O(log n) passes. ``combine`` must have identity 0."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr)).cast("int")), arr, scan_step
        ),
    )


def split_into_chunks(text: Column) -> Column:
    """Split text into fixed-size chunks, so that ``substring``, which scans from the start, only has to read a few."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def between(chunks: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a chunked text, using zero-based code point offsets."""
    length = greatest(end - start, lit(0))
    covering_chunks = F.slice(
        chunks,
        (start / _CHUNK_CHARS).cast("int") + 1,
        (length / _CHUNK_CHARS).cast("int") + 2,
    )
    return substring(array_join(covering_chunks, ""), start % _CHUNK_CHARS + 1, length)
