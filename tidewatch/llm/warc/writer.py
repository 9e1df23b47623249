"""Write web pages as WARC files with payload deduplication."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct

from tidewatch.llm.files import create_output_folder, create_file
from tidewatch.llm.tables import stage
from tidewatch.llm.warc.records import compute_payload_digest, serialize_record
from tidewatch.llm.words import split_batches
from tidewatch.operators.skew import salted_join

# Custom WARC header fields that link records to their source rows.
PAGE_ID = "Page-ID"
ORIGINAL_PAGE_ID = "Refers-To-Page-ID"

_DEFAULT_URL = "about:blank"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per ``page_id, url, html`` row to a new shared folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a ``response``, and the others as ``revisit`` records that refer to it. Each task writes one file with one
    gzip member per record, or uncompressed if ``gzip_level`` is ``None``. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    Null ``html`` is treated as empty, and payloads are never truncated. A null or empty URL becomes ``about:blank``,
    and invalid URL characters are percent-encoded. Null ids sort lowest. Rows that tie for the largest id are all
    written as responses, and duplicate rows each produce a record. Other columns are ignored, and empty input
    produces no files.
    """
    create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    df = df.withColumn("key", struct("page_id", sha2("payload", 256).alias("content")))
    revisits = _find_revisits(df.where(length("payload") >= min_revisit_bytes))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "payload")
        record_count = 0
        if (first_chunk := next(chunks, None)) is not None:
            filename = f"pages-{TaskContext.get().partitionId():06d}.warc" + (
                "" if gzip_level is None else ".gz"
            )
            with create_file(folder, filename) as file:
                for chunk in chain([first_chunk], chunks):
                    file.write(
                        b"".join(
                            serialize_record(*_record(page, date), gzip_level)
                            for page in chunk.to_pylist()
                        )
                    )
                    record_count += len(chunk)
        yield pa.record_batch({"records": [record_count]})

    partition_counts = (
        df.join(revisits, "key", "left")
        .drop("key")
        .mapInArrow(write_partition, "records long")
    )
    return partition_counts.agg(F.sum("records")).first()[0] or 0


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return ``key, original`` for each page that duplicates another's payload, without shuffling payloads."""
    keys = stage(pages.select("key.*", "url"), "payloads")
    max_id_page = F.max(struct("page_id", "url"))
    originals = keys.groupBy("content").agg(
        max_id_page.alias("original"), count("*").alias("n")
    )
    duplicates = salted_join(
        keys, originals.where(col("n") > 1), "content", by="page_id"
    )
    duplicates = duplicates.where(~col("page_id").eqNullSafe(col("original.page_id")))
    return stage(
        duplicates.select(
            struct("page_id", "content").alias("key"), "original"
        ).distinct(),
        "revisits",
    )


def _record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    payload = page["payload"]
    original = page["original"]
    digest = compute_payload_digest(page["payload"])
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    if not original:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_ID: original["page_id"],
    }
    return fields | revisit_fields, http_header


def _target_uri(page: dict) -> str:
    return quote(page["url"] or _DEFAULT_URL, safe=string.punctuation)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so revisits can derive their original's id and task retries reproduce it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest, date))).urn}>"
