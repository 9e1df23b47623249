"""Tests for writing and reading WARC files. The pages are synthetic, and some files are deliberately corrupted."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import row_multiset, random_text, with_conflicting_columns
from tidewatch.llm.queries import warc_round_trip
from tidewatch.llm.warc.reader import read_warc
from tidewatch.llm.warc.records import serialize_record
from tidewatch.llm.warc.writer import write_warc

EMBEDDED_RECORD = serialize_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy", None
).decode()


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def test_round_trips_edge_case_pages(spark, tmp_path):
    long_text = random_text("long", 100_000)
    url = "http://example.org/"
    rows = [
        (1, url, "é"),
        (3, None, "é"),
        (2, "a\r\n\r\nb c", "é"),
        (None, url, "é"),
        (3, None, "é"),
        (1, url, "é"),
    ]
    rows += [
        (4, url, None),
        (5, "", ""),
        (6, url, EMBEDDED_RECORD * 3),
        (7, url, long_text),
        (None, url, "alone"),
        (1, url, "other"),
    ]
    refers_to = [3, None, 3, 3, None, 3, 5, None, None, None, None, None]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))

    def build_expected_row(page_id, html, original_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    actual_df = warc_round_trip(spark, str(tmp_path))
    assert row_multiset(actual_df) == row_multiset(
        build_expected_row(row[0], row[2], original_id)
        for row, original_id in zip(rows, refers_to)
    )


def test_revisit_records_reference_response_and_skip_small_payloads(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", "tiny" if n < 2 else "large") for n in range(4)
    ]
    assert write_warc(pages(spark, rows), str(tmp_path), min_revisit_bytes=5) == 4
    records = read_warc(spark, str(tmp_path)).orderBy("url").collect()
    assert [record.payload for record in records] == [b"tiny", b"tiny", None, b"large"]
    assert records[2].fields["warc-refers-to"] == records[3].fields["warc-record-id"]
    assert records[2].fields["warc-refers-to-target-uri"] == records[3].url
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
            for file in tmp_path.glob("*.warc.gz")
        )
        == 4
    )


@pytest.mark.parametrize(
    ("gzip_level", "split_bytes"), [(None, 97), (0, 700), (None, 1 << 20)]
)
def test_embedded_archives_are_not_parsed_as_records(
    spark, tmp_path, gzip_level, split_bytes
):
    inner = serialize_record({"WARC-Type": "resource"}, b"inner", gzip_level)
    # Without its trailing CRLFs, an uncompressed embedded record ends at the same offset as the enclosing record.
    blocks = [
        inner * 4,
        b"",
        inner[:-4],
        b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n",
        inner + b"x" * 500,
        b"last",
    ] * 2
    records = [
        serialize_record({"WARC-Type": "resource"}, block, gzip_level)
        for block in blocks
    ]
    (tmp_path / ("a b%.warc" if gzip_level is None else "a.warc.gz")).write_bytes(
        b"".join(records)
    )
    (tmp_path / "empty.warc").touch()

    actual_df = read_warc(spark, str(tmp_path), split_bytes).select("offset", "payload")
    assert row_multiset(actual_df) == row_multiset(
        (sum(map(len, records[:n])), block) for n, block in enumerate(blocks)
    )


def test_truncated_record_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        (EMBEDDED_RECORD + EMBEDDED_RECORD[:-7] + EMBEDDED_RECORD).encode()
    )
    with pytest.raises(
        PythonException, match=f"no whole WARC record at offset {len(EMBEDDED_RECORD)}"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path), gzip_level=None) == 0
    assert read_warc(spark, str(tmp_path)).isEmpty()
