"""Read WARC files in parallel splits without mistaking payload content for record boundaries.

A task cannot tell where the first record of its split starts, because a payload may itself contain a WARC file.
Each task therefore lists every offset that parses as a record, along with the offset of its successor. The real
records are those reachable from the start of the file. Pointer jumping finds them in a logarithmic number of
steps: first within each split, to find each chain's exit offset, and then across splits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from io import BufferedReader

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidewatch.llm.arrays import lookup_indices
from tidewatch.llm.files import open_file
from tidewatch.llm.tables import stage
from tidewatch.llm.warc.records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Record,
    compute_payload_digest,
    read_record,
    successor,
)
from tidewatch.session import task_count

_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_FIELDS = pa.map_(pa.string(), pa.string())
_OFFSETS = pa.list_(pa.int64())
_SPLIT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "offsets": _OFFSETS,
        "successors": _OFFSETS,
        "exits": _OFFSETS,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": _FIELDS,
        "http_fields": _FIELDS,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per record, regardless of ``split_bytes``.

    The columns are ``file, offset, record_type, url, fields, http_fields, payload, payload_digest``. Both header
    maps have lowercase keys. The digest is computed from the payload, except for revisit records, which have no
    payload and use the digest from their header. Records may span splits. An empty folder or file produces no
    rows. A truncated or corrupt record raises an error, because the records after it cannot be trusted.
    """
    listing_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    file_name = substring_index("path", "/", -1)
    files_df = listing_df.where(col("length") > 0).select(
        file_name.alias("file"), col("length").alias("size")
    )
    splits_df = files_df.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    splits_df = splits_df.withColumn(
        "end", least(col("start") + split_bytes, "size")
    ).repartition(task_count(spark))
    candidates_df = splits_df.mapInArrow(
        lambda batches: _scan_splits(batches, folder), from_arrow_schema(_SPLIT_SCHEMA)
    )
    candidates_df = stage(candidates_df, "warc-candidates")

    max_hops = (candidates_df.agg(F.max("start")).first()[0] or 0) // split_bytes
    entries_df = _entries(candidates_df, max_hops).withColumn(
        "start", col("entry") - col("entry") % split_bytes
    )
    reachable_df = (
        candidates_df.drop("exits")
        .join(entries_df, ["file", "start"])
        .repartition(task_count(spark))
    )
    return reachable_df.mapInArrow(
        lambda batches: _read_splits(batches, folder), from_arrow_schema(_RECORD_SCHEMA)
    )


def _scan_splits(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate record offsets, their successors, and where each chain ends or exits the split."""
    for split, file, is_gzip in _open_splits(batches, folder):
        magic = GZIP_MAGIC if is_gzip else PLAIN_MAGIC
        file.seek(split["start"])
        content = file.read(split["end"] - split["start"] + len(magic) - 1)
        magic_offsets = (
            split["start"] + match.start()
            for match in re.finditer(re.escape(magic), content)
        )
        edges = [
            (offset, end)
            for offset in magic_offsets
            if (end := successor(file, offset, split["size"], is_gzip))
        ]
        offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T
        *_, tail_indices = _jump_pointers(offsets, successors)
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_indices],
        }
        yield pa.RecordBatch.from_pylist([split | candidates], _SPLIT_SCHEMA)


def _jump_pointers(offsets: np.ndarray, successors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield pointers 1, 2, 4, ... hops ahead of each candidate, until all point to the tail of their chain."""
    next_indices = lookup_indices(successors, offsets)
    pointers = np.where(next_indices < 0, np.arange(len(offsets)), next_indices)
    yield pointers
    while (pointers[pointers] != pointers).any():
        pointers = pointers[pointers]
        yield pointers


def _entries(candidates_df: DataFrame, max_hops: int) -> DataFrame:
    """Return ``file, entry`` for each offset where the chain from the start of a file enters a split or ends."""
    keys = ["file", "entry"]
    edges_df = candidates_df.select(
        "file", inline(arrays_zip("offsets", "exits"))
    ).toDF(*keys, "target")
    nodes_df = candidates_df.select(
        "file", explode(array_union("exits", array(lit(0)))).alias("entry")
    ).distinct()
    nodes_df = nodes_df.join(edges_df, keys, "left").withColumn(
        "is_reached", col("entry") == 0
    )
    for _ in range(max_hops.bit_length()):
        nodes_df = stage(nodes_df, "warc-chains")
        next_hops_df = nodes_df.select(
            "file", col("entry").alias("target"), col("target").alias("onward")
        )
        reached_df = nodes_df.where("is_reached").select(
            "file", col("target").alias("entry"), lit(True).alias("is_new")
        )
        joined_df = nodes_df.join(next_hops_df, ["file", "target"], "left").join(
            reached_df, keys, "left"
        )
        nodes_df = joined_df.select(
            *keys, "onward", coalesce("is_new", "is_reached")
        ).toDF(*keys, "target", "is_reached")
    return nodes_df.where("is_reached").select(keys)


def _read_splits(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for split, file, is_gzip in _open_splits(batches, folder):
        rows, buffered_bytes = [], 0
        for offset in _reachable_offsets(split):
            record = read_record(file, offset, is_gzip)
            rows.append({"file": split["file"], "offset": offset, **_columns(record)})
            buffered_bytes += len(record.block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _reachable_offsets(split: dict) -> list[int]:
    """Return the candidate offsets that are reachable from the split's entry offset."""
    offsets = np.array(split["offsets"], np.int64)
    successors = np.array(split["successors"], np.int64)
    is_reached = offsets == split["entry"]
    for pointers in _jump_pointers(offsets, successors):
        is_reached[pointers[is_reached]] = True
    if (chain_end := successors[is_reached].max(initial=split["entry"])) < split["end"]:
        raise ValueError(
            f"{split['file']} has no whole WARC record at offset {chain_end}"
        )
    return offsets[is_reached].tolist()


def _columns(record: Record) -> dict:
    http_fields, payload = record.http_message()
    record_type = record.fields.get("warc-type")
    return {
        "record_type": record_type,
        "url": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "http_fields": http_fields,
        "payload": None if record_type == "revisit" else payload,
        "payload_digest": (
            record.fields.get("warc-payload-digest")
            if record_type == "revisit"
            else compute_payload_digest(payload)
        ),
    }


def _open_splits(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[tuple[dict, BufferedReader, bool]]:
    """Yield each split with an open file handle and whether the file is gzip-compressed."""
    for batch in batches:
        for index in range(len(batch)):
            (split,) = batch.slice(index, 1).to_pylist()
            with BufferedReader(
                open_file(folder, split["file"]), _BUFFER_BYTES
            ) as file:
                yield split, file, split["file"].endswith(".gz")
