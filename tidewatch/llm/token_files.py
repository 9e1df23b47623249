"""Read and write a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Token ids are replaced by their frequency rank in the corpus, so that the 256 most common take one byte,
and are encoded with Stream VByte. All values are little-endian. The output folder contains:

- ``ranks.bin``: the 32-bit token id for each rank.
- ``*.tokens``, ordered by file name: frames of a few megabytes. Each frame has a header (magic number and counts
  of documents, control bytes and data bytes), one entry per document (id, non-null flag, token count), then the
  control bytes and the data bytes.
- ``index``: a Parquet manifest of ``file, start, n_tokens``, written last. Readers ignore unlisted token files.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)

from tidewatch.llm import streamvbyte
from tidewatch.llm.arrays import bounds_from_lengths, pack_binary, unpack_binary
from tidewatch.llm.byte_bpe import ByteBpe, read_tokenizer_json
from tidewatch.llm.files import create_output_folder, create_file, open_file
from tidewatch.llm.tables import select_id_and_text, stage
from tidewatch.llm.words import split_batches
from tidewatch.session import session_settings, task_count

_MAGIC = b"TWT1"
_HEADER_FORMAT = "<4sIQQ"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_RANKS, _INDEX = "ranks.bin", "index"
# Spark's default batch of 10,000 documents would hold tens of megabytes of token ids.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
# Larger partitions improve the hit rate of each task's tokenizer word cache.
_LARGE_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "48m"}


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each ``doc_id, text`` row, append ``end_id``, and write token files to a new shared folder.

    A null or empty text produces only ``end_id``, and long texts are never truncated. Null ids sort last,
    rows with the same id are ordered deterministically, and duplicate rows are preserved. Other columns are
    ignored. Empty input produces a folder that reads back as an empty DataFrame.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    create_output_folder(documents.sparkSession, folder)
    sorted_df = select_id_and_text(documents).orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    tokens_df = sorted_df.withColumn(
        "position", monotonically_increasing_id()
    ).mapInArrow(
        lambda batches: _tokenize(batches, tokenizer_json, end_id),
        "position long, doc_id long, ids binary",
    )
    with session_settings(
        documents.sparkSession, _SMALL_BATCH_CONF | _LARGE_PARTITION_CONF
    ):
        tokens_df = stage(tokens_df, "tokens")
        ranked_ids = _ids_by_frequency(tokens_df)
        with create_file(folder, _RANKS) as file:
            file.write(ranked_ids.tobytes())
        files_df = tokens_df.mapInArrow(
            lambda batches: _write_partition(batches, folder, ranked_ids),
            "file string, n_tokens long",
        )
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        files_df.select("file", start.alias("start"), "n_tokens").write.parquet(
            f"{folder}/{_INDEX}"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into one ``doc_id, start, n_tokens, ids`` row per document.

    ``start`` is the document's token offset in the corpus. ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers, suitable for ``numpy.frombuffer``.
    """
    index_df = spark.read.schema("file string, start long").parquet(
        f"{folder}/{_INDEX}"
    )
    return index_df.repartition(task_count(spark)).mapInArrow(
        lambda batches: _read_partition(batches, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = ByteBpe(tokenizer_json)
    for batch in split_batches(batches, "text"):
        ids, bounds = tokenizer.encode(batch["text"])
        terminated_ids = pack_binary(
            np.insert(ids.astype("<u4"), bounds[1:], end_id),
            bounds + np.arange(len(bounds)),
        )
        yield pa.record_batch(
            {
                "position": batch["position"],
                "doc_id": batch["doc_id"],
                "ids": terminated_ids,
            }
        )


def _ids_by_frequency(tokens_df: DataFrame) -> np.ndarray:
    """Collect the distinct token ids by descending frequency. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(unpack_binary(batch["ids"], "<u4")[0])
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
            )

    counts_df = tokens_df.select("ids").mapInArrow(count_tokens, "id long, uses long")
    totals = counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return (
        totals.sort_by([("uses", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, ranked_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    rank_by_id = np.zeros(int(ranked_ids.max(initial=0)) + 1, np.uint32)
    rank_by_id[ranked_ids] = np.arange(len(ranked_ids))
    for run_start, frames in groupby(_consecutive_runs(batches), itemgetter(0)):
        file_name = f"{run_start:016x}.tokens"
        n_tokens = 0
        with create_file(folder, file_name) as file:
            for _, frame in frames:
                ids, bounds = unpack_binary(frame["ids"], "<u4")
                file.write(_encode_frame(frame["doc_id"], rank_by_id[ids], bounds))
                n_tokens += len(ids)
        yield pa.record_batch({"file": [file_name], "n_tokens": [n_tokens]})


def _consecutive_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield small batches keyed by run start, as a task may read several contiguous runs of the sorted corpus."""
    run_start = next_position = None
    for batch in split_batches(batches, "ids", 4 << 20):
        positions = batch["position"].to_numpy()
        run_bounds = [0, *(1 + np.flatnonzero(np.diff(positions) != 1)), len(batch)]
        for start, end in zip(run_bounds, run_bounds[1:]):
            if positions[start] != next_position:
                run_start = int(positions[start])
            next_position = positions[end - 1] + 1
            yield run_start, batch[start:end]


def _encode_frame(doc_ids: pa.Array, ranks: np.ndarray, bounds: np.ndarray) -> bytes:
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    entries = np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), has_id, np.diff(bounds)], dtype=_ENTRY_DTYPE
    )
    control, data = streamvbyte.encode(ranks)
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(entries), len(control), len(data))
    return b"".join([header, entries.tobytes(), control, data])


def _read_partition(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    with open_file(folder, _RANKS) as file:
        ranked_ids = np.frombuffer(file.read(), "<u4")
    for index_row in (row for batch in batches for row in batch.to_pylist()):
        start = index_row["start"]
        for entries, ranks in _read_frames(folder, index_row["file"]):
            bounds = bounds_from_lengths(entries["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pack_binary(ranked_ids[ranks], bounds),
                }
            )
            start += len(ranks)


def _read_frames(
    folder: str, file_name: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    with open_file(folder, file_name) as file:
        while header := file.read(struct.calcsize(_HEADER_FORMAT)):
            magic, n_docs, *sizes = struct.unpack(_HEADER_FORMAT, header)
            if magic != _MAGIC:
                raise ValueError(f"{file_name} is not a token file")
            entries = np.frombuffer(
                file.read(n_docs * _ENTRY_DTYPE.itemsize), _ENTRY_DTYPE, n_docs
            )
            control, data = (
                np.frombuffer(file.read(size), np.uint8, size) for size in sizes
            )
            yield entries, streamvbyte.decode(
                control, data, int(entries["n_tokens"].sum())
            )
