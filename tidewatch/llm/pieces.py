"""Shuffle-free SentencePiece encoding and decoding of documents. Ids match the ``sentencepiece`` library."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidewatch.llm.arrays import to_list_array, from_list_array, unpack_binary
from tidewatch.llm.chunks import ChunkCache
from tidewatch.llm.piece_lattice import PieceLattice
from tidewatch.llm.piece_model import SPACE_MARK, PieceModel
from tidewatch.llm.tables import select_id_and_text
from tidewatch.llm.words import split_batches

_BATCH_BYTES = 1 << 20


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each ``doc_id, text`` row as ``doc_id, n_pieces, piece_ids, round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false only for text containing U+2581,
    which SentencePiece treats as a space. Null text is treated as empty and has no pieces; text is never truncated.
    Null and duplicate document ids are passed through, other columns are ignored, and empty input gives empty output.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(PieceLattice(model).segment)
        surfaces = pa.array(model.surfaces)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            texts = batch["text"].fill_null("").cast(pa.string())
            prefixes = pc.if_else(pc.equal(texts, ""), "", model.prefix)
            prefixed_texts = pc.binary_join_element_wise(
                prefixes, pc.replace_substring(texts, SPACE_MARK, " "), ""
            )
            utf8, offsets = unpack_binary(prefixed_texts, np.uint8)
            is_space = utf8 == ord(" ")
            ids, offsets = cache.encode(utf8, offsets, is_space & ~np.roll(is_space, 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pieces": np.diff(offsets),
                    "piece_ids": to_list_array(ids, offsets),
                    "round_trip": pc.equal(
                        _decode_ids(ids, offsets, surfaces, model.prefix), texts
                    ),
                }
            )

    schema = "doc_id long, n_pieces long, piece_ids array<int>, round_trip boolean"
    return select_id_and_text(documents).mapInArrow(encode_batches, schema)


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each ``doc_id, piece_ids`` row to ``doc_id, text``.

    A null array decodes to an empty string. Null, control and out-of-range ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Other columns are ignored.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = pa.array(model.surfaces)
        for batch in batches:
            texts = _decode_ids(
                *from_list_array(batch["piece_ids"]), surfaces, model.prefix
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    valid_ids = F.filter(
        "piece_ids", lambda piece_id: piece_id.between(0, len(model.surfaces) - 1)
    )
    valid_df = encoded_df.select(
        col("doc_id").cast("long"), valid_ids.cast("array<int>").alias("piece_ids")
    )
    return valid_df.mapInArrow(decode_batches, "doc_id long, text string")


def _decode_ids(
    ids: np.ndarray, offsets: np.ndarray, surfaces: pa.Array, prefix: str
) -> pa.Array:
    joined = pc.binary_join(to_list_array(surfaces.take(ids), offsets), b"")
    return pa.array(
        [
            utf8.decode(errors="replace").removeprefix(prefix)
            for utf8 in joined.to_pylist()
        ],
        pa.string(),
    )
