"""Tests for SentencePiece encoding and decoding, using the ``sentencepiece`` library as the reference."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text
from tidewatch.llm.piece_lattice import PieceLattice
from tidewatch.llm.piece_model import PieceModel
from tidewatch.llm.pieces import decode_pieces, encode_pieces
from tidewatch.llm.queries import sentence_pieces, tokenizer_path
from tidewatch.llm.suffix_array import find_occurrences

TOKENIZER_PATH = tokenizer_path("piece_bpe_32k.model")
TEXT_FRAGMENTS = [" ", "   ", " " * 17, "\n", "\t", "the", "ing", "aaaa", "==="]
TEXT_FRAGMENTS += ["é", "ла", "漢", "😀", "\U000e0001", "12", "\x00", "<s>"]


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def lattice(model):
    return PieceLattice(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=TOKENIZER_PATH)


@settings(max_examples=200)
@given(
    st.text("ab\x00😀", min_size=1, max_size=80),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1),
)
def test_suffix_array_finds_every_occurrence(text, patterns):
    code_points = np.array(list(map(ord, text)), np.uint32)
    pattern_matrix = np.array(patterns).view(np.uint32).reshape(len(patterns), -1)
    actual = zip(
        *find_occurrences(
            code_points, pattern_matrix, np.array(list(map(len, patterns)))
        )
    )
    expected = [
        (pos, n)
        for n, pattern in enumerate(patterns)
        for pos in range(len(text))
        if text.startswith(pattern, pos)
    ]
    assert row_multiset(actual) == row_multiset(expected)


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1).map("".join), min_size=1
    )
)
def test_bpe_encoding_matches_reference(lattice, library, texts):
    ids, bounds = lattice.segment(pa.array([f" {text}".encode() for text in texts]))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
    ] == library.encode(texts)


def test_unigram_encoding_matches_reference(spark, tmp_path):
    # Appending a second trainer spec that sets only the model type turns the vocabulary into a unigram model.
    # The library sums scores in float32, so reduce the whitespace score's magnitude or all others are rounded away.
    path = tmp_path / "unigram.model"
    score_replacement = [np.float32(score).tobytes() for score in (-1e9, -4e4)]
    path.write_bytes(
        Path(TOKENIZER_PATH).read_bytes().replace(*score_replacement)
        + b"\x12\x02\x18\x01"
    )
    texts = [random_text(seed, 8) for seed in range(200)] + [
        "internationalization of the Ünï😀code"
    ]
    encoded_rows = (
        encode_pieces(documents(spark, enumerate(texts)), PieceModel.read(str(path)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.piece_ids for row in encoded_rows] == SentencePieceProcessor(
        model_file=str(path)
    ).encode(texts)


def test_sample_corpus_matches_reference(spark, shop_tables, library):
    docs = spark.read.parquet(f"{shop_tables}/documents.parquet")
    rows = sentence_pieces(spark, shop_tables).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.round_trip and row.piece_ids == library.encode(row.text) for row in rows
    )


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        *edge_case_rows(),
        (1, "a" * 5000),
        (2, " " * 500 + "x  "),
        (3, "漢字" * 5000),
    ]
    encoded_df = encode_pieces(documents(spark, rows), model)
    expected = [(doc_id, tuple(library.encode(text or ""))) for doc_id, text in rows]
    actual = row_multiset(
        (row.doc_id, row.n_pieces, tuple(row.piece_ids), row.round_trip)
        for row in encoded_df.collect()
    )
    assert actual == row_multiset(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected
    )
    assert row_multiset(decode_pieces(encoded_df, model)) == row_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_literal_whitespace_marker_does_not_round_trip(spark, model, library):
    (row,) = encode_pieces(documents(spark, [(1, "a▁b")]), model).collect()
    assert (row.piece_ids, row.round_trip) == (library.encode("a▁b"), False)


def test_decodes_edge_case_token_ids(spark, model, library):
    rows = [
        (1, None),
        (2, []),
        (3, [1, *library.encode("fine"), None, -5, 10**6, 2]),
        (4, [model.byte_ids[0xFF]]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, piece_ids array<int>"), model
    )
    assert row_multiset(decoded_df) == row_multiset(
        [(1, ""), (2, ""), (3, "fine"), (4, "�")]
    )
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).isEmpty()
