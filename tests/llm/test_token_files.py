"""Tests for token files, the Stream VByte codec and the byte-level BPE tokenizer."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text
from tidewatch.llm import chunks, streamvbyte
from tidewatch.llm.byte_bpe import ByteBpe, read_tokenizer_json
from tidewatch.llm.queries import token_files, tokenizer_path
from tidewatch.llm.tables import load
from tidewatch.llm.token_files import read_token_files, write_token_files

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "'s",
    "'",
    "the",
    "é",
    "漢",
    "😀",
    "12",
    "!",
    "\x00",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(read_tokenizer_json(TOKENIZER_PATH))


@settings(max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_chunked_tokenization_matches_reference(tokenizer, library, texts):
    ids, bounds = tokenizer.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == list(
        map(library, texts)
    )


def test_tokenization_is_correct_after_cache_eviction(tokenizer, library, monkeypatch):
    monkeypatch.setattr(chunks, "_CACHE_BYTES", 100)
    for seed in range(3):
        assert tokenizer.encode(pa.array([random_text(seed, 300)]))[
            0
        ].tolist() == library(random_text(seed, 300))


@settings(max_examples=200)
@given(
    st.lists(
        st.sampled_from([255, 256, 65535, 65536, 2**24 - 1, 2**24])
        | st.integers(0, 2**32 - 1)
    )
)
def test_streamvbyte_round_trips(values):
    assert (
        streamvbyte.decode(
            *streamvbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_streamvbyte_separates_control_and_data_bytes():
    control, data = streamvbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11100100], list(range(1, 11)))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *((n * 7919 % 300 - 50, random_text(n, n)) for n in range(300)),
            *edge_case_rows(),
        ],
    ],
)
def test_writes_documents_in_sorted_order(spark, library, tmp_path, rows):
    write_token_files(documents(spark, rows), str(tmp_path), TOKENIZER_PATH, end_id=2)
    expected, start = [], 0
    hashed_rows = (
        documents(spark, rows).select("doc_id", "text", xxhash64("text")).collect()
    )
    for doc_id, text, _ in sorted(
        hashed_rows, key=lambda row: (row[0] is None, row[0] or 0, row[2])
    ):
        ids = [*library(text), 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert (
        list(
            map(
                tuple, read_token_files(spark, str(tmp_path)).orderBy("start").collect()
            )
        )
        == expected
    )


def test_sample_corpus_matches_reference(spark, shop_tables, library):
    expected, start = [], 0
    for doc_id, text in sorted(
        load(spark, shop_tables, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array([*library(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert row_multiset(token_files(spark, shop_tables)) == row_multiset(expected)


def test_most_frequent_token_ids_are_encoded_in_one_byte(spark, library, tmp_path):
    write_token_files(
        documents(spark, [(1, " information" * 1000)]),
        str(tmp_path),
        TOKENIZER_PATH,
        end_id=2,
    )
    assert np.fromfile(tmp_path / "ranks.bin", "<u4").tolist() == [
        *library(" information"),
        2,
    ]
    assert sum(file.stat().st_size for file in tmp_path.glob("*.tokens")) < 1300
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(tokenizer_path("word_bpe_49k.json"))
