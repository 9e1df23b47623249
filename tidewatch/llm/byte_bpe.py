"""Encode text to token ids using a byte-level BPE file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidewatch.llm.arrays import bounds_from_lengths, pack_binary, unpack_binary
from tidewatch.llm.chunks import ChunkCache

_CHUNKS_PER_CALL = 256
_UNSAFE_BOUNDARY_PATTERN = r"^[\pZ\pC]{2}|[\pZ\pC]$"


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON to send to tasks. It must use GPT-2 pre-tokenization and preserve the input bytes."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tok = config["pre_tokenizer"] or {}
    is_gpt2 = (
        pre_tok.get("type") == "ByteLevel"
        and pre_tok.get("use_regex", True)
        and not pre_tok["add_prefix_space"]
    )
    if not is_gpt2 or any(
        config[step] for step in ("normalizer", "truncation", "padding")
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return tokenizer_json


class ByteBpe:
    """BPE encoder that matches ``tokenizers`` output on full texts. Special tokens are treated as ordinary text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = ChunkCache(self._tokenize)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts to a ragged array of token ids. Null texts produce empty rows."""
        utf8, bounds = unpack_binary(texts.fill_null(""), np.uint8)
        return self._cache.encode(utf8, bounds, _token_starts(utf8, bounds))

    def _tokenize(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize chunks in concatenated batches to amortize call overhead, then split the ids by byte length.

        Chunks are separated by a newline. A batch ends wherever a chunk's whitespace could merge with the separator.
        """
        texts = chunks.cast(pa.string())
        has_unsafe_boundary = pc.match_substring_regex(
            texts, _UNSAFE_BOUNDARY_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_joined = ~(has_unsafe_boundary | np.append(has_unsafe_boundary[1:], True))
        is_joined[::_CHUNKS_PER_CALL] = False
        utf8, bounds = unpack_binary(
            pc.binary_join_element_wise(texts, pc.if_else(is_joined, "\n", ""), ""),
            np.uint8,
        )
        batches = (
            pack_binary(utf8, bounds[np.append(True, ~is_joined)])
            .cast(pa.string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(batches, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        bounds = np.searchsorted(bounds_from_lengths(self._token_bytes[ids]), bounds)
        return np.delete(ids, bounds[1:][is_joined] - 1), bounds - bounds_from_lengths(
            is_joined
        )


def _token_starts(utf8: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark pre-tokenizer boundaries that ASCII characters alone guarantee, regardless of the remaining text."""
    is_visible = (utf8 >= ord("!")) & (utf8 <= ord("~"))
    is_letter = ((utf8 | 0x20) >= ord("a")) & ((utf8 | 0x20) <= ord("z"))
    is_newline = utf8 == ord("\n")
    next_is_visible = np.roll(is_visible, -1)
    next_is_visible[bounds[bounds > 0] - 1] = False
    is_whitespace_boundary = (is_newline | (utf8 == ord(" "))) & (
        np.roll(is_visible, 1) | next_is_visible
    )
    return is_whitespace_boundary | is_visible & (
        np.roll(is_newline, 1) | np.roll(is_letter, 1) & ~is_letter
    )
