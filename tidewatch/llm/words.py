"""Tokenize batches of text into dictionary-encoded words, so string operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidewatch.llm.arrays import bounds_from_lengths, concat_ranges, whole


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``target_bytes`` in ``column`` to bound task memory."""
    for batch in batches:
        for row_slice in slice_rows_by_size(batch[column], target_bytes):
            yield batch[row_slice]


def slice_rows_by_size(texts: pa.Array, target_bytes: int = 2 << 20) -> list[slice]:
    """Return consecutive row slices of about ``target_bytes`` each, without splitting any text."""
    offsets = bounds_from_lengths(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(offsets // target_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts, where text ``i`` has the tokens ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. A null text has no tokens."""
        tokens = pc.ascii_split_whitespace(whole(texts).fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        bounds = tokens.offsets.to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds).respelled(
            encoded.dictionary
        )

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Replace each token with its entry in ``vocabulary``, dropping tokens that become empty."""
        empty_indices = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        )
        return TokenizedTexts(
            vocabulary,
            np.delete(self.codes, empty_indices),
            self.bounds - np.searchsorted(empty_indices, self.bounds),
        )

    def subdivided(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Replace each token with the zero or more tokens of its entry in ``vocabulary``."""
        subtokens = TokenizedTexts.of(vocabulary)
        counts = subtokens.counts()[self.codes]
        codes = subtokens.codes[concat_ranges(subtokens.bounds[self.codes], counts)]
        return TokenizedTexts(
            subtokens.vocabulary, codes, bounds_from_lengths(counts)[self.bounds]
        )

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per vocabulary entry, with shape ``(2, len(vocabulary))``."""
        token_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, token_bytes)), "<u8")
            .reshape(-1, 2)
            .T
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return self.vocabulary_hashes()[0][self.codes]

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of each text's n-grams, as a ragged array with one row per text."""
        counts = np.maximum(self.counts() - ngram_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), bounds_from_lengths(counts)
