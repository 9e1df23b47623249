"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions
and are stored transposed, so each cell is a bitmask of languages, and the AND of an n-gram's cells gives
all languages that may contain it. A text is assigned the language with the most hits, after correcting
for each filter's expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tidewatch.llm.arrays import (
    bounds_from_lengths,
    mix64,
    row_sums,
    row_indices,
    rolling_hashes,
    unpack_binary,
)
from tidewatch.llm.tables import select_id_and_text, stage
from tidewatch.llm.words import TokenizedTexts, decode_code_points, split_batches

UNDETERMINED = "und"

_NGRAM_LENGTHS = (2, 3, 4)
_PROBES = 2
_CELLS_PER_NGRAM = 8


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[cell]`` has a bit for each of ``languages``; ``false_rates`` are the filters' false-positive rates."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_rates: np.ndarray

    def shares(self, words: TokenizedTexts) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        hits = np.zeros((len(self.languages), len(words.vocabulary)), np.int32)
        ngram_counts = np.zeros(len(words.vocabulary), np.int32)
        for hashes, bounds in _ngram_hashes(words.vocabulary):
            hit_masks = np.bitwise_and.reduce(
                [
                    self.masks.take(cells, axis=0)
                    for cells in _probe_indices(hashes, len(self.masks))
                ]
            )
            ngram_counts += np.diff(bounds)
            for bit, counts in enumerate(hits):
                counts += row_sums(hit_masks[:, bit // 8] >> bit % 8 & 1, bounds)
        totals = np.maximum(row_sums(ngram_counts[words.codes], words.bounds), 1)
        hit_rates = np.column_stack(
            [row_sums(counts[words.codes], words.bounds) / totals for counts in hits]
        )
        return np.maximum((hit_rates - self.false_rates) / (1 - self.false_rates), 0)


def fit_language_filters(
    examples: DataFrame,
    min_rate: float = 1e-5,
    min_rate_ratio: float = 0.25,
    max_languages: int = 512,
) -> LanguageFilters:
    """Fit the filters on all rows of ``text, lang``. Rows with a null language or no letters are ignored.

    An n-gram is characteristic of a language if it makes up at least ``min_rate`` of that language's n-grams, and
    this rate is at least ``min_rate_ratio`` times its highest rate in any language, which excludes quoted foreign
    text. A filter therefore has at most ``1 / min_rate`` entries regardless of corpus size. Raises ``ValueError``
    if there are more than ``max_languages`` labels.
    """
    labeled = examples.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    partial_counts = labeled.mapInArrow(
        _count_ngrams, "lang string, gram long, uses long"
    )
    counts = stage(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")),
        "language-grams",
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    languages = sorted(row.lang for row in totals.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(f"the examples name more than {max_languages} languages")

    rates = counts.join(broadcast(totals), "lang").withColumn(
        "rate", col("uses") / col("total")
    )
    frequent = rates.where(col("rate") >= min_rate).withColumn(
        "best", F.max("rate").over(Window.partitionBy("gram"))
    )
    n_cells = 1 << int(_CELLS_PER_NGRAM / min_rate).bit_length()
    selected = frequent.where(col("rate") >= min_rate_ratio * col("best")).select(
        "lang", "gram"
    )
    filters = selected.groupBy("lang").applyInArrow(
        lambda ngrams: _build_bloom_filter(ngrams, n_cells), "lang string, bits binary"
    )

    masks = np.zeros((n_cells, -(-len(languages) // 8)), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for language, packed in filters.collect():
        bit = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[:, bit // 8] |= bits << bit % 8
        false_positive_rates[bit] = bits.mean() ** _PROBES
    return LanguageFilters(tuple(languages), masks, false_positive_rates)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each ``doc_id, text`` row without a shuffle, returning ``doc_id, lang_pred, score``.

    ``score`` is the predicted language's fraction of all corrected hits, from 0 to 1; ties go to the language that
    sorts first. A text that is null or has no letters is labeled ``und`` with score 0, as is every text if no
    languages were fitted. Texts are never truncated. Ids are passed through even if null or duplicated, and other
    columns are ignored. Empty input gives empty output.
    """

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*filters.languages, UNDETERMINED])
        for batch in split_batches(batches, "text"):
            has_letter = (
                pc.match_substring_regex(batch["text"], r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            hit_rates = (
                filters.shares(TokenizedTexts.of(batch["text"]))
                if filters.languages
                else np.zeros((len(batch), 1))
            )
            predictions = np.where(
                has_letter, hit_rates.argmax(axis=1), len(filters.languages)
            )
            scores = hit_rates.max(axis=1) / np.maximum(
                hit_rates.sum(axis=1), np.finfo(float).tiny
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(predictions),
                    "score": scores,
                }
            )

    return select_id_and_text(documents).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _ngram_hashes(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the character n-gram hashes of the lowercased words, as one ragged array per n-gram length.

    An n-gram contains only letters, except that it may start or end with a word boundary.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    code_points = decode_code_points(unpack_binary(padded, np.uint8)[0])
    bounds = bounds_from_lengths(pc.utf8_length(padded).to_numpy())
    is_letter = np.char.isalpha(code_points.view("<U1"))
    symbols = np.where(is_letter, code_points, ord(" ")).astype(np.uint64)
    for length in _NGRAM_LENGTHS:
        hashes = rolling_hashes(symbols, length)
        letter_masks = [
            is_letter[offset : offset + len(hashes)] for offset in range(length)
        ]
        starts = np.flatnonzero(
            np.all(letter_masks[1:-1], axis=0) & np.any(letter_masks, axis=0)
        )
        yield hashes[starts], np.searchsorted(starts, bounds)


def _probe_indices(hashes: np.ndarray, n_cells: int) -> Iterator[np.ndarray]:
    for probe in range(_PROBES):
        hashes = mix64(hashes) if probe else hashes
        yield hashes.view(np.int64) & n_cells - 1


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))], "text"
            ):
                words = TokenizedTexts.of(chunk["text"])
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for hashes, bounds in _ngram_hashes(words.vocabulary):
                    ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
                    totals = np.bincount(
                        ngrams.indices.to_numpy(), word_counts[row_indices(bounds)]
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(totals)),
                            "gram": ngrams.dictionary,
                            "uses": totals,
                        }
                    )


def _build_bloom_filter(ngrams: pa.Table, n_cells: int) -> pa.Table:
    bits = np.zeros(n_cells, bool)
    for cells in _probe_indices(ngrams["gram"].to_numpy().view(np.uint64), n_cells):
        bits[cells] = True
    return pa.table({"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})
