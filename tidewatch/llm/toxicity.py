"""Toxicity scoring with boosted trees over a few dense features, calibrated to probabilities.

The lexicon is learned from the labeled data, so it covers the same languages. It holds words and word stems, each
with a strength from 0 to 1. Long texts contain almost any word, so a label's contribution to a term is weighted by
the term's frequency in that text. Training features use an out-of-fold lexicon to prevent target leakage;
otherwise the trees would rely on the lexicon more than its accuracy on unseen text justifies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from tidewatch.llm.arrays import (
    bounds_from_lengths,
    from_list_array,
    pack_binary,
    lookup_indices,
    row_sums,
    row_indices,
    unpack_binary,
    whole,
)
from tidewatch.llm.boosting import Calibration, TreeEnsemble, fit_calibrated
from tidewatch.llm.tables import select_id_and_text, stage
from tidewatch.llm.words import (
    TokenizedTexts,
    decode_code_points,
    slice_rows_by_size,
    split_batches,
)

TOXICITY_THRESHOLD = 0.3

# Second-person pronouns and possessives in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your yours yourself yourselves youre u ur du dich dir dein deine ihr euch euer "
    "tu toi ton tes vous votre vos tú tus usted ustedes vosotros"
).split()
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#]+\pL|^(\pL[._*-]){3}"

_FOLDS = 4
_STEM_LENGTHS = (4, 5, 7)
_PROMINENT_DENSITY = 0.01
# Weights are integers so that their sums do not depend on row order.
_MAX_TERM_WEIGHT = 1000
_MIN_STRENGTH = 0.1
_STRENGTH_TIERS = (0.3, 0.6)
_PROXIMITY_WORDS = 3
_CONFIDENCE_Z = 2.0


@dataclass(frozen=True)
class Lexicon:
    """Terms and their strengths, with one column per held-out fold and a final column fitted on all folds."""

    terms: pa.Array
    strengths: np.ndarray

    def strengths_of(self, terms: pa.Array, held_out_fold: int = _FOLDS) -> np.ndarray:
        return np.append(self.strengths[:, held_out_fold], 0)[
            lookup_indices(terms, self.terms)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity classifier returned by :func:`fit_toxicity_model`."""

    lexicon: Lexicon
    trees: TreeEnsemble
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using the full text as the only input.

        The score is deterministic and never null: a null text is scored as an empty string.
        """

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for rows in slice_rows_by_size(texts):
                scores[rows] = self.calibration.probability(
                    self.trees.margins(_extract_features(texts[rows], self.lexicon))
                )
            return pa.array(scores)

        return toxicity(text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the texts of up to ``max_examples`` ids from ``labels`` (``doc_id, toxic``), sampled by hash.

    The lexicon keeps the ``max_terms`` strongest terms. Label rows containing nulls are dropped, and an id with
    multiple labels is toxic if any of them is. Identical texts are deduplicated by majority vote, with ties labeled
    toxic; null texts are treated as empty. Other columns are ignored. With no toxic examples, every text scores 0.
    """
    labels_df = labels.select(
        col("doc_id").cast("long"), (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sample_df = labels_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts_df = (
        select_id_and_text(documents)
        .fillna({"text": ""})
        .join(broadcast(sample_df), "doc_id")
    )
    train_df = texts_df.groupBy("text").agg((avg("toxic") >= 0.5).alias("toxic"))
    train_df = stage(
        train_df.withColumn("fold", pmod(F.hash("text"), lit(_FOLDS))),
        "toxicity-examples",
    )

    lexicon = _fit_lexicon(train_df, max_terms)
    features_df = train_df.mapInArrow(
        lambda batches: _featurize_batches(batches, lexicon),
        "fold int, toxic boolean, x binary",
    )
    table = (
        features_df.orderBy(xxhash64("x"), "fold", "toxic")
        .limit(max_examples)
        .toArrow()
    )
    n_features = _extract_features(pa.array([""]), lexicon).shape[1]
    features = unpack_binary(table["x"], np.float64)[0].reshape(-1, n_features)
    return ToxicityModel(
        lexicon,
        *fit_calibrated(features, table["toxic"].to_numpy(), table["fold"].to_numpy()),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for each row without a shuffle. Null and duplicate ids are passed through."""
    return select_id_and_text(documents).select(
        "doc_id", model.score("text").alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below ``threshold``, preserving all columns."""
    return documents.where(model.score("text") < threshold)


def _fit_lexicon(train_df: DataFrame, max_terms: int) -> Lexicon:
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
    ]
    schema = "term string, " + ", ".join(f"{name} long" for name in count_cols)
    counts_df = train_df.mapInArrow(
        lambda batches: _count_terms(batches, count_cols), schema
    )
    counts_df = counts_df.groupBy("term").agg(
        *((F.sum(name) / _MAX_TERM_WEIGHT).alias(name) for name in count_cols)
    )
    prior = train_df.agg((count_if("toxic") + 1) / (count("*") + 2)).first()[0]

    def compute_strength(held_out: int) -> Column:
        """Compute the normalized margin by which the Wilson lower bound of a term's toxic rate exceeds the prior."""
        clean, toxic = (
            sum(col(f"{label}_{fold}") for fold in range(_FOLDS) if fold != held_out)
            for label in ("clean", "toxic")
        )
        margin = _CONFIDENCE_Z * sqrt(
            toxic * clean / greatest(toxic + clean, lit(1)) + _CONFIDENCE_Z**2 / 4
        )
        lower_bound = (toxic + _CONFIDENCE_Z**2 / 2 - margin) / (
            toxic + clean + _CONFIDENCE_Z**2
        )
        return (lower_bound - prior) / (1 - prior)

    terms_df = counts_df.select(
        "term", array(*map(compute_strength, range(_FOLDS + 1))).alias("strengths")
    )
    max_strength = array_max("strengths")
    table = (
        terms_df.where(max_strength >= _MIN_STRENGTH)
        .orderBy(max_strength.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    strengths = from_list_array(table["strengths"])[0].reshape(-1, _FOLDS + 1)
    return Lexicon(
        whole(table["term"]), np.where(strengths >= _MIN_STRENGTH, strengths, 0)
    )


def _count_terms(
    batches: Iterable[pa.RecordBatch], count_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield term counts by label and fold, weighting each text's contribution by its capped term frequency."""
    for batch in split_batches(batches, "text"):
        words = TokenizedTexts.of(batch["text"])
        col_indices = (
            batch["toxic"].to_numpy(zero_copy_only=False) * _FOLDS
            + batch["fold"].to_numpy()
        )
        for terms in map(pc.dictionary_encode, _extract_terms(words.vocabulary)):
            codes = terms.indices.to_numpy()[words.codes]
            row_term_keys, term_counts = np.unique(
                row_indices(words.bounds) << 32 | codes, return_counts=True
            )
            scaled_tf = np.minimum(
                term_counts / words.counts()[row_term_keys >> 32] / _PROMINENT_DENSITY,
                1,
            )
            bins = col_indices[row_term_keys >> 32] * len(
                terms.dictionary
            ) + row_term_keys.astype(np.uint32)
            weights = np.ceil(_MAX_TERM_WEIGHT * scaled_tf)
            counts = np.bincount(
                bins, weights, len(count_cols) * len(terms.dictionary)
            ).astype(np.int64)
            yield pa.record_batch(
                [terms.dictionary, *np.split(counts, len(count_cols))],
                ["term", *count_cols],
            )


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold in range(_FOLDS):
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["fold"], fold))], "text"
            ):
                features = _extract_features(chunk["text"], lexicon, fold)
                packed = pack_binary(
                    features.ravel(), np.arange(len(chunk) + 1) * features.shape[1]
                )
                yield pa.record_batch(
                    {"fold": chunk["fold"], "toxic": chunk["toxic"], "x": packed}
                )


def _extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words normalized to lowercase letters, undoing obfuscation like ``st00p.id``, then their stems."""
    trimmed = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pN]+$", "")
    utf8, bounds = unpack_binary(trimmed, np.uint8)
    normalized = pc.replace_substring_regex(
        pack_binary(_LEETSPEAK_TABLE[utf8], bounds).cast(pa.string()), r"\PL+", ""
    )

    def extract_stems(length: int) -> pa.Array:
        return pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), str(length), "-"
        )

    return [normalized, *map(extract_stems, _STEM_LENGTHS)]


def _extract_features(
    texts: pa.Array, lexicon: Lexicon, held_out_fold: int = _FOLDS
) -> np.ndarray:
    """Build a dense feature matrix with one row per text."""
    words = TokenizedTexts.of(texts)
    normalized, *stems = _extract_terms(words.vocabulary)
    word_strengths = lexicon.strengths_of(normalized, held_out_fold)[words.codes]
    stem_strengths = np.max(
        [lexicon.strengths_of(terms, held_out_fold) for terms in stems], axis=0
    )[words.codes]
    is_pronoun = (lookup_indices(normalized, pa.array(_SECOND_PERSON)) >= 0)[
        words.codes
    ]
    return np.column_stack(
        [
            np.log1p(words.counts()),
            *_lexicon_densities(words, word_strengths),
            *_lexicon_densities(words, stem_strengths),
            *_second_person_proximity(
                words, is_pronoun, np.maximum(word_strengths, stem_strengths)
            ),
            *_style_rates(words),
        ]
    )


def _lexicon_densities(
    words: TokenizedTexts, strengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the summed strength and each tier's hit count, first as per-word densities and then as totals.

    Densities come first because the trees break ties by feature order, and densities generalize to longer texts.
    """
    hits = np.flatnonzero(strengths)
    scores = strengths[hits]
    bounds = np.searchsorted(hits, words.bounds)
    totals = [
        row_sums(values, bounds)
        for values in (scores, *(scores >= tier for tier in _STRENGTH_TIERS))
    ]
    yield from (total / np.maximum(words.counts(), 1) for total in totals)
    yield from totals


def _second_person_proximity(
    words: TokenizedTexts, is_pronoun: np.ndarray, strengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the second-person pronoun count and the summed strength of nearby terms, normalized by word count."""
    pronouns = np.flatnonzero(is_pronoun)
    hits = np.flatnonzero(strengths)
    bounds = np.searchsorted(hits, words.bounds)
    rows = row_indices(bounds)
    start = np.searchsorted(
        pronouns, np.maximum(hits - _PROXIMITY_WORDS, words.bounds[rows])
    )
    end = np.searchsorted(
        pronouns, np.minimum(hits + _PROXIMITY_WORDS + 1, words.bounds[rows + 1])
    )
    for total in (
        np.diff(np.searchsorted(pronouns, words.bounds)),
        row_sums(strengths[hits] * (start < end), bounds),
    ):
        yield total / np.maximum(words.counts(), 1)


def _style_rates(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield the rates of uppercase, punctuation, exclamation and repeated characters, then of obfuscated words."""
    code_points = decode_code_points(unpack_binary(words.vocabulary, np.uint8)[0])
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    chars = code_points.view("<U1")
    bounds = bounds_from_lengths(lengths)
    is_symbol = ~np.char.isalnum(chars)
    is_repeated = (code_points == np.roll(code_points, 1)) & ~is_symbol
    is_repeated[bounds[:-1][lengths > 0]] = False

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return row_sums(values[words.codes], words.bounds)

    n_chars = np.maximum(sum_per_text(lengths), 1)
    for mask in (
        np.char.isupper(chars),
        is_symbol,
        code_points == ord("!"),
        is_repeated & np.roll(is_repeated, 1),
    ):
        yield sum_per_text(row_sums(mask, bounds)) / n_chars
    is_obfuscated = pc.match_substring_regex(
        words.vocabulary, _OBFUSCATION_PATTERN
    ).to_numpy(zero_copy_only=False)
    yield sum_per_text(is_obfuscated) / np.maximum(words.counts(), 1)
