"""Classify candidate spans and redact those identified as PII."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    find_in_set,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from tidewatch.llm.boosting import Calibration, TreeEnsemble, fit_calibrated
from tidewatch.llm.pii.candidates import KINDS, find_candidates
from tidewatch.llm.pii.expressions import between, let, split_into_chunks, running

_FOLDS = 3
_PROBABILITY_THRESHOLD = 0.5
_FIELDS = ("kind", "start", "end", "proven")


@dataclass(frozen=True)
class SpanModel:
    """A calibrated PII span classifier, trained by :func:`fit_span_model`."""

    trees: TreeEnsemble
    calibration: Calibration

    def find(
        self, text: Column, min_probability: Mapping[str, float] | None = None
    ) -> Column:
        """Return the PII spans in the full text as an array of ``kind, start, end, proven``, sorted by start and kind.

        Validated (``proven``) spans are always returned: well-formed email and IPv4 addresses, card numbers that pass
        the Luhn check and international phone numbers. Other candidates must meet the calibrated probability threshold
        for their kind (default 0.5) and must not be contained in another selected span. For identical ranges, a
        validated span takes precedence, then the first kind in ``KINDS``. Null or empty text has no spans. The result
        depends only on the text.
        """
        thresholds = [
            self.calibration.threshold(
                (min_probability or {}).get(kind, _PROBABILITY_THRESHOLD)
            )
            for kind in KINDS
        ]

        def is_pii(span: Column) -> Column:
            return span["proven"] | (
                self.trees.margin(span["features"])
                >= lit(thresholds)[_kind_index(span)]
            )

        def drop_nested(spans: Column) -> Column:
            return let(
                _running_max_end(spans),
                lambda max_ends: F.filter(
                    spans, lambda span, i: span["proven"] | (span["end"] > max_ends[i])
                ),
            )

        selected = F.filter(find_candidates(text), is_pii)
        sorted_spans = _sorted(
            selected,
            lambda span: [
                span["start"],
                -span["end"],
                ~span["proven"],
                _kind_index(span),
            ],
        )
        return _sorted(
            let(sorted_spans, drop_nested),
            lambda span: [span["start"], _kind_index(span)],
        )

    def redact(
        self, text: Column, min_probability: Mapping[str, float] | None = None
    ) -> Column:
        """Replace each span from :meth:`find` with ``[KIND]``. Overlapping spans share the first span's placeholder.

        Text without spans, including null text, is returned unchanged.
        """

        def redact_spans(spans: Column) -> Column:
            def build_text(bindings: Column) -> Column:
                chunks = bindings["pages"]
                max_ends = bindings["reach"]

                def build_segment(span: Column, i: Column) -> Column:
                    placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
                    return when(
                        span["start"] >= max_ends[i],
                        concat(
                            between(chunks, max_ends[i], span["start"]), placeholder
                        ),
                    )

                suffix = substr(text, element_at(max_ends, -1) + 1)
                return concat(array_join(transform(spans, build_segment), ""), suffix)

            bindings = struct(
                split_into_chunks(text).alias("pages"),
                _running_max_end(spans).alias("reach"),
            )
            return when(size(spans) == 0, text).otherwise(let(bindings, build_text))

        return let(self.find(text, min_probability), redact_spans)


def fit_span_model(examples: DataFrame, max_candidates: int = 50_000) -> SpanModel:
    """Fit a model on up to ``max_candidates`` candidates, sampled by hash from ``text, spans`` rows.

    ``spans`` holds the ground-truth PII as ``kind, start, end``; null is treated as empty. A candidate is positive if
    it matches one exactly. Other columns are ignored. With no examples, the model selects only validated spans.
    """
    candidates_df = examples.select(
        "text", "spans", explode(find_candidates(col("text"))).alias("span")
    )

    def is_exact_match(true_span: Column) -> Column:
        same_kind, same_start, same_end = (
            true_span[name] == col("span")[name] for name in ("kind", "start", "end")
        )
        return same_kind & same_start & same_end

    labeled_df = candidates_df.select(
        xxhash64("text", "span").alias("draw"),
        coalesce(exists("spans", is_exact_match), lit(False)).alias("is_right"),
        pmod(F.hash("text"), lit(_FOLDS)).alias("fold"),
        "span.features",
    )
    sample = labeled_df.orderBy("draw", "is_right").take(max_candidates)
    features = (
        np.array([row.features for row in sample]) if sample else np.zeros((0, 1))
    )
    labels = np.array([row.is_right for row in sample])
    folds = np.array([row.fold for row in sample])
    return SpanModel(*fit_calibrated(features, labels, folds, depth=4))


def _kind_index(span: Column) -> Column:
    return find_in_set(span["kind"], lit(",".join(KINDS))) - 1


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return running(concat(array(lit(0)), spans["end"]), greatest)


def _sorted(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    def add_sort_key(span: Column) -> Column:
        fields = struct(*(span[name].alias(name) for name in _FIELDS))
        return struct(
            array(*(key.cast("int") for key in sort_keys(span))).alias("key"),
            fields.alias("span"),
        )

    return sort_array(transform(spans, add_sort_key))["span"]
