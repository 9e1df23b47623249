"""High-recall generation of candidate PII spans, and feature extraction for classifying them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    translate,
    when,
)

from tidewatch.llm.pii.expressions import let, running

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# Context keywords that typically precede PII, and those that precede false positives.
PERSONAL_CUES = (
    "mail email contact ip host client card visa mastercard amex karte carte tarjeta phone tel telefon mobile fax "
    "call ssn social iban account konto compte cuenta token key secret password bearer"
).split()
IMPERSONAL_CUES = (
    "order invoice tracking serial sku isbn ean ref part model version build release section commit checksum sha "
    "digest timestamp total scores"
).split()

_CONTEXT_CHARS = 32
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of ``pattern``. Those validated by ``proof`` skip the classifier.

    ``sign`` is a cheap prefilter pattern that every match contains. Quantifiers are possessive and matches start only
    at the beginning of a run, so that no input causes quadratic backtracking or deep recursion.
    """

    kind: str
    sign: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def to_checksum_term(digit: Column, index: Column) -> Column:
        return (
            F.ascii(
                when(index % 2 == 0, digit).otherwise(
                    translate(digit, "0123456789", "0246813579")
                )
            )
            - 48
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), to_checksum_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        lambda value: (length(_extract_digits(value)) <= 19) & _passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        "(?i)dot",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[(\[]at[)\]] ?| at )[a-z0-9-]++(?:(?: ?[(\[]dot[)\]] ?| dot )[a-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
        r"|0[0-9](?:[ .][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{6,8})(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", "[0-9]", r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w+/-])(?=[\w+/-]{20})[A-Za-z_+/-]*+[0-9][\w+/-]*+={0,2}",
    ),
)


def find_candidates(text: Column) -> Column:
    """Return the possibly overlapping spans from all generators as an array of ``kind, start, end, proven, features``.

    Positions are zero-based code point offsets, and the end is exclusive. Null text has no spans.
    """
    matches_by_prefilter = []
    for prefilter in dict.fromkeys(generator.sign for generator in GENERATORS):
        matches = [
            _find_matches(text, i)
            for i, generator in enumerate(GENERATORS)
            if generator.sign == prefilter
        ]
        matches_by_prefilter.append(
            when(text.rlike(prefilter), concat(*matches)).otherwise(array())
        )

    def to_candidate(match: Column) -> Column:
        fields = (
            match[name].alias(name) for name in ("kind", "start", "end", "proven")
        )
        return struct(*fields, _extract_features(match).alias("features"))

    return transform(concat(*matches_by_prefilter), to_candidate)


def _find_matches(text: Column, generator_index: int) -> Column:
    """Find a generator's matches. Spark does not expose their offsets, so they are summed from match and gap lengths."""
    generator = GENERATORS[generator_index]

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["found"], parts["gaps"]

        def build_match(end: Column, index: Column) -> Column:
            return struct(
                lit(generator.kind).alias("kind"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                (
                    generator.proof(values[index]) if generator.proof else lit(False)
                ).alias("proven"),
                lit(generator_index).alias("generator"),
                values[index].alias("value"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(running(offset_deltas, lambda acc, x: acc + x), build_match)

    matches = regexp_extract_all(text, lit(generator.pattern), 0)
    parts = struct(matches.alias("found"), split(text, generator.pattern).alias("gaps"))
    return when(text.rlike(generator.pattern), let(parts, locate_matches)).otherwise(
        array()
    )


def _extract_features(match: Column) -> Column:
    value = match["value"]
    left_context = match["before"]
    right_context = match["after"]

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(cues: list[str]) -> Column:
        return left_context.rlike(
            rf"(?i)(?<!\pL)(?:{'|'.join(cues)})(?:\PL+(?:no|nr|id|number|is|at))?\PL*$"
        )

    generator_features = [match["generator"] == i for i in range(len(GENERATORS))]
    format_features = [
        match["proven"],
        length(value),
        count_matches("[0-9]"),
        count_matches("[A-Za-z]"),
        count_matches("[0-9]+"),
        count_matches("[A-Za-z][0-9]"),
        count_matches("[ .]"),
        count_matches("[/_-]"),
        count_matches(r"[(\[]"),
    ]
    context_features = [
        is_preceded_by(PERSONAL_CUES),
        is_preceded_by(IMPERSONAL_CUES),
        left_context.rlike(r"[=:] ?[\"']?\z"),
        left_context.rlike(r"\w[./-]?\z"),
        right_context.rlike(r"^[./-]?\w"),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in generator_features + format_features + context_features
        )
    )
