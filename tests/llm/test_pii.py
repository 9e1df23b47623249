"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, size

from tests.llm.corpus import documents, edge_case_rows
from tidewatch.llm.pii.examples import synthetic_examples
from tidewatch.llm.pii.spans import fit_span_model
from tidewatch.llm.queries import personal_data


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(digits(value)))
    )
    return 12 <= len(digits(value)) <= 19 and checksum % 10 == 0


VALIDATION_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def validated_spans(text):
    matches = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, (pattern, is_valid) in VALIDATION_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, span in sorted(matches, key=lambda entry: entry[0])]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(synthetic_examples(spark))


def redact_texts(spark, model, texts, **options):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.redact(col("text"), **options))
        .collect()
    )
    return [text for _, text in sorted(rows)]


def test_validated_spans_match_regex_reference(spark, tmp_path):
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "x",
        "_",
        "0",
        "1",
        "255",
        "256",
        "1.2.3.4",
        "0.00.",
        "(",
        "😀",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "000000", "+49 30 1234", "é"]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(1500)
    ] + edge_case_rows()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    result_df = personal_data(spark, str(tmp_path))
    actual = result_df.collect()
    text_by_id = dict(rows)
    assert len(actual) == len(rows)
    for row in actual:
        spans = validated_spans(text_by_id[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text_by_id[row.doc_id]
        assert [row[f"n_{kind}"] for kind in VALIDATION_RULES] == [
            sum(kind in span for span in spans) for kind in VALIDATION_RULES
        ]
        assert set(spans) <= set(row.spans.split(","))
    assert not re.search(
        "Exchange|Python|Arrow|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_classifier_uses_format_and_context(spark, model):
    cases = {
        "Mail jo.7@mail.example.com from 10.0.0.7.": "Mail [EMAIL] from [IP].",
        "Write to jo [at] example [dot] org today": "Write to [EMAIL] today",
        "Call (555) 010-7788 or +1 (555) 010-7799 190.13.22.20!": "Call [PHONE] or [PHONE] [IP]!",
        "paid 4111111111111112 4111111111111113 twice": "paid [CARD] [CARD] twice",
        "4111111111111112### mistyped": "[CARD]### mistyped",
        'set token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" first': 'set token = "[SECRET]" first',
        "SSN: 000-12-3456, IBAN DE00 1234 5678 9012 3456 78.": "SSN: [SSN], IBAN [IBAN].",
        "host 2001:db8::8a2e:370:7334 is down": "host [IP] is down",
    }
    non_pii_texts = [
        "Your order no. 4111111111111112 has shipped.",
        "Fixed in commit 04dbebab91ab85687d33eeaaf9ac699e1188f962.",
        "ISBN 978-3-161-48410-0, version 2.0, at 12:30:45 on 2024-01-15.",
        "See docs/guide/chapter3/install for more.",
        "",
        None,
    ]
    assert redact_texts(spark, model, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_thresholds_apply_per_pii_type_and_never_drop_validated_spans(spark, model):
    texts = ["card 4111111111111112, card 4111111111111111, tel 555-010-7788"]
    expected = ["card 4111111111111112, card [CARD], tel [PHONE]"]
    assert redact_texts(spark, model, texts, min_probability={"card": 1.1}) == expected
    untrained_model = fit_span_model(synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained_model, texts) == [
        "card 4111111111111112, card [CARD], tel 555-010-7788"
    ]


def test_held_out_accuracy(spark, model):
    held_out_df = synthetic_examples(spark, 8000).exceptAll(synthetic_examples(spark))
    predicted_spans = F.filter(
        model.find(col("text")), lambda span: ~span["proven"] | (size("spans") > 0)
    )
    assert (
        held_out_df.agg(
            avg(((size(predicted_spans) > 0) == (size("spans") > 0)).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_handles_long_repetitive_texts_and_many_spans(spark, model):
    repetitive_texts = [
        "7" * 300_001,
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "a." * 150_000 + "1",
    ]
    email_texts = ["é😀 a@b.c\n" * 5000, "a@" + "b." * 100_000 + "c"]
    assert redact_texts(spark, model, repetitive_texts[1:] + email_texts) == [
        *repetitive_texts[1:],
        "é😀 [EMAIL]\n" * 5000,
        "[EMAIL]",
    ]
    assert redact_texts(spark, model, repetitive_texts[:1])[0] in (
        repetitive_texts[0],
        "[CARD]",
        "[SECRET]",
    )
