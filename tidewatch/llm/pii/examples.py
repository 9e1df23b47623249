"""Synthetic training examples for corpora without labeled spans. They contain no real PII."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    pmod,
    split,
    struct,
    substring,
    transform,
    when,
)

from tidewatch.llm.pii.candidates import IMPERSONAL_CUES, PERSONAL_CUES

# Each wildcard in a template is replaced with a random character from its alphabet.
_WILDCARDS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}
# Templates for positive examples, by PII kind.
_PII_TEMPLATES = {
    "email": [
        "~~~~.~~~##@~~~~~.com",
        "~~~~~ [at] ~~~~ [dot] org",
        "~~.~~~~(at)~~~~(dot)de",
        "~~~## at ~~~~ dot com",
    ],
    "ip": [
        "1##.##.1##.#",
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "fe80::%%%%:%%%%:%%%:%%%%",
        "2001:db8::%%%%:%",
    ],
    "card": [
        *(sep.join(["####"] * 4) for sep in ("", " ", "-", ".")),
        "3### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #######",
        "(###) ###-####",
        "###-###-####",
        "0# ## ## ## ##",
        "0### #######",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "FR## #### #### #### #### #### ###",
    ],
    "secret": [
        "%" * 40,
        "%" * 32,
        "%" * 64,
        "~~_~~~~_" + "???#" * 6,
        "^^^^" + "^^#^" * 4,
        "????#" * 8 + "==",
    ],
}
# Hard negatives that the generators match: numbers, dates, times, versions, paths and code identifiers.
_NON_PII_TEMPLATES = [
    "978-#-###-#####-#",
    "1############",
    "#" * 22,
    "############ ############",
    "20##-##-## ##-##-##",
    "20##-0#-1# 20##-0#-2#",
    "## ## ## ## ## ## ##",
    "### ### ### ### ###",
    "0.################",
    "1#:##:##",
    "#.#.3###.###",
    "+#.# (#.##)",
    "+## ###",
    "^^-###-##-####-^",
    "~~~/~~~~~/~~~~~~#/~~~~~~~",
    "~~~~~~-~~~-~~~~~~~-20##",
    "~~~~~_~~~~~~~_~~~~_v#",
]
# Negatives formatted like PII, distinguishable only by the preceding context.
_AMBIGUOUS_TEMPLATES = [
    "################",
    "####-####-####-####",
    "###-###-####",
    "###-##-####",
    "%" * 40,
    "%" * 64,
]
_CUE_SEPARATORS = [" ", ": ", " = ", ' = "', "=", " no. ", " is "]
_TEXT_SEPARATORS = [" ", " ", ", ", ". ", "\n", "! ", " - "]


def synthetic_examples(spark: SparkSession, num_examples: int = 6000) -> DataFrame:
    """Generate deterministic ``text, spans`` rows. Each short text has one value, labeled with a span if it is PII."""
    positives = [
        (kind, template)
        for kind, templates in _PII_TEMPLATES.items()
        for template in templates
    ]
    kinds, templates = zip(
        *positives,
        *(("", template) for template in _NON_PII_TEMPLATES + _AMBIGUOUS_TEMPLATES),
    )
    template_index = (col("id") % len(templates)).cast("int")
    is_pii = template_index < len(positives)
    is_ambiguous = template_index >= len(positives) + len(_NON_PII_TEMPLATES)

    cue = when(is_pii, _hash_choice(PERSONAL_CUES, "cue")).otherwise(
        _hash_choice(IMPERSONAL_CUES, "cue")
    )
    cue_prefix = when(
        is_ambiguous | (_hash_index(2, lit("announced")) == 0),
        concat(cue, _hash_choice(_CUE_SEPARATORS, "link")),
    )
    parts_df = spark.range(num_examples, numPartitions=4).select(
        lit(list(kinds))[template_index].alias("kind"),
        concat_ws(
            "",
            _fill_template(lit("~~~~ ~~~~~~")),
            _hash_choice(_TEXT_SEPARATORS, "opening"),
            cue_prefix,
        ).alias("before"),
        _fill_template(lit(list(templates))[template_index]).alias("value"),
        concat(
            _hash_choice([*_TEXT_SEPARATORS, '" '], "closing"),
            _fill_template(lit("~~~~~ ~~")),
        ).alias("after"),
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = F.filter(array(span), lambda x: x["kind"] != "")
    return parts_df.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _hash_index(num_choices: int, salt: Column) -> Column:
    return pmod(F.hash("id", salt), lit(num_choices))


def _hash_choice(options: Sequence[str], salt: str) -> Column:
    return lit(list(options))[_hash_index(len(options), lit(salt))]


def _fill_template(template: Column) -> Column:
    def replace_wildcard(char: Column, index: Column) -> Column:
        replacements = [
            when(
                char == wildcard,
                substring(lit(alphabet), _hash_index(len(alphabet), index) + 1, 1),
            )
            for wildcard, alphabet in _WILDCARDS.items()
        ]
        return coalesce(*replacements, char)

    return array_join(transform(split(template, ""), replace_wildcard), "")
