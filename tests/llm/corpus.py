"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block shard score label toxic fold spans row row_key seed items position component_id rows key payload cell _salt"
).split()


def random_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate seeded random text made of alphabetic words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join("bakodemilu"[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with newly generated ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = "x" + random_text((seed, pos), 1, 10**9)
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, unusual whitespace, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Ünï çödé 漢字 😀 x\x0by\x1cz\x00",
        random_text("long", 60_000),
    ]
    duplicate_row = (first_id + 100, random_text("twice", 40))
    duplicate_id_rows = [
        (first_id + 101, random_text(f"shared {n}", 40)) for n in range(2)
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, random_text("no id", 40)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
