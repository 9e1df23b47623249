"""Preprocess raw documents into token IDs for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables, and
processes the full output of the previous stage. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tidewatch.llm.decontamination import drop_contaminated, find_leaks
from tidewatch.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tidewatch.llm.pieces import encode_pieces
from tidewatch.llm.pii.examples import synthetic_examples
from tidewatch.llm.pii.spans import fit_span_model
from tidewatch.llm.queries import piece_model, toxicity_model
from tidewatch.llm.tables import load, stage
from tidewatch.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text a classifier trained on the corpus labels flags as toxic. Null text is treated as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the lowest ID per connected component.

    Duplicate IDs are reduced to one row. Rows with a null ID or no words belong to no component and are retained.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an exact or fuzzy match of a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, find_leaks(docs, load(spark, sf_dir, "benchmark")))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``, keeping all rows and null texts."""
    model = fit_span_model(synthetic_examples(spark))
    return docs.withColumn("text", model.redact(col("text"))).withColumn(
        "n_chars", length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_pieces, piece_ids, round_trip`` for each row. Null or empty text produces no tokens."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet to the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs
