"""Entry points that run each corpus operator with its production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    substring_index,
    transform,
)

from tidewatch.llm.decontamination import contamination_report, find_leaks
from tidewatch.llm.jaccard import JaccardJoin, SimilarityConfig
from tidewatch.llm.language import identify_languages, fit_language_filters
from tidewatch.llm.neighbors import VoronoiJoin, quantize
from tidewatch.llm.piece_model import PieceModel
from tidewatch.llm.pieces import encode_pieces
from tidewatch.llm.pii.examples import synthetic_examples
from tidewatch.llm.pii.spans import fit_span_model
from tidewatch.llm.substrings import remove_repeated_passages
from tidewatch.llm.tables import load
from tidewatch.llm.token_files import read_token_files, write_token_files
from tidewatch.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tidewatch.llm.warc.reader import read_warc
from tidewatch.llm.warc.writer import ORIGINAL_PAGE_ID, PAGE_ID, write_warc
from tidewatch.sources.folders import new_scratch_folder


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and a hash of its remaining text."""
    deduped_df = remove_repeated_passages(load(spark, data_dir, "documents"), window=20)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip documents through token files and return each one's offset, token count and checksum."""
    folder = new_scratch_folder(spark, "token-files")
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        load(spark, data_dir, "documents"), folder, tokenizer_file, end_id=2
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 85% Jaccard similarity over four-word shingles."""
    return JaccardJoin(
        load(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=85),
    ).components()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on an 80% training split."""
    documents = load(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions_df = identify_languages(
        documents, fit_language_filters(documents.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's validated PII spans, plus all spans that would be redacted."""
    model = fit_span_model(synthetic_examples(spark))
    spans_df = load(spark, data_dir, "documents").select(
        "doc_id", model.find(col("text")).alias("spans")
    )
    validated_spans = F.filter("spans", lambda span: span["proven"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    counts = map(count_spans, ("email", "ip", "card", "phone"))
    digest = sha2(format_spans(validated_spans), 256)
    return spans_df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains exact or fuzzy benchmark matches, and its most complete match."""
    documents = load(spark, data_dir, "documents")
    return contamination_report(
        documents, find_leaks(documents, load(spark, data_dir, "benchmark"))
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and whether its label was held out of training."""
    scored_df = score_toxicity(
        load(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_pieces(load(spark, data_dir, "documents"), piece_model(tokenizer_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by fixed-point inner product, excluding itself."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return VoronoiJoin(
        vectors.where(col("vec_id") % 100 == 0), vectors, k=10
    ).neighbors()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with payload deduplication, then read back each record's metadata."""
    folder = new_scratch_folder(spark, "archives")
    write_warc(load(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    content_length = col("http_fields")["content-length"].cast("long")
    return read_warc(spark, folder).select(
        col("fields")[PAGE_ID.lower()].cast("long").alias("page_id"),
        coalesce(length("payload"), content_length).alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("fields")[ORIGINAL_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on a 75% training split of the labels."""
    train_labels = load(spark, data_dir, "labels").where(~_label_is_held_out())
    return fit_toxicity_model(load(spark, data_dir, "documents"), train_labels)


def piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the standard SentencePiece model with a 32,000-piece vocabulary."""
    return PieceModel.read(tokenizer_path("piece_bpe_32k.model", tokenizer_dir))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _label_is_held_out() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids yield null, which excludes them from training."""
    return crc32(col("doc_id").cast("string")) % of == fold
