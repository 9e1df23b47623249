"""Tests for the corpus pipeline. All toxic terms and PII are synthetic."""

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tests.llm.corpus import (
    row_multiset,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tidewatch.llm.pieces import decode_pieces
from tidewatch.llm.queries import piece_model
from tidewatch.llm.tables import load, stage

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_ROWS = [(n, random_text(n, 80)) for n in range(120)]
TOXIC_ROWS = [
    (n, f"{random_text(n, 40)} snorglet {random_text(-n, 39)}") for n in range(200, 240)
]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[0][1]),
    (301, replace_random_words(CLEAN_ROWS[1][1], 0, 1)),
]
CONTAMINATED_ROWS = [
    (400, f"{random_text(400, 50)} {replace_random_words(BENCHMARK_ITEM, 0, 3)}")
]
PII_ROW = (500, f"{random_text(500, 79)} jo@example.org")


def write_tables(spark, data_dir, rows):
    metadata_cols = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    docs = documents(spark, rows).withColumns(metadata_cols)
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN_ROWS + TOXIC_ROWS]
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_changes_only_expected_rows(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_ROWS,
            *TOXIC_ROWS,
            *DUPLICATE_ROWS,
            *CONTAMINATED_ROWS,
            PII_ROW,
            *edge_case_rows(),
        ],
    )
    duplicate_id_rows = [
        max(row for row in edge_case_rows() if row[0] == doc_id)
        for doc_id in (9100, 9101)
    ]
    expected_changes = [
        (TOXIC_ROWS, []),
        (DUPLICATE_ROWS + duplicate_id_rows, []),
        (CONTAMINATED_ROWS, []),
        ([PII_ROW], [(500, f"{random_text(500, 79)} [EMAIL]")]),
    ]

    docs = load(spark, data_dir, "documents")
    for (stage_name, transform), (removed, added) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        input_docs = docs
        docs = stage(transform(spark, docs, data_dir), stage_name)
        assert docs.dtypes == input_docs.dtypes
        assert row_multiset(docs.select("doc_id", "text")) == row_multiset(
            input_docs.select("doc_id", "text")
        ) - row_multiset(removed) + row_multiset(added), stage_name
    assert docs.where(~col("n_chars").eqNullSafe(length("text"))).isEmpty()

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert row_multiset(decode_pieces(encoded_df, piece_model())) == row_multiset(
        docs.select("doc_id", "text").fillna("")
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        (CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS, CLEAN_ROWS),
    ],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows, kept):
    encoded_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert row_multiset(decode_pieces(encoded_df, piece_model())) == row_multiset(kept)
