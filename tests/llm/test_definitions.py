"""Check that the exact corpus queries match their SQL definitions on the sample tables."""

import duckdb
import pytest

from tests.llm.corpus import row_multiset
from tidewatch.llm import queries
from tidewatch.llm.definitions import load_corpus_sql

EXACT_QUERIES = [
    queries.substring_dedup,
    queries.jaccard_join,
    queries.nearest_vectors,
    queries.warc_round_trip,
]


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_sql_definition(spark, shop_tables, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings", "pages"):
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{shop_tables}/{table_name}.parquet'"
            )
        expected = conn.sql(load_corpus_sql(query.__name__))
        actual = query(spark, shop_tables)
        assert actual.columns == expected.columns
        assert row_multiset(actual) == row_multiset(expected.fetchall())
