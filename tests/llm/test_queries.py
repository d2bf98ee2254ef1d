"""Test the built-in queries against their reference SQL, run in DuckDB."""

import duckdb
import pytest

from rankshelf.llm import queries
from rankshelf.queries import get_reference_sql
from tests.llm.corpus import sort_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.benchmark_overlap,
        queries.duplicate_documents,
    ],
)
def test_query_matches_reference_sql(spark, medium, query):
    conn = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        conn.read_parquet(f"{medium}/{table}.parquet").create_view(table)
    expected = conn.sql(get_reference_sql(query))
    actual_df = query(spark, medium)
    assert actual_df.columns == expected.columns
    assert sort_rows(actual_df.collect()) == sort_rows(expected.fetchall())
