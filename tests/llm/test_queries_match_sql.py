"""Compare text queries with their DuckDB SQL equivalents on sample and synthetic edge-case data."""

import duckdb
import pyarrow.parquet as pq
import pytest

from snapmart.llm import duckdb_sql, queries
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_repetitive_corpus
from tests.support import make_arrow_table, assert_matches_relation


@pytest.fixture(scope="module")
def odd_text_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("texts")
    docs = [*generate_repetitive_corpus(5), (-1, None), (-2, "")]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, docs), data_dir / "documents.parquet"
    )
    pages = make_arrow_table("page_id long, html string, url string", docs)
    pq.write_table(pages, data_dir / "pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_text_dir"])
@pytest.mark.parametrize("name", ["archived_pages", "near_copies", "repeated_passages"])
def test_query_matches_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(getattr(duckdb_sql, name.upper()))
    assert_matches_relation(getattr(queries, name)(spark, data_dir), expected)
