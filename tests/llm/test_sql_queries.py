"""Tests that the exact corpus queries match their reference SQL run in DuckDB."""

import duckdb
import pytest

from seriescast.llm import queries, queries_sql
from tests.comparing import assert_same_table


@pytest.mark.parametrize(
    ("query", "sql", "effect"),
    [
        pytest.param(
            queries.deduplicated_lines,
            queries_sql.DEDUPLICATED_LINES_SQL,
            "n_removed",
            id="lines",
        ),
        pytest.param(
            queries.deduplicated_passages,
            queries_sql.DEDUPLICATED_PASSAGES_SQL,
            "n_removed",
            id="passages",
        ),
        pytest.param(
            queries.similar_documents,
            queries_sql.SIMILAR_DOCUMENTS_SQL,
            "n_links",
            id="similar documents",
        ),
    ],
)
def test_query_matches_reference_sql(spark, given_dir, query, sql, effect):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{given_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert any(expected[effect].to_pylist())
    assert_same_table(query(spark, given_dir).toArrow(), expected)
