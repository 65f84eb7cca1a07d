"""Tests that compare queries with their DuckDB reference SQL on a full dataset."""

import duckdb
import pytest

from jobsift.llm import queries
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL, "documents"),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["near_duplicate_groups", "archived_pages"],
)
def test_query_matches_reference_sql(spark, medium_data, query, statement, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    result_df = query(spark, medium_data)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
