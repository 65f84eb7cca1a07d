"""Tests comparing each query with its DuckDB reference SQL on typical, edge-case and empty data."""

import pytest

from jobsift.queries.catalog import QUERIES, get_reference_sql
from jobsift.session import session_settings
from tests.helpers import assert_same_rows, run_sql

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


def compare_with_sql(spark, name, data_dir):
    actual_df = QUERIES[name](spark, data_dir)
    expected = run_sql(get_reference_sql(name), data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_typical_data(spark, small_data, name):
    assert compare_with_sql(spark, name, small_data) > 0


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcast_in_non_utc_time_zone(
    cluster_like, odd_data, name
):
    with session_settings(
        cluster_like, {"spark.sql.session.timeZone": "Australia/Adelaide"}
    ):
        assert compare_with_sql(cluster_like, name, odd_data) > 0


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_empty_input(spark, empty_data, name):
    compare_with_sql(spark, name, empty_data)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_input_returns_only_summary_rows(spark, empty_data, name):
    expected_row_counts = {"approx_distinct_posts": 1, "learned_tagger_agreement": 5}
    assert len(QUERIES[name](spark, empty_data).collect()) == expected_row_counts.get(
        name, 0
    )
