"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import lit

from jobsift.operators.extraction import extract_listings
from jobsift.operators.selection import filter_recent
from jobsift.queries.catalog import QUERIES
from jobsift.sources.dataset import load
from tests.helpers import get_executed_plan
from tests.made_up import parse_utc


def test_extraction_is_single_stage_with_time_filter_pushdown(spark, small_data):
    recent_df = filter_recent(load(spark, small_data, "posts"), parse_utc("2018-04-29"))
    plan = get_executed_plan(extract_listings(recent_df, lit(parse_utc("2018-04-29"))))
    assert "GreaterThanOrEqual(created_at" in plan
    assert "Exchange" not in plan and "Python" not in plan and "hashtags" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_scoped_scan_prunes_partitions(spark, small_data):
    plan = get_executed_plan(QUERIES["scan_scoped_posts"](spark, small_data))
    (filters,) = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert (
        "scope" in filters and ">= 2018-04-22" in filters and "<= 2018-04-29" in filters
    )


def test_nested_fields_are_pruned(spark, small_data):
    plan = get_executed_plan(QUERIES["ingest_totals"](spark, small_data))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<fetched_at:timestamp,id:bigint>"
    }


@pytest.mark.parametrize(
    "name",
    [
        "backfill_slices",
        "top_urls_per_day",
        "rising_words",
        "top_companies_per_location",
    ],
)
def test_top_k_queries_use_partial_window_group_limit(spark, small_data, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, small_data)),
    )


@pytest.mark.parametrize(
    "name",
    ["browse_enriched", "search_freshness", "redelivery_history", "link_campaigns"],
)
def test_ordered_queries_avoid_single_partition_and_cross_joins(
    spark, small_data, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_data))
    assert not re.search("SinglePartition|NestedLoop|CartesianProduct", plan)


@pytest.mark.parametrize(
    "name", ["post_words", "word_shares", "tag_entities", "job_term_matches"]
)
def test_text_is_tokenized_once_without_python_udfs(spark, small_data, name):
    plan = get_executed_plan(QUERIES[name](spark, small_data))
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan


def test_each_line_is_parsed_once(spark, small_data):
    assert (
        get_executed_plan(QUERIES["quarantined_lines"](spark, small_data)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize("name", ["pair_scores", "tag_entities", "search_listings"])
def test_joins_respect_broadcast_threshold(cluster_like, small_data, name):
    assert "Broadcast" not in get_executed_plan(QUERIES[name](cluster_like, small_data))
