"""Test that estimates stay within their error bounds, even when sketches are forced to compress."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from jobsift.operators import sketches
from jobsift.queries import estimates, sql
from jobsift.sources import stores
from tests.helpers import to_records, run_sql, to_sorted_tuples
from tests.made_up import frame


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(actual, expected, abs_tolerance):
    """Assert that keys and counts match exactly and estimates are within 5% or ``abs_tolerance``."""
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2:] == pytest.approx(
            expected_row[2:], rel=0.05, abs=abs_tolerance
        )


def test_approx_distinct_posts_and_authors_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT id),
            count(DISTINCT "user".screen_name)
        FROM (SELECT *, {sql.utc_date("fetched_at")} AS day FROM statuses) GROUP BY ROLLUP (day)"""
    assert_estimates_within_tolerance(
        estimates.approx_distinct_posts(spark, data_dir),
        run_sql(exact_sql, data_dir),
        0,
    )


def test_daily_sketches_are_bounded_and_merge_without_double_counting(spark):
    deliveries_df = spark.range(400_000).select(
        timestamp_seconds(col("id") / 3).alias("fetched_at"),
        (col("id") % 150_000).alias("tid"),
        lit(None).cast("string").alias("user_name"),
    )
    daily_sketches_df = sketches.build_daily_sketches(deliveries_df)
    assert all(len(row["ids"]) < 17_000 for row in to_records(daily_sketches_df))
    total_row = to_sorted_tuples(sketches.estimate_distinct_counts(daily_sketches_df))[
        -1
    ]
    assert total_row == ("all", 400_000, pytest.approx(150_000, rel=0.05), 0)


def test_approx_authors_per_word_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT word, count(*), count(DISTINCT user_name)
        FROM (SELECT unnest({sql.WORDS}) AS word, user_name FROM posts) GROUP BY word"""
    assert_estimates_within_tolerance(
        estimates.approx_word_authors(spark, data_dir), run_sql(exact_sql, data_dir), 1
    )


def test_approx_delay_percentiles_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT {sql.utc_date("stored_at")}, {sql.epoch_seconds("stored_at")} - {sql.epoch_seconds("created_at")}
        FROM posts WHERE created_at IS NOT NULL"""
    delays_by_day = defaultdict(list)
    for day, delay in to_sorted_tuples(run_sql(exact_sql, data_dir)):
        delays_by_day[day].append(delay)
    result = to_sorted_tuples(estimates.approx_delivery_delay(spark, data_dir))
    assert [row[:2] for row in result] == [
        (day, len(delays)) for day, delays in delays_by_day.items()
    ]
    for day, n, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays_by_day[day]
            assert (
                sum(delay < value for delay in delays_by_day[day])
                <= (probability + 0.002) * n + 1
            )
            assert (
                sum(delay <= value for delay in delays_by_day[day])
                >= (probability - 0.002) * n - 1
            )


def test_streaming_frequent_urls_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        dict(to_sorted_tuples(run_sql(f"FROM {sql.url_counts('posts')}", data_dir)))
    )
    approx_counts = dict(
        to_sorted_tuples(estimates.approx_frequent_urls(spark, data_dir))
    )
    total = exact_counts.total()
    assert {
        url for url, count in exact_counts.items() if count >= 0.002 * total
    } <= approx_counts.keys()
    for url, count in approx_counts.items():
        assert exact_counts[url] >= 0.001 * total
        assert 0 <= exact_counts[url] - count <= 0.001 * total


@pytest.mark.parametrize("reverse", [False, True])
def test_low_capacity_sketch_meets_error_bounds_regardless_of_input_order(
    spark, tmp_path, reverse
):
    rng = random.Random(5)
    items = sorted(
        (str(int(rng.paretovariate(0.5))) for _ in range(3000)), reverse=reverse
    )
    store = stores.frequent_item_store(spark, str(tmp_path))
    for start in range(0, len(items), 750):
        counts = Counter(items[start : start + 750]).items()
        batch_df = frame(spark, "item string, count bigint", counts)
        store.overwrite(
            sketches.update_frequent_items(store.read(), batch_df, capacity=20)
        )

    (state,) = to_records(store.read())
    assert state["total"] == 3000 and len(state["counters"]) <= 20
    assert 0 < state["slack"] <= 3000 / 21
    exact_counts = Counter(items)
    approx_counts = dict(
        to_sorted_tuples(sketches.get_frequent_items(store.read(), 0.05))
    )
    assert {
        item for item, count in exact_counts.items() if count >= 150
    } <= approx_counts.keys()
    assert all(
        0 <= exact_counts[item] - count <= state["slack"]
        for item, count in approx_counts.items()
    )
