"""Approximate queries with bounded error, for results too expensive to compute exactly."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import sketches
from jobsift.operators.word_pairs import WordPairStats
from jobsift.queries import sql
from jobsift.queries.inputs import load_deliveries
from jobsift.sources import stores
from jobsift.sources.dataset import load, load_repartitioned
from jobsift.sources.scratch import new_scratch_path
from jobsift.streaming.counters import start_frequent_urls
from jobsift.streaming.replay import ReplayFeed, replay


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posts and authors per ingest day and overall from stored daily sketches."""
    sketch_table = stores.daily_sketch_store(
        spark, new_scratch_path(spark, "daily-sketches")
    )
    sketch_table.upsert(sketches.build_daily_sketches(load_deliveries(spark, data_dir)))
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_word_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per word to distinguish broad trends from single-account spam."""
    return sketches.estimate_authors_per_word(
        load_repartitioned(spark, data_dir, "posts")
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word pairs that occur in at least 0.5% of posts, without counting infrequent pairs."""
    return WordPairStats(load_repartitioned(spark, data_dir, "posts")).frequent(
        min_share=0.005
    )


APPROX_FREQUENT_PAIRS_SQL = f"""
SELECT w1, w2, count FROM {sql.pair_scores("posts")}
WHERE count >= 0.005 * (SELECT count(*) FROM posts)"""


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with at least 0.2% of all URL occurrences in a stream, using bounded memory."""
    summary_table = stores.frequent_item_store(
        spark, new_scratch_path(spark, "frequent-urls")
    )
    feed = ReplayFeed(
        load(spark, data_dir, "posts").select("stored_at", "urls"), "stored_at"
    )
    replay(partial(start_frequent_urls, summary=summary_table), feed)
    return sketches.get_frequent_items(summary_table.read(), min_share=0.002).toDF(
        "url", "count"
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delay percentiles to tune the lookback window and allowed lateness."""
    return sketches.estimate_delay_percentiles(load(spark, data_dir, "posts"))
