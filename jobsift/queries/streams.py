"""Queries that run the streaming jobs over a replay of the dataset, with a mid-stream restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators.audits import add_poll_progress
from jobsift.operators.tagging import GazetteerTagger
from jobsift.queries import sql
from jobsift.queries.ingest import LOAD_STATUS_FILES_SQL
from jobsift.queries.inputs import create_seeded_post_store
from jobsift.schemas import POST_COLUMNS
from jobsift.scope import SCOPE_COLUMNS
from jobsift.sources import stores
from jobsift.sources.dataset import load, load_repartitioned
from jobsift.sources.scratch import new_scratch_path
from jobsift.streaming import counters, ingest, listings
from jobsift.streaming.replay import (
    ReplayFeed,
    LineReplayFeed,
    StatusReplayFeed,
    replay,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post store after the San Francisco hiring posts have streamed into it."""
    post_store = create_seeded_post_store(spark, data_dir)
    quarantine_store = stores.quarantine_store(
        spark, new_scratch_path(spark, "quarantine")
    )
    replay(
        partial(ingest.start_ingest, store=post_store, quarantine=quarantine_store),
        StatusReplayFeed(load_repartitioned(spark, data_dir, "statuses"), "ingest_seq"),
    )
    return post_store.read().select(*POST_COLUMNS, "ingest_seq")


STREAM_INGEST_SQL = f"FROM {sql.upserted(sql.POLLED_POSTS)}"


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the status stream, keeping the first delivery of each post."""
    post_store = stores.post_store(spark, new_scratch_path(spark, "first-deliveries"))
    feed = ReplayFeed(load(spark, data_dir, "statuses"), "ingest_seq")
    replay(partial(ingest.start_dedup, output=post_store), feed)
    return post_store.read().select(*POST_COLUMNS, "ingest_seq")


STREAM_DEDUP_SQL = f"""
SELECT {sql.POST_COLUMNS}, ingest_seq FROM {sql.DELIVERIES}
QUALIFY {sql.row_number("ingest_seq", "tid")} = 1"""


def stream_poll_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-poll counts of rows, new IDs and cumulative IDs, plus the ID high-water mark."""
    poll_store = stores.poll_count_store(spark, new_scratch_path(spark, "polls"))
    seen_id_store = stores.seen_id_store(spark, new_scratch_path(spark, "seen-ids"))
    feed = ReplayFeed(
        load(spark, data_dir, "statuses").select("fetched_at", "id"), "fetched_at"
    )
    replay(
        partial(ingest.start_poll_counts, polls=poll_store, seen=seen_id_store), feed
    )
    return add_poll_progress(poll_store.read())


STREAM_POLL_PROGRESS_SQL = """
SELECT fetched_at, count(*) AS fetched, count(DISTINCT id) FILTER (is_new) AS new_ids,
    (sum(new_ids) OVER (ORDER BY fetched_at))::BIGINT AS seen,
    max(max(id)) OVER (ORDER BY fetched_at) AS mark
FROM (SELECT *, fetched_at = min(fetched_at) OVER (PARTITION BY id) AS is_new FROM statuses)
GROUP BY fetched_at"""


def stream_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and enrich listings as posts arrive, and return the final listings table."""
    listing_store = stores.listing_store(spark, new_scratch_path(spark, "final"))
    tagger = GazetteerTagger(load(spark, data_dir, "gazetteer"))
    feed = _build_post_feed(
        spark, data_dir, "tid", "text", "user_name", "created_at", "urls", "city"
    )
    replay(partial(listings.start_listings, tagger=tagger, final=listing_store), feed)
    return listing_store.read().drop(*SCOPE_COLUMNS)


STREAM_LISTINGS_SQL = f"FROM {sql.tag_and_enrich('posts')}"


def stream_statuses_to_job_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest statuses into the post store and maintain the final listings table downstream."""
    post_store = stores.post_store(spark, new_scratch_path(spark, "posts"))
    quarantine_store = stores.quarantine_store(
        spark, new_scratch_path(spark, "quarantine")
    )
    listing_store = stores.listing_store(spark, new_scratch_path(spark, "final"))
    tagger = GazetteerTagger(load(spark, data_dir, "gazetteer"))
    replay(
        partial(ingest.start_ingest, store=post_store, quarantine=quarantine_store),
        StatusReplayFeed(load_repartitioned(spark, data_dir, "statuses"), "ingest_seq"),
        then=partial(listings.follow_listings, post_store, tagger, listing_store),
    )
    return listing_store.read().drop(*SCOPE_COLUMNS)


STREAM_STATUSES_TO_JOB_BOARD_SQL = (
    f"FROM {sql.tag_and_enrich(sql.latest_per_id(sql.POLLED_POSTS))}"
)


def stream_enrich_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a listing stream by joining it to replies that arrive within four hours."""
    listing_store = stores.stream_enriched_listing_store(
        spark, new_scratch_path(spark, "answered")
    )
    reply_store = stores.received_reply_store(
        spark, new_scratch_path(spark, "received")
    )
    replay(
        partial(listings.start_reply_join, final=listing_store, received=reply_store),
        ReplayFeed(
            load(spark, data_dir, "listings").drop("text", "job_list", "job_url"),
            "run_ts",
        ),
        ReplayFeed(load(spark, data_dir, "annotations"), "annotated_at"),
    )
    return listing_store.read().drop("extracted_company", "extracted_location")


STREAM_ENRICH_REPLIES_SQL = f"""
SELECT listing_id, l.tid, run_ts, a.tid IS NOT NULL AS answered,
    coalesce(nullif({sql.last_entity("ORGANIZATION")}, ''), company_name) AS company_name,
    coalesce(location, {sql.last_entity("LOCATION")}) AS location
FROM listings l LEFT JOIN annotations a
    ON a.tid = l.tid AND annotated_at BETWEEN run_ts AND run_ts + INTERVAL 4 HOURS"""


def stream_job_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten latest adverts per job and location as posts arrive."""
    board_store = stores.job_board_store(spark, new_scratch_path(spark, "board"))
    feed = _build_post_feed(spark, data_dir, "tid", "text", "created_at", "city")
    replay(partial(listings.start_job_board, board=board_store), feed)
    return board_store.read()


STREAM_JOB_BOARD_SQL = f"""
SELECT job, location, {sql.row_number("created_at DESC, tid DESC", "job, location")} AS rank,
    tid, created_at
FROM {sql.ADVERTS} QUALIFY rank <= 10"""


def stream_window_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and URLs per 20-hour period, with one hour of allowed lateness."""
    trend_store = stores.period_trend_store(
        spark, new_scratch_path(spark, "period-trends")
    )
    feed = _build_post_feed(spark, data_dir, "text", "urls", "created_at")
    replay(partial(counters.start_period_trends, counts=trend_store), feed)
    return trend_store.read()


_PERIOD_COUNTS_SQL = f"""
SELECT *, count(*) AS count FROM (
    SELECT period_end, 'word' AS kind, unnest({sql.WORDS}) AS item FROM counted
    UNION ALL SELECT period_end, 'url', unnest({sql.URLS}) FROM counted
) GROUP BY ALL"""
STREAM_WINDOW_TRENDS_SQL = f"""
WITH counted AS (
    SELECT *, {sql.period_end("created_at")} AS period_end FROM posts
    WHERE stored_at <= period_end + INTERVAL 1 HOUR) {_PERIOD_COUNTS_SQL}"""


def stream_landing_to_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files into the post store and keep per-period word and URL counts in sync."""
    post_store = stores.post_store(spark, new_scratch_path(spark, "posts"))
    quarantine_store = stores.quarantine_store(
        spark, new_scratch_path(spark, "quarantine")
    )
    trend_store = stores.period_trend_store(
        spark, new_scratch_path(spark, "period-trends")
    )
    replay(
        partial(ingest.start_loading, store=post_store, quarantine=quarantine_store),
        LineReplayFeed(load(spark, data_dir, "status_lines"), "line_id"),
        then=partial(counters.follow_period_trends, post_store, trend_store),
    )
    return trend_store.read()


STREAM_LANDING_TO_TRENDS_SQL = f"""
WITH counted AS (
    SELECT *, {sql.period_end("created_at")} AS period_end FROM ({LOAD_STATUS_FILES_SQL})
    WHERE created_at IS NOT NULL) {_PERIOD_COUNTS_SQL}"""


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basic extraction's data quality counters per hour of arrival."""
    quality_store = stores.hourly_quality_store(
        spark, new_scratch_path(spark, "quality")
    )
    feed = _build_post_feed(spark, data_dir, "text")
    replay(partial(counters.start_quality_counters, counters=quality_store), feed)
    return quality_store.read()


STREAM_QUALITY_COUNTERS_SQL = f"""
SELECT to_timestamp({sql.epoch_seconds("stored_at")} // 3600 * 3600) AS hour_start,
    {sql.quality(sql.BASIC_JOB_PATTERN)}
FROM posts GROUP BY hour_start"""


def _build_post_feed(spark: SparkSession, data_dir: str, *columns: str) -> ReplayFeed:
    return ReplayFeed(
        load_repartitioned(spark, data_dir, "posts").select("stored_at", *columns),
        "stored_at",
    )
