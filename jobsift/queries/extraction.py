"""Queries for extracting listings from posts and maintaining the listing tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import extraction, selection
from jobsift.operators.statuses import latest_per_id
from jobsift.plans import listings
from jobsift.queries import sql
from jobsift.queries.inputs import RUN_TIME, load_deliveries
from jobsift.schemas import POST_COLUMNS
from jobsift.scope import SCOPE_COLUMNS
from jobsift.sources import stores
from jobsift.sources.dataset import load, load_repartitioned
from jobsift.sources.scratch import new_scratch_path
from jobsift.vocabulary import BASIC_VOCABULARY, FULL_VOCABULARY

log = logging.getLogger(__name__)


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts within the scheduled run's 20-hour lookback window."""
    return selection.filter_recent(load(spark, data_dir, "posts"), RUN_TIME).select(
        *POST_COLUMNS
    )


FILTER_RECENT_SQL = f"SELECT {sql.POST_COLUMNS} FROM {sql.RECENT_POSTS}"


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled extraction of jobs, companies and locations over the last 20 hours."""
    table = stores.listing_store(spark, new_scratch_path(spark, "listings"))
    listings_df = listings.run_scheduled_extraction(
        load(spark, data_dir, "posts"), table, RUN_TIME
    )
    return listings_df.drop(*SCOPE_COLUMNS)


EXTRACT_LISTINGS_SQL = f"FROM {sql.extracted(sql.RECENT_POSTS, sql.RUN_TS)}"


def extract_basic_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract root-scope listings with the basic vocabulary and log the data quality counters."""
    table = stores.basic_listing_store(spark, new_scratch_path(spark, "basic-listings"))
    log.info(
        "%s",
        listings.run_basic_extraction(
            load_repartitioned(spark, data_dir, "posts"), table
        ),
    )
    return table.read().drop("listing_id", *SCOPE_COLUMNS)


EXTRACT_BASIC_LISTINGS_SQL = f"""
SELECT tid, text, regexp_extract_all(text, '{sql.BASIC_JOB_PATTERN}') AS job_terms,
    coalesce(user_name, '') AS company_name,
    coalesce(nullif(regexp_extract(text, '{sql.pattern("san jos(e|é)")}'), ''), 'San Jose')
        AS location,
    regexp_extract(text, '{sql.URL_PATTERN}') AS job_url
FROM (SELECT * REPLACE (coalesce(text, '') AS text) FROM posts)
WHERE namespace = '' AND ancestor = 'root'"""


def job_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all job term matches in each post, flagging those inside a longer word."""
    return extraction.job_term_matches(load_repartitioned(spark, data_dir, "posts"))


JOB_TERM_MATCHES_SQL = f"""
WITH matches AS (
    SELECT tid, text, unnest(terms) AS term, generate_subscripts(terms, 1)::INT AS match_no,
        length(unnest(regexp_extract_all(text, '(?s).*?(?:{sql.JOBS})'))) AS advance
    FROM (SELECT tid, text, regexp_extract_all(text, '{sql.JOBS}') AS terms FROM posts)
), placed AS (
    SELECT *, (sum(advance) OVER (PARTITION BY tid ORDER BY match_no))::INT AS stop FROM matches)
SELECT tid, match_no, term, {sql.normalize("term")} AS job,
    regexp_matches(text[stop - length(term)] || text[stop + 1], '[A-Za-z]') AS inside_word
FROM placed"""


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's location and report its source, such as geotag, text or default."""
    return extraction.resolve_locations(load(spark, data_dir, "posts"))


RESOLVE_LOCATIONS_SQL = f"""
SELECT tid, {sql.LOCATION} AS location,
    CASE WHEN coalesce(text, '') = '' THEN 'no_text' WHEN {sql.HAS_GEOTAG} THEN 'geotag'
        WHEN regexp_matches(text, '{sql.CITY_PATTERN}') THEN 'text' ELSE 'default' END AS source
FROM posts"""


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts missing text, a job term or a URL, for the basic and full vocabularies."""
    vocabularies = {"basic": BASIC_VOCABULARY, "full": FULL_VOCABULARY}
    return extraction.compute_quality_counters(
        load(spark, data_dir, "posts"), vocabularies
    )


QUALITY_COUNTERS_SQL = f"""
SELECT 'basic' AS vocabulary, {sql.quality(sql.BASIC_JOB_PATTERN)} FROM posts
UNION ALL SELECT 'full', {sql.quality(sql.JOBS)} FROM posts"""


def rebuild_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild listings after an outage, assigning each timestamped post to exactly one run."""
    table = stores.listing_store(spark, new_scratch_path(spark, "listings"))
    listings.rebuild(
        load_repartitioned(spark, data_dir, "posts"), table, name="initial"
    )
    return table.read().drop(*SCOPE_COLUMNS)


REBUILD_LISTINGS_SQL = f"FROM {sql.extracted('posts')}"


def refresh_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the rebuilt listings and return the changed rows."""
    table = stores.listing_store(spark, new_scratch_path(spark, "listings"))
    listings.rebuild(
        load_repartitioned(spark, data_dir, "posts"), table, name="initial"
    )
    changes_df = listings.refresh(
        latest_per_id(load_deliveries(spark, data_dir)), table
    )
    return changes_df.select(
        "tid", "change", "job_list", "company_name", "location", "job_url", "run_ts"
    )


REFRESH_LISTINGS_SQL = f"""
WITH earlier AS {sql.extracted("posts")}, later AS {sql.extracted(sql.upserted(sql.DELIVERIES))}
SELECT tid, if(tid IN (SELECT tid FROM earlier), 'update', 'insert') AS change,
    job_list, company_name, location, job_url, run_ts
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT tid, 'delete', job_list, company_name, location, job_url, run_ts
FROM earlier ANTI JOIN later USING (tid)"""


def rekey_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair legacy listings: deduplicate reruns, assign stable keys and parse lists to arrays."""
    table = stores.repaired_listing_store(
        spark, new_scratch_path(spark, "repaired-listings")
    )
    listings.repair_legacy_listings(load(spark, data_dir, "listings"), table)
    key_columns = ("tid", "run_ts", "listing_id", "old_id", "copies")
    return table.read().select(
        *key_columns, "job_terms", "job_urls", "company_name", "location"
    )


REKEY_LISTINGS_SQL = f"""
SELECT tid, run_ts, {sql.listing_key("run_ts")} AS listing_id, l.listing_id AS old_id,
    count(*) OVER (PARTITION BY tid, run_ts) AS copies,
    if(job_list <> '', string_split(job_list, ', '), []) AS job_terms,
    if(job_url <> '', string_split(job_url, ', '), []) AS job_urls, company_name, location
FROM listings l QUALIFY {sql.row_number("l.listing_id", "tid, run_ts")} = 1"""
