"""Queries for browsing and searching listings, and for search log analytics."""

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import search
from jobsift.plans import search_table
from jobsift.queries import sql
from jobsift.queries.inputs import load_enriched_listings
from jobsift.sources import stores
from jobsift.sources.dataset import load
from jobsift.sources.scratch import new_scratch_path

_BROWSED = ("listing_id", "location", "job_list", "company_name", "job_url")
_FOUND = ("listing_id", "company_name", "job_list", "location", "job_url", "text")

_SEARCHABLE_SQL = f"""(
SELECT *, {sql.normalize("location")} AS place,
    {sql.distinct_lowercase(f"[{sql.normalize('j')} FOR j IN string_split(job_list, ', ')]")} AS jobs
FROM {sql.ENRICHED_LISTINGS})"""
_RESULT_ORDER_SQL = "company_name DESC NULLS LAST, listing_id"
_REQUESTS_SQL = f"""(
    SELECT DISTINCT request_id, requested_at,
        nullif(nullif({sql.normalize("jobtype")}, ''), 'anything') AS job,
        nullif(nullif({sql.normalize("joblocation")}, ''), 'bayarea') AS asked_place
    FROM search_requests)"""
_REQUEST_MATCHES_SQL = f"""{_REQUESTS_SQL} LEFT JOIN {_SEARCHABLE_SQL}
ON (job IS NULL OR list_contains(jobs, job)) AND (asked_place IS NULL OR asked_place = place)"""


def listings_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored listings by run timestamp, newest first."""
    listings_df = load(spark, data_dir, "listings")
    return search.rank_by_recency(
        listings_df.select("listing_id", "tid", "run_ts", "text")
    )


LISTINGS_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY run_ts DESC, listing_id) AS position,
    listing_id, tid, run_ts, text
FROM listings"""


def browse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored listings by location and job list."""
    return search.rank_for_browsing(load(spark, data_dir, "listings").select(*_BROWSED))


BROWSE_LISTINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY location NULLS FIRST, job_list NULLS FIRST, listing_id)
    AS position, {", ".join(_BROWSED)}
FROM listings"""


def browse_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all enriched listings by location, job list and company."""
    return search.rank_for_browsing(
        load_enriched_listings(spark, data_dir).select(*_BROWSED), "company_name"
    )


BROWSE_ENRICHED_SQL = f"""
SELECT row_number() OVER (
    ORDER BY location NULLS FIRST, job_list NULLS FIRST, company_name NULLS FIRST, listing_id
) AS position, {", ".join(_BROWSED)}
FROM {sql.ENRICHED_LISTINGS}"""


def search_by_job_and_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """All enriched listings for software engineers in San Francisco, by company descending."""
    listings_df = load_enriched_listings(spark, data_dir).select(*_FOUND)
    return search.search(listings_df, job="Software Engineer", location="San Francisco")


_FOUND_SQL = f"""
SELECT row_number() OVER (ORDER BY {_RESULT_ORDER_SQL}) AS position, {", ".join(_FOUND)}
FROM {_SEARCHABLE_SQL}"""
SEARCH_BY_JOB_AND_LOCATION_SQL = f"""
{_FOUND_SQL} WHERE list_contains(jobs, 'softwareengineer') AND place = 'sanfrancisco'"""


def search_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched listings in San Jose, ranked by company descending."""
    return search.search(
        load_enriched_listings(spark, data_dir).select(*_FOUND), location="San Jose"
    )


SEARCH_BY_LOCATION_SQL = f"{_FOUND_SQL} WHERE place = 'sanjose'"


def search_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched listings for sales jobs, ranked by company descending."""
    return search.search(
        load_enriched_listings(spark, data_dir).select(*_FOUND), job="Sales"
    )


SEARCH_BY_JOB_SQL = f"{_FOUND_SQL} WHERE list_contains(jobs, 'sales')"


def search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and first page of results for each logged search request."""
    requests_df = load(spark, data_dir, "search_requests")
    return search.evaluate_search_requests(
        requests_df, load_enriched_listings(spark, data_dir)
    )


SEARCH_LISTINGS_SQL = f"""
SELECT request_id, count(listing_id) AS matches,
    coalesce(list(listing_id ORDER BY {_RESULT_ORDER_SQL}) FILTER (listing_id IS NOT NULL), [])[:20]
        AS first_page
FROM {_REQUEST_MATCHES_SQL} GROUP BY request_id"""


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and distinct companies for each job and location facet of the search form."""
    return search.facet_counts(load_enriched_listings(spark, data_dir))


SEARCH_FACETS_SQL = f"""
SELECT job, choice AS location, count(*) AS listings,
    count(DISTINCT nullif(company_name, '')) AS companies
FROM (
    SELECT job, unnest([place, 'Bay Area']) AS choice, company_name
    FROM (SELECT *, unnest(list_append(coalesce(jobs, []), 'Anything')) AS job
          FROM {_SEARCHABLE_SQL}))
WHERE choice <> '' GROUP BY job, choice"""


def search_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and result freshness for each logged search, as of request time."""
    requests_df = load(spark, data_dir, "search_requests")
    return search.request_freshness(
        requests_df, load_enriched_listings(spark, data_dir)
    )


SEARCH_FRESHNESS_SQL = f"""
SELECT request_id, count(listing_id) AS available,
    count(*) FILTER (run_ts > requested_at - INTERVAL 20 HOURS) AS recent, max(run_ts) AS newest_run
FROM {_REQUEST_MATCHES_SQL} AND run_ts <= requested_at GROUP BY request_id"""


def unmet_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-result searches per job and location."""
    requests_df = load(spark, data_dir, "search_requests")
    return search.zero_result_searches(
        requests_df, load_enriched_listings(spark, data_dir)
    )


UNMET_SEARCHES_SQL = f"""
SELECT coalesce(job, 'Anything') AS job, coalesce(asked_place, 'Bay Area') AS location,
    count(*) AS requests, max(requested_at) AS last_requested_at
FROM {_REQUEST_MATCHES_SQL} WHERE listing_id IS NULL GROUP BY 1, 2"""


def supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of searches with the share of listings for each job and location."""
    requests_df = load(spark, data_dir, "search_requests")
    return search.supply_and_demand(
        requests_df, load_enriched_listings(spark, data_dir)
    )


SUPPLY_AND_DEMAND_SQL = f"""
WITH sought AS (
    SELECT coalesce(job, 'Anything') AS job, coalesce(asked_place, 'Bay Area') AS location,
        count(*) AS n
    FROM {_REQUESTS_SQL} GROUP BY 1, 2
), shares AS (
    SELECT job, location, coalesce(n, 0) AS searches, coalesce(f.listings, 0) AS listings,
        coalesce(n, 0) / (SELECT sum(n) FROM sought) AS search_share,
        coalesce(f.listings, 0) / nullif((SELECT count(*) FROM listings), 0) AS listing_share
    FROM sought FULL JOIN ({SEARCH_FACETS_SQL}) f USING (job, location))
SELECT *, search_share / nullif(listing_share, 0) AS ratio FROM shares"""


def publish_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched listings as a search index that supports pruning by job and location."""
    table = stores.search_store(spark, new_scratch_path(spark, "search"))
    search_table.publish_search_index(load_enriched_listings(spark, data_dir), table)
    return table.read()


PUBLISH_SEARCH_TABLE_SQL = f"""
SELECT job, place,
    row_number() OVER (PARTITION BY job, place ORDER BY {_RESULT_ORDER_SQL}) AS position,
    * EXCLUDE (job, jobs, place)
FROM (SELECT *, unnest(list_append(coalesce(jobs, []), 'Anything')) AS job
      FROM {_SEARCHABLE_SQL})"""
