"""Browse and search listings by job and location.

Jobs and locations are normalized with ``fold`` before comparison. A listing is indexed by *facets*:
the cross product of its jobs and its location, each extended with the wildcard. A request maps to
exactly one facet, so a whole request log is evaluated with equi-joins, once per distinct query.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_union,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from jobsift.functions.lists import split_list
from jobsift.functions.text import fold, null_to_empty
from jobsift.functions.times import add_hours
from jobsift.operators.joins import lookup_join
from jobsift.operators.ordering import DistributedWindow, add_global_position
from jobsift.operators.ranking import top_k, top_k_per_group
from jobsift.sources.scratch import checkpoint_dataframe, stage_to_parquet
from jobsift.vocabulary import ANY_JOB, ANY_LOCATION, PERIOD_HOURS

_FACET_COLUMNS = ["job", "location"]
_WILDCARD = ""


def rank_by_recency(listings: DataFrame) -> DataFrame:
    """Rank all listings by run time, latest first."""
    return add_global_position(listings, [desc("run_ts"), "listing_id"])


def rank_for_browsing(listings: DataFrame, *then_by: str) -> DataFrame:
    """Rank all listings by location, job list and the ``then_by`` columns, without normalizing."""
    return add_global_position(
        listings, ["location", "job_list", *then_by, "listing_id"]
    )


def search(
    listings: DataFrame, job: str = ANY_JOB, location: str = ANY_LOCATION
) -> DataFrame:
    """Return the listings that match a request, ranked by company name, descending."""
    return rank_search_results(filter_listings(listings, job, location))


def filter_listings(
    listings: DataFrame, job: str = ANY_JOB, location: str = ANY_LOCATION
) -> DataFrame:
    """Return the listings that match a request, unordered."""
    has_job = array_contains(_jobs_with_wildcard(), normalize_job_filter(job))
    return listings.filter(matches_location(fold("location"), location) & has_job)


def rank_search_results(matches: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank matches by company name, descending. With ``limit``, take the top k without a full sort."""
    if limit is None:
        return add_global_position(matches, _result_order())
    return top_k(matches, _result_order(), limit).withColumnRenamed("rank", "position")


def normalize_job_filter(job: str) -> Column:
    """Convert a requested job to the ``job`` key used by ``build_search_index``."""
    normalized = _normalize_request_field(lit(job), ANY_JOB)
    return when(normalized == _WILDCARD, ANY_JOB).otherwise(normalized)


def matches_location(place: Column, location: str) -> Column:
    """Match a normalized place against a requested location; can be pushed down on a stored column."""
    normalized = _normalize_request_field(lit(location), ANY_LOCATION)
    return (normalized == _WILDCARD) | (place == normalized)


def build_search_index(listings: DataFrame) -> DataFrame:
    """Return a row per listing and ``job``, including the wildcard, with its normalized ``place``.

    ``position`` is the listing's rank within that job and place. A single range-partitioned sort
    orders all rows, so a skewed place with a third of them is spread over many tasks.
    """
    place = fold(null_to_empty("location")).alias("place")
    exploded = listings.select(explode(_jobs_with_wildcard()).alias("job"), place, "*")
    facet_columns = ["job", "place"]
    ranked = add_global_position(exploded, [*facet_columns, *_result_order()])
    offsets = ranked.groupBy(facet_columns).agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    joined = lookup_join(
        ranked,
        stage_to_parquet(offsets),
        facet_columns,
        spread_by="listing_id",
        uses="n",
    )
    position = (col("position") - col("first") + 1).alias("position")
    return joined.select(*facet_columns, position, *listings.columns)


def evaluate_search_requests(
    requests: DataFrame, listings: DataFrame, page_size: int = 20
) -> DataFrame:
    """Return the number of ``matches`` and the ``first_page`` listing ids for each logged request."""
    queries = stage_to_parquet(_select_request_facets(requests).distinct())
    facets = _explode_facets(listings, "listing_id", "company_name")
    matches = checkpoint_dataframe(
        lookup_join(
            facets, queries, _FACET_COLUMNS, spread_by="listing_id", how="left_semi"
        )
    )
    pages = (
        top_k_per_group(matches, _FACET_COLUMNS, _result_order(), page_size)
        .groupBy(*_FACET_COLUMNS)
        .agg(sort_array(collect_list(struct("rank", "listing_id"))).alias("page"))
    )
    results = stage_to_parquet(
        matches.groupBy(*_FACET_COLUMNS).count().join(pages, _FACET_COLUMNS)
    )
    return lookup_join(
        _distinct_requests(requests),
        results,
        _FACET_COLUMNS,
        spread_by="request_id",
        how="left",
    ).select(
        "request_id",
        zeroifnull("count").alias("matches"),
        coalesce("page.listing_id", array()).alias("first_page"),
    )


def facet_counts(listings: DataFrame) -> DataFrame:
    """Count listings and distinct companies for each facet, including wildcards."""
    company = nullif("company_name", lit(""))
    counts = (
        _explode_facets(listings, "company_name")
        .groupBy(*_FACET_COLUMNS)
        .agg(count("*").alias("listings"), count_distinct(company).alias("companies"))
    )
    return _label_wildcards(counts)


def request_freshness(
    requests: DataFrame, listings: DataFrame, hours: float = PERIOD_HOURS
) -> DataFrame:
    """Return the total matches, recent matches and latest run as of each request's time.

    A range join of requests to earlier runs would explode the row count. Instead, runs and
    requests are unioned into one timeline per facet, and each request looks up the running total
    twice: at its own time and ``hours`` earlier.
    """
    runs = (
        _explode_facets(listings, "run_ts")
        .groupBy(*_FACET_COLUMNS, "run_ts")
        .count()
        .withColumn("moment", col("run_ts"))
    )
    lookup_times = array(add_hours("requested_at", -hours), "requested_at")
    lookups = _distinct_requests(requests).select(
        *_FACET_COLUMNS,
        "request_id",
        posexplode(lookup_times).alias("reading", "moment"),
    )
    # A run has a null request_id, so it sorts before lookups with the same timestamp.
    window = DistributedWindow(_FACET_COLUMNS, ["moment", "request_id", "reading"])
    timeline = window.running(
        window.split(runs.unionByName(lookups, allowMissingColumns=True)),
        sums={"so_far": "count"},
        maxima={"newest_run": "run_ts"},
    )
    return (
        timeline.filter(col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.max("so_far").alias("available"),
            (F.max("so_far") - F.min("so_far")).alias("recent"),
            F.max("newest_run").alias("newest_run"),
        )
    )


def zero_result_searches(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return normalized queries with no matches, with their request count and last request time."""
    query_stats = (
        _distinct_requests(requests)
        .groupBy(*_FACET_COLUMNS)
        .agg(
            count("*").alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    return _label_wildcards(
        query_stats.join(
            _explode_facets(listings).distinct(), _FACET_COLUMNS, "left_anti"
        )
    )


def supply_and_demand(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each facet's share of all searches with its share of all listings.

    A search counts once, while a listing counts in every facet it matches. A ``ratio`` above 1
    means demand exceeds supply; it is null for facets with no listings.
    """
    demand = stage_to_parquet(
        _distinct_requests(requests)
        .groupBy(*_FACET_COLUMNS)
        .agg(count("*").alias("searches"))
    )
    supply = stage_to_parquet(
        _explode_facets(listings)
        .groupBy(*_FACET_COLUMNS)
        .agg(count("*").alias("listings"))
    )
    # The all-wildcard facet matches every listing, so the maximum listing count is the total.
    search_share = try_divide("searches", demand.agg(F.sum("searches")).scalar())
    listing_share = try_divide("listings", supply.agg(F.max("listings")).scalar())
    counts = _label_wildcards(demand.join(supply, _FACET_COLUMNS, "full").fillna(0))
    shares = counts.withColumns(
        {"search_share": search_share, "listing_share": listing_share}
    )
    return shares.withColumn("ratio", try_divide("search_share", "listing_share"))


def _label_wildcards(facets: DataFrame) -> DataFrame:
    return facets.replace(_WILDCARD, ANY_JOB, "job").replace(
        _WILDCARD, ANY_LOCATION, "location"
    )


def _result_order() -> list[Column]:
    return [desc_nulls_last("company_name"), asc("listing_id")]


def _normalized_jobs() -> Column:
    return transform(split_list("job_list"), fold)


def _jobs_with_wildcard() -> Column:
    return array_union(array_remove(_normalized_jobs(), ""), array(lit(ANY_JOB)))


def _normalize_request_field(value: Column, default: str) -> Column:
    """Normalize a request field, mapping null, blank and the form's default to the wildcard."""
    normalized = fold(null_to_empty(value))
    return when(normalized == fold(lit(default)), _WILDCARD).otherwise(normalized)


def _select_request_facets(requests: DataFrame, *extra_columns: str) -> DataFrame:
    return requests.select(
        *extra_columns,
        _normalize_request_field(col("jobtype"), ANY_JOB).alias("job"),
        _normalize_request_field(col("joblocation"), ANY_LOCATION).alias("location"),
    )


def _distinct_requests(requests: DataFrame) -> DataFrame:
    return _select_request_facets(requests, "request_id", "requested_at").distinct()


def _explode_facets(listings: DataFrame, *extra_columns: str) -> DataFrame:
    wildcard = array(lit(_WILDCARD))
    locations = array_union(array(fold(null_to_empty("location"))), wildcard)
    by_job = listings.withColumn(
        "job", explode(array_union(_normalized_jobs(), wildcard))
    )
    return by_job.select("job", explode(locations).alias("location"), *extra_columns)
