"""Publish and query the search index table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobsift.operators import search
from jobsift.sources.stores import job_filter
from jobsift.sources.table import Table
from jobsift.vocabulary import ANY_JOB, ANY_LOCATION


def publish_search_index(listings: DataFrame, table: Table) -> None:
    """Atomically overwrite the search table with an index of the enriched listings."""
    table.overwrite(search.build_search_index(listings), regroup=False)


def lookup_listings(
    table: Table, job: str = ANY_JOB, location: str = ANY_LOCATION
) -> DataFrame:
    """Return matching listings, reading only the job's partition and the location's row groups."""
    search_filter = job_filter(
        search.normalize_job_filter(job)
    ) & search.matches_location(col("place"), location)
    return table.read(search_filter).drop("job", "place", "position")


def search_listings(
    table: Table,
    job: str = ANY_JOB,
    location: str = ANY_LOCATION,
    limit: int | None = None,
) -> DataFrame:
    """Return ranked search results, optionally limited to the first ``limit`` rows."""
    return search.rank_search_results(lookup_listings(table, job, location), limit)
