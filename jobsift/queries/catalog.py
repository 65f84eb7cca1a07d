"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobsift.queries import (
    audits,
    enrichment,
    estimates,
    extraction,
    hashtags,
    ingest,
    learning,
    market,
    search,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    extraction,
    enrichment,
    search,
    trends,
    hashtags,
    market,
    audits,
    streams,
    estimates,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
