"""Enrich each listing's company and location with the named entities in its post."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from jobsift.functions.entities import LOCATION, ORGANIZATION, reply_entity_name
from jobsift.functions.times import as_utc
from jobsift.operators.joins import lookup_join
from jobsift.vocabulary import ENRICH_LOOKBACK_HOURS

REPLY_COLUMNS = ("reply_company", "reply_location", "reply_failed")


def reply_summary_columns() -> list[Column]:
    """Return only the reply fields needed for enrichment, to avoid shuffling entity lists."""
    exprs = (
        reply_entity_name(ORGANIZATION),
        reply_entity_name(LOCATION),
        col("error").isNotNull(),
    )
    return [expr.alias(name) for expr, name in zip(exprs, REPLY_COLUMNS)]


def attach_replies(listings: DataFrame, replies: DataFrame) -> DataFrame:
    """Left join ``REPLY_COLUMNS`` onto listings by post; they are null if there is no reply."""
    summaries = replies.select("tid", *reply_summary_columns())
    joined = lookup_join(
        listings, summaries, ["tid"], spread_by="listing_id", how="left"
    )
    return joined.select(*listings.columns, *REPLY_COLUMNS)


def apply_replies(listings_with_replies: DataFrame) -> DataFrame:
    """Overwrite the company with the reply's organisation, if any, and fill only null locations."""
    enriched = listings_with_replies.withColumns(
        {"company_name": _enriched_company(), "location": _enriched_location()}
    )
    return enriched.drop(*REPLY_COLUMNS)


def enrich_listings(listings: DataFrame, replies: DataFrame) -> DataFrame:
    """Return all listings, enriched with their post's reply where one exists."""
    return apply_replies(attach_replies(listings, replies))


def filter_recent_listings(
    listings: DataFrame, now: str | datetime, hours: float = ENRICH_LOOKBACK_HOURS
) -> DataFrame:
    """Return listings from runs that started no earlier than ``hours`` before ``now``."""
    return listings.filter(col("run_ts") >= as_utc(now) - timedelta(hours=hours))


def enrichment_metrics() -> list[Column]:
    """Return aggregates over ``attach_replies`` counting missing replies, failures and changes."""
    return [
        count("*").alias("listings"),
        count_if(col("reply_failed").isNull()).alias("no_reply"),
        count_if("reply_failed").alias("failed"),
        count_if(~_enriched_company().eqNullSafe(col("company_name"))).alias(
            "company_changed"
        ),
        count_if(col("location").isNull() & (_enriched_location() != "")).alias(
            "location_filled"
        ),
    ]


def enrichment_report(listings: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute ``enrichment_metrics`` for each extraction run."""
    return (
        attach_replies(listings, replies).groupBy("run_ts").agg(*enrichment_metrics())
    )


def _enriched_company() -> Column:
    reply_company = col("reply_company")
    return when(reply_company != "", reply_company).otherwise(col("company_name"))


def _enriched_location() -> Column:
    return coalesce("location", "reply_location", lit(""))
