"""End-to-end pipeline from raw deliveries to searchable listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobsift.operators.enrichment import enrich_listings
from jobsift.operators.extraction import extract_by_period
from jobsift.operators.selection import filter_hiring_posts
from jobsift.operators.statuses import flatten_statuses
from jobsift.operators.tagging import Tagger
from jobsift.plans.ingest import upsert_posts
from jobsift.plans.listings import replace_listings_for_posts
from jobsift.scope import ROOT_SCOPE, Scope
from jobsift.sources.scratch import checkpoint_dataframe, stage_to_parquet
from jobsift.sources.stores import lookup_by_post_ids
from jobsift.sources.table import Table
from jobsift.vocabulary import FULL_VOCABULARY, HIRING_TAGS, POLL_CITY, Vocabulary


def publish_job_board(
    statuses: DataFrame,
    tagger: Tagger,
    posts: Table,
    listings: Table,
    final: Table,
    city: str = POLL_CITY,
    tags: Sequence[str] = HIRING_TAGS,
    vocabulary: Vocabulary = FULL_VOCABULARY,
    scope: Scope = ROOT_SCOPE,
) -> None:
    """Ingest the city's hiring posts, then extract, tag and enrich their listings.

    The delivered posts are read back from the store, and each downstream stage replaces their rows
    in its own table. To recover from an interruption, rerun the pipeline with the same deliveries.
    """
    accepted = checkpoint_dataframe(
        filter_hiring_posts(flatten_statuses(statuses), city, tags)
    )
    upsert_posts(accepted, posts, scope)

    post_ids = stage_to_parquet(accepted.select("tid").distinct())
    extracted = checkpoint_dataframe(
        extract_by_period(lookup_by_post_ids(posts, post_ids), vocabulary, scope)
    )
    replace_listings_for_posts(listings, post_ids, extracted, scope)
    replies = stage_to_parquet(tagger.annotate(extracted))
    replace_listings_for_posts(
        final, post_ids, enrich_listings(extracted, replies), scope
    )
