"""Streaming jobs that ingest, deduplicate and count raw post deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from jobsift.operators.ranking import min_row_per_key
from jobsift.operators.selection import filter_hiring_posts
from jobsift.operators.statuses import flatten_statuses
from jobsift.plans.ingest import (
    to_stored_posts,
    load_lines,
    parse_and_quarantine_lines,
    upsert_posts,
)
from jobsift.scope import ROOT_SCOPE, Scope
from jobsift.sources.landing import assign_line_ids
from jobsift.sources.scratch import checkpoint_dataframe
from jobsift.sources.stores import lookup_by_post_ids
from jobsift.sources.table import Batch, Table
from jobsift.streaming.runner import StreamRun
from jobsift.vocabulary import HIRING_TAGS, POLL_CITY


def start_ingest(
    lines: DataFrame,
    store: Table,
    quarantine: Table,
    run: StreamRun,
    city: str = POLL_CITY,
    tags: Sequence[str] = HIRING_TAGS,
    scope: Scope = ROOT_SCOPE,
) -> StreamingQuery:
    """Upsert the city's hiring posts from ``stream_lines``, and quarantine invalid lines.

    The checkpoint tracks which files are new, so there is no id high-water mark and late posts are
    kept. Lines are ordered by ``ingest_seq`` if they have one, and otherwise by arrival.
    """

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        parsed_df = parse_and_quarantine_lines(
            assign_line_ids(batch_df), quarantine, own_numbers=True
        )
        posts_df = flatten_statuses(parsed_df.filter(col("reason").isNull()))
        upsert_posts(filter_hiring_posts(posts_df, city, tags), store, scope)

    return run.start(lines, write_batch)


def start_loading(
    lines: DataFrame,
    store: Table,
    quarantine: Table,
    run: StreamRun,
    scope: Scope = ROOT_SCOPE,
) -> StreamingQuery:
    """Load posts of any city or tag from ``stream_lines``, keeping the latest line per post."""

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        load_lines(assign_line_ids(batch_df), store, quarantine, scope)

    return run.start(lines, write_batch)


def start_dedup(
    statuses: DataFrame, output: Table, run: StreamRun, scope: Scope = ROOT_SCOPE
) -> StreamingQuery:
    """Deduplicate posts by id, appending only the first delivery of each to a post store.

    A duplicate can arrive arbitrarily late, so no watermark could safely expire an id. Rather than
    keep all ids in executor state, each batch is anti-joined against the output table.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        deduplicated_df = checkpoint_dataframe(
            min_row_per_key(batch_df, ["tid"], "ingest_seq")
        )
        output.append(
            to_stored_posts(_exclude_existing_posts(output, deduplicated_df), scope),
            batch,
        )

    return run.start(flatten_statuses(statuses), write_batch)


def start_poll_counts(
    statuses: DataFrame, polls: Table, seen: Table, run: StreamRun
) -> StreamingQuery:
    """Count each poll's rows and new ids, for ``audits.add_poll_progress``.

    Polls must arrive in order, but one poll may span several batches.
    """

    def merge_counts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return _aggregate_poll_counts(target_df.unionByName(source_df))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        first_seen_df = batch_df.groupBy("tid").agg(
            F.min("fetched_at").alias("fetched_at")
        )
        new_ids_df = checkpoint_dataframe(
            _exclude_existing_posts(seen, checkpoint_dataframe(first_seen_df))
        )
        increments_df = batch_df.select("fetched_at", lit(1), lit(0), "tid").union(
            new_ids_df.select("fetched_at", lit(0), lit(1), "tid")
        )
        # Commit the ids last, so that a batch retried after a restart finds the same new ids.
        polls.merge(
            _aggregate_poll_counts(increments_df.toDF(*polls.schema.names)),
            merge_counts,
            batch=batch,
        )
        seen.append(new_ids_df, batch)

    return run.start(statuses.select("fetched_at", col("id").alias("tid")), write_batch)


def _exclude_existing_posts(table: Table, posts: DataFrame) -> DataFrame:
    # The table is far larger than a batch. Semi-joining it first lets a small batch be broadcast.
    return (
        posts.join(lookup_by_post_ids(table, posts), "tid", "left_anti")
        if table.exists()
        else posts
    )


def _aggregate_poll_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("fetched_at").agg(
        F.sum("fetched").alias("fetched"),
        F.sum("new_ids").alias("new_ids"),
        F.max("top_id").alias("top_id"),
    )
