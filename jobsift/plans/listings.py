"""Jobs that extract, repair and enrich the stored listings."""

from collections.abc import Callable
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, timestamp_seconds, unix_seconds

from jobsift.functions.times import add_hours, as_utc, period_end
from jobsift.operators import enrichment, extraction
from jobsift.operators.selection import filter_recent
from jobsift.scope import ROOT_SCOPE, Scope
from jobsift.session import advisory_partition_bytes, estimate_size_bytes
from jobsift.sources import stores
from jobsift.sources.scratch import checkpoint_dataframe, stage_to_parquet
from jobsift.sources.stores import scope_filter, run_range_filter, lookup_by_post_ids
from jobsift.sources.table import Batch, Table
from jobsift.vocabulary import (
    BASIC_VOCABULARY,
    ENRICH_LOOKBACK_HOURS,
    FULL_VOCABULARY,
    PERIOD_HOURS,
    Vocabulary,
)

_MAX_FULL_SCANS = 2
# Shuffled rows take about twice their Parquet size, and each rewrite task sorts them twice.
_REWRITE_GROWTH_FACTOR = 4


def run_scheduled_extraction(
    posts: DataFrame,
    listings: Table,
    run_time: str | datetime,
    hours: float = PERIOD_HOURS,
    vocabulary: Vocabulary = FULL_VOCABULARY,
    scope: Scope = ROOT_SCOPE,
) -> DataFrame:
    """Extract and store a listing for each post in the last ``hours``, and return the listings.

    A rerun overwrites only its own listings; other runs are unaffected.
    """
    run_ts = as_utc(run_time)
    recent_posts = filter_recent(posts, run_ts, hours)
    run_filter = scope_filter(scope) & run_range_filter(run_ts, run_ts)
    extracted = extraction.extract_listings(
        recent_posts, lit(run_ts), vocabulary, scope
    )
    listings.replace(extracted, run_filter, regroup=False)
    return listings.read(run_filter)


def run_basic_extraction(
    posts: DataFrame,
    listings: Table,
    scope: Scope = ROOT_SCOPE,
    vocabulary: Vocabulary = BASIC_VOCABULARY,
) -> dict[str, int]:
    """Overwrite a scope's basic listings, and return data quality metrics for the rows written."""
    observation = Observation()
    extracted = extraction.extract_basic_listings(
        posts.filter(scope.contains_row()), vocabulary, scope
    ).observe(observation, *extraction.quality_metrics(vocabulary))
    listings.replace(extracted, scope_filter(scope), regroup=False)
    return observation.get


def rebuild_runs(
    posts: Table | DataFrame,
    listings: Table,
    first_run: str | datetime,
    last_run: str | datetime,
    vocabulary: Vocabulary = FULL_VOCABULARY,
    scope: Scope = ROOT_SCOPE,
) -> None:
    """Re-extract and overwrite the scheduled runs from ``first_run`` through ``last_run``."""
    bounds = lit(as_utc(first_run)), lit(as_utc(last_run))
    is_scheduled = col("run_ts") == period_end("run_ts")
    _replace_runs(posts, listings, *bounds, is_scheduled, vocabulary, scope)


def rebuild(
    posts: Table | DataFrame,
    listings: Table,
    name: str,
    vocabulary: Vocabulary = FULL_VOCABULARY,
    scope: Scope = ROOT_SCOPE,
    runs_per_step: int = 32,
) -> None:
    """Extract each dated post into exactly one run, committing ``runs_per_step`` runs at a time.

    Only runs with at least one post are replaced. Each step reads only its own day partitions of a
    post store; a DataFrame input is first staged by day if there are many steps.
    Calling this again with the same ``name`` resumes after the last committed run. Use a new name
    to start over, for example after changing the vocabulary.
    """
    all_posts = posts.read() if isinstance(posts, Table) else posts
    period_ends = (
        all_posts.select(unix_seconds(period_end("created_at"))).dropna().distinct()
    )
    steps = list(
        batched(sorted(end for (end,) in period_ends.collect()), runs_per_step)
    )
    if len(steps) > _MAX_FULL_SCANS and not isinstance(posts, Table):
        posts = stores.stage_posts_by_day(posts)
    for step in steps:
        bounds = (timestamp_seconds(lit(end)) for end in (step[0], step[-1]))
        is_in_step = col("run_ts").isin([timestamp_seconds(lit(end)) for end in step])
        batch = Batch(f"rebuild {name} {scope}", step[-1])
        _replace_runs(posts, listings, *bounds, is_in_step, vocabulary, scope, batch)


def refresh(
    changed_posts: DataFrame,
    listings: Table,
    vocabulary: Vocabulary = FULL_VOCABULARY,
    scope: Scope = ROOT_SCOPE,
) -> DataFrame:
    """Incrementally update rebuilt listings from added or replaced posts, and return the changes.

    Only those posts are extracted, and only affected runs are rewritten. ``changed_posts`` must be
    deterministic because it is evaluated twice, once for ids and once for content.
    """
    # Checkpoint only the ids: checkpointing the full posts would lose their partitioning by id.
    old_listings = lookup_by_post_ids(
        listings, checkpoint_dataframe(changed_posts.select("tid")), scope
    )
    new_listings = extraction.extract_by_period(changed_posts, vocabulary, scope)
    changes = checkpoint_dataframe(extraction.diff_listings(old_listings, new_listings))
    if not changes.isEmpty():
        outdated = changes.filter(col("change") != "insert")
        replace_listings_for_posts(
            listings, outdated, changes.filter(col("change") != "delete"), scope
        )
    return changes


def replace_listings_for_posts(
    listings: Table,
    posts: DataFrame,
    new_listings: DataFrame,
    scope: Scope,
    batch: Batch | None = None,
) -> None:
    """Replace the scope's listings for ``posts`` with ``new_listings``, across all runs."""

    def delete_and_insert(stored: DataFrame, post_ids: DataFrame) -> DataFrame:
        return _drop_listings_for_posts(stored, post_ids, scope).unionByName(
            listings.regrouped(new_listings)
        )

    post_ids = stage_to_parquet(posts.select("tid").dropna())
    listings.merge(
        post_ids, delete_and_insert, on=["tid"], batch=batch, moving=True, regroup=False
    )


def repair_legacy_listings(
    listings: DataFrame, repaired: Table, scope: Scope = ROOT_SCOPE
) -> None:
    """Deduplicate legacy flat listings across reruns; upsert with stable keys and array columns."""
    repaired.upsert(extraction.deduplicate_listings(listings, scope))


def enrich(
    listings: DataFrame, replies: DataFrame, final: Table, scope: Scope = ROOT_SCOPE
) -> dict[str, int]:
    """Overwrite this scope of the final table with the enriched listings.

    Listings with a missing or failed reply are still written. The returned metrics count those
    listings and the changes made by enrichment.
    """
    return _enrich_and_write(
        listings, replies, scope, lambda df: final.replace(df, scope_filter(scope))
    )


def enrich_recent(
    listings: DataFrame,
    replies: DataFrame,
    final: Table,
    now: str | datetime,
    hours: float = ENRICH_LOOKBACK_HOURS,
    scope: Scope = ROOT_SCOPE,
) -> dict[str, int]:
    """Like ``enrich``, but upsert by key, and only for runs since ``hours`` before ``now``."""
    recent_listings = enrichment.filter_recent_listings(listings, now, hours)
    min_tid, max_tid = recent_listings.agg(F.min("tid"), F.max("tid")).first()
    return _enrich_and_write(
        recent_listings,
        replies.filter(col("tid").between(min_tid, max_tid)),
        scope,
        final.upsert,
    )


def _enrich_and_write(
    listings: DataFrame,
    replies: DataFrame,
    scope: Scope,
    write: Callable[[DataFrame], None],
) -> dict[str, int]:
    with_replies = enrichment.attach_replies(listings, replies)
    observation = Observation()
    metrics = enrichment.enrichment_metrics()
    observed = with_replies.observe(observation, *metrics)
    write(
        scope.stamp(extraction.restore_list_columns(enrichment.apply_replies(observed)))
    )
    # Adaptive query execution prunes an empty stage from the plan, along with its observation.
    return (
        with_replies.agg(*metrics).first().asDict()
        if listings.isEmpty()
        else observation.get
    )


def _drop_listings_for_posts(
    stored: DataFrame, post_ids: DataFrame, scope: Scope
) -> DataFrame:
    """Drop the scope's listings for ``post_ids``, leaving the result range-partitioned by id.

    An anti join would spread each table partition's rows across all tasks, requiring a second
    shuffle before the write. The table is partitioned by id, so an id range spans few partitions.
    """
    stored_bytes = estimate_size_bytes(stored)
    if not stored_bytes:
        return stored
    rewrite_bytes = _REWRITE_GROWTH_FACTOR * (
        stored_bytes + estimate_size_bytes(post_ids)
    )
    num_partitions = rewrite_bytes // advisory_partition_bytes(stored.sparkSession) + 1

    tombstones = post_ids.withColumn("is_mark", lit(True))
    combined = stored.withColumn("is_mark", lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )
    is_deleted = (
        bool_or("is_mark").over(Window.partitionBy("tid")) & scope.contains_row()
    )
    should_drop = col("is_mark") | is_deleted.eqNullSafe(True)
    flagged = combined.repartitionByRange(num_partitions, "tid").withColumn(
        "goes", should_drop
    )
    return flagged.filter(~col("goes")).select(*stored.columns)


def _replace_runs(
    posts: Table | DataFrame,
    listings: Table,
    first_run: Column,
    last_run: Column,
    is_selected_run: Column,
    vocabulary: Vocabulary,
    scope: Scope,
    batch: Batch | None = None,
) -> None:
    # This coarse filter on post time can be pushed down to the scan; the exact run filter cannot.
    start = add_hours(first_run, -PERIOD_HOURS)
    end = add_hours(last_run, 1)
    created_filter = stores.created_since_filter(start) & stores.created_before_filter(
        end
    )
    candidate_posts = (
        posts.read(created_filter)
        if isinstance(posts, Table)
        else posts.filter(created_filter.rows)
    )
    run_filter = (
        scope_filter(scope) & run_range_filter(first_run, last_run) & is_selected_run
    )
    rebuilt = extraction.extract_by_period(candidate_posts, vocabulary, scope)
    derived = extraction.derived_columns(vocabulary, scope)
    listings.replace(
        rebuilt.filter(run_filter.rows), run_filter, batch, derived=derived
    )
