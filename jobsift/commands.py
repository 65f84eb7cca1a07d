"""CLI commands that run the jobs against table paths.

An input table can be the output of another command, or plain Parquet with the same columns.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobsift import schemas
from jobsift.functions.times import get_lookback_start
from jobsift.learning import entities
from jobsift.learning.classifier import Classifier
from jobsift.operators import search as searching
from jobsift.operators.backfill import BackfillConfig
from jobsift.operators.statuses import flatten_statuses, union_batches
from jobsift.operators.tagging import GazetteerTagger, Tagger
from jobsift.plans import ingest, search_table, word_counts
from jobsift.plans import listings as listing_jobs
from jobsift.plans.job_board import publish_job_board
from jobsift.plans.trends import publish_trends
from jobsift.queries.catalog import QUERIES
from jobsift.scope import Scope
from jobsift.sources import landing, stores
from jobsift.sources.export import TextExport
from jobsift.sources.table import Part, Table
from jobsift.streaming import counters as counter_streams
from jobsift.streaming import ingest as ingest_streams
from jobsift.streaming import listings as listing_streams
from jobsift.streaming.runner import StreamRun
from jobsift.vocabulary import (
    ANY_JOB,
    ANY_LOCATION,
    ENRICH_LOOKBACK_HOURS,
    HIRING_TAGS,
    PERIOD_HOURS,
    POLL_CITY,
)

COMMANDS: list[Callable[..., None]] = []


def _register_command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS.append(function)
    return function


@_register_command
def query(
    spark: SparkSession, *, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query over a dataset; show the result or write it to a new Parquet directory."""
    if name not in QUERIES:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(QUERIES))}"
        )
    _show_or_write(QUERIES[name](spark, data), output)


@_register_command
def import_posts(spark: SparkSession, *, source: str, posts: str) -> None:
    """Import a Parquet table of posts into a post store."""
    ingest.import_posts(spark.read.parquet(source), stores.post_store(spark, posts))


@_register_command
def load_files(
    spark: SparkSession,
    *,
    files: Sequence[str],
    posts: str,
    quarantine: str,
    scope: Scope,
) -> None:
    """Load directories of JSON Lines files into a post store (last write wins)."""
    lines_df = landing.read_lines(spark, *files)
    quarantine_store = stores.quarantine_store(spark, quarantine)
    ingest.load_lines(
        lines_df, stores.post_store(spark, posts), quarantine_store, scope
    )


@_register_command
def ingest_batches(
    spark: SparkSession,
    *,
    posts: str,
    quarantine: str,
    scope: Scope,
    statuses: Sequence[str] = (),
    files: Sequence[str] = (),
    report: str | None = None,
) -> None:
    """Upsert status tables and landing directories together; show or write per-batch counts."""
    status_dfs = [spark.read.parquet(path) for path in statuses]
    line_dfs = [landing.read_lines(spark, *files)] if files else []
    store = stores.post_store(spark, posts)
    quarantine_store = stores.quarantine_store(spark, quarantine)
    _show_or_write(
        ingest.ingest_batches(status_dfs, line_dfs, store, quarantine_store, scope),
        report,
    )


@_register_command
def poll(
    spark: SparkSession,
    *,
    statuses: Sequence[str],
    posts: str,
    scope: Scope,
    city: str = POLL_CITY,
    tags: Sequence[str] = HIRING_TAGS,
) -> None:
    """Incrementally load a city's hiring posts with ids above the post store's maximum id."""
    store = stores.post_store(spark, posts)
    print(ingest.poll(_read_statuses(spark, statuses), store, city, tags, scope))


@_register_command
def backfill(
    spark: SparkSession,
    *,
    statuses: Sequence[str],
    posts: str,
    cities: Sequence[str],
    since: date,
    until: date,
    scope: Scope,
    limit: int = BackfillConfig.limit,
) -> None:
    """Backfill the latest hiring posts per city and day, up to but not including --until."""
    config = BackfillConfig(tuple(cities), since, until, limit)
    store = stores.post_store(spark, posts)
    ingest.backfill(_read_statuses(spark, statuses), store, config, scope).show(
        len(cities) * config.days
    )


@_register_command
def extract(
    spark: SparkSession,
    *,
    posts: str,
    listings: str,
    run_time: datetime,
    scope: Scope,
    hours: float = PERIOD_HOURS,
) -> None:
    """Extract listings from the posts in the --hours lookback window."""
    recent_df = _read_posts(spark, posts, since=get_lookback_start(run_time, hours))
    table = stores.listing_store(spark, listings)
    listings_df = listing_jobs.run_scheduled_extraction(
        recent_df, table, run_time, hours, scope=scope
    )
    print({"listings": listings_df.count()})


@_register_command
def extract_basic(
    spark: SparkSession, *, posts: str, listings: str, scope: Scope
) -> None:
    """Extract one scope's listings with the basic vocabulary and print data quality metrics."""
    table = stores.basic_listing_store(spark, listings)
    print(
        listing_jobs.run_basic_extraction(
            _read_posts(spark, posts, scope), table, scope
        )
    )


@_register_command
def rebuild(
    spark: SparkSession, *, posts: str, listings: str, name: str, scope: Scope
) -> None:
    """Rebuild each extraction run's listings from all posts; reuse the same --name to resume."""
    store = stores.post_store(spark, posts)
    table = stores.listing_store(spark, listings)
    source = store if store.exists() else spark.read.parquet(posts)
    listing_jobs.rebuild(source, table, name, scope=scope)


@_register_command
def refresh(
    spark: SparkSession,
    *,
    statuses: Sequence[str],
    posts: str,
    listings: str,
    scope: Scope,
) -> None:
    """Upsert statuses into a post store and incrementally refresh its rebuilt listings."""
    incoming_df = flatten_statuses(_read_statuses(spark, statuses))
    store = stores.post_store(spark, posts)
    ingest.upsert_posts(incoming_df, store, scope)
    affected_df = stores.lookup_by_post_ids(store, incoming_df.select("tid").distinct())
    changes_df = listing_jobs.refresh(
        affected_df, stores.listing_store(spark, listings), scope=scope
    )
    changes_df.groupBy("change").count().show()


@_register_command
def repair(spark: SparkSession, *, source: str, listings: str, scope: Scope) -> None:
    """Drop rerun duplicates from a Parquet table of flat listings and store it with stable keys."""
    table = stores.repaired_listing_store(spark, listings)
    listing_jobs.repair_legacy_listings(spark.read.parquet(source), table, scope)


@_register_command
def learn_tagger(spark: SparkSession, *, posts: str, replies: str, model: str) -> None:
    """Train an entity tagger on entity service replies, save it and show its test-set metrics."""
    posts_df = _read_posts(spark, posts)
    replies_df = _read_scoped_table(stores.reply_store(spark, replies), replies)
    tagger = entities.train_tagger(posts_df, replies_df)
    tagger.classifier.save(stores.model_store(spark, model))
    entities.evaluate_tagger(tagger, posts_df, replies_df).show()


@_register_command
def tag(spark: SparkSession, *, posts: str, tagger: Tagger, replies: str) -> None:
    """Tag the entities in all posts and store them as replies for the enrich command."""
    stores.reply_store(spark, replies).overwrite(
        tagger.annotate(_read_posts(spark, posts))
    )


@_register_command
def enrich(
    spark: SparkSession,
    *,
    listings: str,
    replies: str,
    final: str,
    scope: Scope,
    now: datetime | None = None,
    hours: float = ENRICH_LOOKBACK_HOURS,
) -> None:
    """Overwrite the final table with enriched listings; with --now, merge only the recent ones."""
    run_filter = stores.runs_since_filter(now - timedelta(hours=hours)) if now else None
    listings_df = _read_scoped_table(
        stores.listing_store(spark, listings), listings, scope, run_filter
    )
    replies_df = _read_scoped_table(stores.reply_store(spark, replies), replies)
    table = stores.listing_store(spark, final)
    if now:
        print(
            listing_jobs.enrich_recent(
                listings_df, replies_df, table, now, hours, scope
            )
        )
    else:
        print(listing_jobs.enrich(listings_df, replies_df, table, scope))


@_register_command
def job_board(
    spark: SparkSession,
    *,
    statuses: Sequence[str],
    tagger: Tagger,
    posts: str,
    listings: str,
    final: str,
    scope: Scope,
    city: str = POLL_CITY,
) -> None:
    """Run the end-to-end pipeline: ingest, extract, tag and enrich."""
    publish_job_board(
        _read_statuses(spark, statuses),
        tagger,
        stores.post_store(spark, posts),
        stores.listing_store(spark, listings),
        stores.listing_store(spark, final),
        city,
        scope=scope,
    )


@_register_command
def publish_search(
    spark: SparkSession, *, listings: str, table: str, scope: Scope
) -> None:
    """Publish the enriched listings as a search index, so that searches read only matching data."""
    listings_df = _read_scoped_table(
        stores.listing_store(spark, listings), listings, scope
    )
    search_table.publish_search_index(listings_df, stores.search_store(spark, table))


@_register_command
def search(
    spark: SparkSession,
    *,
    scope: Scope,
    table: str | None = None,
    listings: str | None = None,
    job: str = ANY_JOB,
    location: str = ANY_LOCATION,
    limit: int = 20,
) -> None:
    """Show the top listings for a job and location, from a search index (--table) or --listings."""
    if bool(table) == bool(listings):
        raise SystemExit("give either --table or --listings")
    if table:
        matches_df = search_table.lookup_listings(
            stores.search_store(spark, table), job, location
        )
    else:
        listings_df = _read_scoped_table(
            stores.listing_store(spark, listings), listings, scope
        )
        matches_df = searching.filter_listings(listings_df, job, location)
    results_df = matches_df.select(
        "listing_id", "company_name", "job_list", "location", "job_url"
    )
    searching.rank_search_results(results_df, limit).show(limit, truncate=40)


@_register_command
def trends(
    spark: SparkSession,
    *,
    posts: str,
    output: str,
    run_time: datetime,
    hours: float = PERIOD_HOURS,
    k: int = 50,
) -> None:
    """Publish the top words, links and word pairs in the --hours lookback window."""
    recent_df = _read_posts(spark, posts, since=get_lookback_start(run_time, hours))
    publish_trends(recent_df, stores.trend_tables(spark, output), run_time, hours, k)


@_register_command
def count_words(
    spark: SparkSession,
    *,
    table: str,
    output: str,
    scope: Scope,
    files: str | None = None,
    shards: int = 0,
) -> None:
    """Export the word counts of a scope; with --files, first import their lines into --table."""
    store = (
        stores.line_store(spark, table) if files else stores.post_store(spark, table)
    )
    if files:
        word_counts.import_lines(files, store, scope)
    export = TextExport(spark, output)
    word_counts.export_word_counts(
        _read_scoped_table(store, table, scope), export, scope, shards
    )
    print(export.folder)


@_register_command
def stream_ingest(
    spark: SparkSession,
    *,
    files: str,
    posts: str,
    quarantine: str,
    run: StreamRun,
    scope: Scope,
    city: str = POLL_CITY,
    tags: Sequence[str] = HIRING_TAGS,
) -> None:
    """Stream JSON Lines files from a landing directory and upsert a city's hiring posts."""
    lines_df = landing.stream_lines(spark, files)
    store = stores.post_store(spark, posts)
    quarantine_store = stores.quarantine_store(spark, quarantine)
    ingest_streams.start_ingest(
        lines_df, store, quarantine_store, run, city, tags, scope
    ).awaitTermination()


@_register_command
def stream_load(
    spark: SparkSession,
    *,
    files: str,
    posts: str,
    quarantine: str,
    run: StreamRun,
    scope: Scope,
) -> None:
    """Stream JSON Lines files from a landing directory and upsert all posts."""
    lines_df = landing.stream_lines(spark, files)
    store = stores.post_store(spark, posts)
    quarantine_store = stores.quarantine_store(spark, quarantine)
    ingest_streams.start_loading(
        lines_df, store, quarantine_store, run, scope
    ).awaitTermination()


@_register_command
def follow_listings(
    spark: SparkSession,
    *,
    posts: str,
    tagger: Tagger,
    final: str,
    run: StreamRun,
    scope: Scope,
) -> None:
    """Stream changes from a post store and keep the final table in sync."""
    store = stores.post_store(spark, posts)
    table = stores.listing_store(spark, final)
    listing_streams.follow_listings(
        store, tagger, table, run, scope=scope
    ).awaitTermination()


@_register_command
def follow_trends(
    spark: SparkSession, *, posts: str, output: str, run: StreamRun
) -> None:
    """Stream changes from a post store and keep per-period word and link counts in sync."""
    store = stores.post_store(spark, posts)
    trend_store = stores.period_trend_store(spark, output)
    counter_streams.follow_period_trends(store, trend_store, run).awaitTermination()


@_register_command
def stream_listings(
    spark: SparkSession,
    *,
    files: str,
    tagger: Tagger,
    final: str,
    run: StreamRun,
    scope: Scope,
) -> None:
    """Stream posts from a Parquet directory or post store, and extract and enrich listings."""
    if stores.post_store(spark, files).exists():
        follow_listings(
            spark, posts=files, tagger=tagger, final=final, run=run, scope=scope
        )
        return
    posts_df = landing.stream_parquet(spark, files, schemas.POSTS)
    table = stores.listing_store(spark, final)
    listing_streams.start_listings(
        posts_df, tagger, table, run, scope=scope
    ).awaitTermination()


@_register_command
def stream_trends(
    spark: SparkSession, *, files: str, output: str, run: StreamRun
) -> None:
    """Stream posts from a Parquet directory or post store, and count words and links per period."""
    if stores.post_store(spark, files).exists():
        follow_trends(spark, posts=files, output=output, run=run)
        return
    posts_df = landing.stream_parquet(spark, files, schemas.POSTS)
    trend_store = stores.period_trend_store(spark, output)
    counter_streams.start_period_trends(posts_df, trend_store, run).awaitTermination()


def load_tagger(
    spark: SparkSession, gazetteer: str | None, model: str | None
) -> Tagger:
    """Load a tagger from a Parquet gazetteer if given, otherwise from a saved model."""
    if gazetteer:
        return GazetteerTagger(spark.read.parquet(gazetteer))
    return entities.LearnedTagger(Classifier.load(stores.model_store(spark, model)))


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _read_statuses(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return union_batches(*(spark.read.parquet(path) for path in paths))


def _read_scoped_table(
    table: Table,
    path: str,
    scope: Scope | None = None,
    partition_filter: Part | None = None,
) -> DataFrame:
    if not table.exists():
        return table.spark.read.parquet(path)
    return table.read(
        stores.scope_filter(scope) & Part.of(partition_filter)
        if scope
        else partition_filter
    )


def _read_posts(
    spark: SparkSession,
    path: str,
    scope: Scope | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Read posts, with partition pruning if ``path`` is a post store."""
    store = stores.post_store(spark, path)
    return (
        stores.scan_posts(store, scope, since)
        if store.exists()
        else spark.read.parquet(path)
    )
