"""Streaming aggregations for trends, frequent URLs and data quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from jobsift.operators.extraction import quality_metrics
from jobsift.operators.sketches import update_frequent_items
from jobsift.operators.trends import period_count_deltas, period_counts, url_counts
from jobsift.sources.table import Batch, CountTable, Table
from jobsift.streaming.runner import StreamRun
from jobsift.vocabulary import BASIC_VOCABULARY, PERIOD_HOURS, Vocabulary


def start_period_trends(
    posts: DataFrame,
    counts: CountTable,
    run: StreamRun,
    hours: int = PERIOD_HOURS,
    allowed_delay_hours: float = 1,
) -> StreamingQuery:
    """Count words and URLs per period, dropping posts stored too long after the period ends.

    Lateness is based on each post's own ``stored_at``; a watermark would make it depend on
    micro-batch boundaries. Each batch appends its own counts, so open periods are visible and
    closed ones are never rewritten.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        counts.add_counts(period_counts(batch_df, hours, allowed_delay_hours), batch)

    return run.start(
        posts.select("text", "urls", "created_at", "stored_at"), write_batch
    )


def follow_period_trends(
    store: Table, counts: CountTable, run: StreamRun, hours: int = PERIOD_HOURS
) -> StreamingQuery:
    """Incrementally maintain word and URL counts per period to match a post store.

    Late posts are always counted, and the counts from a replaced version of a post are retracted.
    """

    def write_batch(changes_df: DataFrame, batch: Batch) -> None:
        counts.add_counts(period_count_deltas(changes_df, hours), batch)

    return run.follow(store, counts, write_batch)


def start_frequent_urls(
    posts: DataFrame, summary: Table, run: StreamRun, capacity: int = 2_000
) -> StreamingQuery:
    """Track the most shared URLs in ``capacity`` counters, for ``sketches.get_frequent_items``."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        counts_df = url_counts(batch_df).withColumnRenamed("url", "item")
        summary.overwrite(
            update_frequent_items(summary.read(), counts_df, capacity), batch
        )

    return run.start(posts.select("urls"), write_batch)


def start_quality_counters(
    posts: DataFrame,
    counters: Table,
    run: StreamRun,
    vocabulary: Vocabulary = BASIC_VOCABULARY,
) -> StreamingQuery:
    """Count posts missing text, a job or a URL for each UTC hour of arrival.

    The state is one small row per hour, so there is no watermark and no post is ever dropped.
    """
    hourly_df = (
        posts.groupBy(window("stored_at", "1 hour"))
        .agg(*quality_metrics(vocabulary))
        .withColumn("hour_start", col("window.start"))
    )
    return run.start(
        hourly_df, lambda batch_df, _: counters.upsert(batch_df), mode="update"
    )
