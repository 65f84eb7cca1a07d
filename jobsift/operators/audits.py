"""Audits for records lost, duplicated or overwritten by polling, upserts and fixed schedules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from jobsift.functions.times import SECONDS_PER_HOUR, add_hours
from jobsift.operators.joins import lookup_join
from jobsift.operators.ordering import DistributedWindow
from jobsift.sources.scratch import stage_to_parquet
from jobsift.vocabulary import PERIOD_HOURS

_VERSIONED_COLUMNS = ("text", "user_name", "urls", "city")


def find_schedule_gaps(
    posts: DataFrame, hours: int = PERIOD_HOURS, scan_delay_hours: float = 0.5
) -> DataFrame:
    """Find posts missed or reprocessed by a job whose interval and lookback are both ``hours``.

    A run sees data stored up to ``scan_delay_hours`` after it starts. The runs that pick up a post
    are consecutive, so their count is derived from the first and last without enumerating them.
    """
    period_seconds = hours * SECONDS_PER_HOUR
    visible_from = unix_micros(add_hours("stored_at", -scan_delay_hours))
    last_run_before_visible = floor(
        unix_seconds(timestamp_micros(visible_from - 1)) / period_seconds
    )
    last_run_in_lookback = ceil(unix_seconds("created_at") / period_seconds)
    run_count = greatest(last_run_in_lookback - last_run_before_visible, lit(0))
    problem = (
        when(col("created_at").isNull(), "no_time")
        .when(col("runs") == 0, "lost")
        .otherwise("repeated")
    )
    with_run_counts = posts.select(
        "tid", "created_at", "stored_at", run_count.alias("runs")
    )
    return with_run_counts.filter(col("runs") != 1).withColumn("problem", problem)


def find_late_posts(deliveries: DataFrame) -> DataFrame:
    """Find posts skipped because they first arrive below the id high-water mark of earlier polls."""
    polls = deliveries.groupBy("fetched_at").agg(
        F.max("tid").alias("top_id"), count("*").alias("rows")
    )
    window = DistributedWindow([], ["fetched_at"])
    lagged = window.neighbours(window.split(polls), previous={"top_before": "top_id"})
    high_water_marks = stage_to_parquet(
        window.running(lagged, maxima={"mark": "top_before"})
    )
    first_arrivals = deliveries.groupBy("tid").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    return (
        lookup_join(
            first_arrivals,
            high_water_marks,
            ["fetched_at"],
            spread_by="tid",
            uses="rows",
        )
        .filter(col("tid") < col("mark"))
        .select("tid", col("fetched_at").alias("first_fetched_at"), "mark")
    )


def redelivery_history(deliveries: DataFrame) -> DataFrame:
    """Build each post's version history (SCD Type 2) in delivery order, with validity intervals.

    A new version starts when the text, author, URLs or city differ from the previous delivery.
    """
    content = struct(*_VERSIONED_COLUMNS).alias("content")
    deduplicated = deliveries.select(
        "tid", "ingest_seq", "fetched_at", content
    ).distinct()
    window = DistributedWindow(["tid"], ["ingest_seq"])
    with_neighbours = window.neighbours(
        window.split(deduplicated),
        previous={"content_before": "content"},
        following={"next_fetched_at": "fetched_at"},
    )
    has_changed = ~col("content").eqNullSafe(col("content_before"))
    versioned = window.running(
        with_neighbours.withColumn("changed", has_changed.cast("int")),
        sums={"version": "changed"},
    )
    return (
        versioned.groupBy("tid", col("version").cast("int").alias("version"), "content")
        .agg(
            count("*").alias("deliveries"),
            min_by("fetched_at", "ingest_seq").alias("valid_from"),
            max_by("next_fetched_at", "ingest_seq").alias("valid_to"),
        )
        .select("tid", "version", "content.*", "deliveries", "valid_from", "valid_to")
    )


def add_poll_progress(poll_counts: DataFrame) -> DataFrame:
    """Add each poll's cumulative distinct id count (``seen``) and id high-water mark (``mark``)."""
    window = DistributedWindow([], ["fetched_at"])
    running_totals = window.running(
        window.split(poll_counts), sums={"seen": "new_ids"}, maxima={"mark": "top_id"}
    )
    return running_totals.select("fetched_at", "fetched", "new_ids", "seen", "mark")
