"""Table definitions for the jobs: schemas, keys and partitioning."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    least,
    lit,
    lpad,
    pmod,
    regexp_extract,
    shiftright,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from jobsift import schemas
from jobsift.functions.times import SECONDS_PER_HOUR, as_utc, period_end, to_utc_date
from jobsift.scope import Scope
from jobsift.sources.scratch import new_scratch_path
from jobsift.sources.table import CountTable, Part, Table
from jobsift.vocabulary import ANY_JOB

# Later runs are clamped to this date, because a five-digit year would not sort last as a string.
_MAX_PARTITION_DATE = as_utc(date.max)
_JOB_BUCKETS = 64
# Line ids are time-based, and this many bits span about 20 hours.
_LINE_RANGE_BITS = 46


class TrendTables(NamedTuple):
    """Tables of the top words, URLs and word pairs for each published run."""

    words: Table
    urls: Table
    pairs: Table


def post_store(spark: SparkSession, path: str) -> Table:
    """Return the posts table (one row per post), partitioned by scope, UTC date and id range."""
    partitions = _scope_partition_spec() | {"day": _day_partition_value("created_at")}
    return Table(
        spark, path, schemas.STORED_POSTS, ["tid"], partitions, ranged_by="tid"
    )


def stage_posts_by_day(posts: DataFrame) -> Table:
    """Stage posts in a scratch table that supports the same day filters as a post store."""
    spark = posts.sparkSession
    partitions = {"day": _day_partition_value("created_at")}
    staging_table = Table(
        spark,
        new_scratch_path(spark, "days"),
        posts.schema.toDDL(),
        partitions=partitions,
    )
    staging_table.append(posts)
    return staging_table


def listing_store(spark: SparkSession, path: str) -> Table:
    """Return a table of extracted or enriched listings, partitioned by scope, run and id range."""
    partitions = _scope_partition_spec() | _run_partition_spec("run_ts")
    return Table(
        spark, path, schemas.LISTINGS, ["listing_id"], partitions, ranged_by="tid"
    )


def repaired_listing_store(spark: SparkSession, path: str) -> Table:
    """Return a listing store that also records each row's previous key and number of copies."""
    partitions = _scope_partition_spec() | _run_partition_spec("run_ts")
    return Table(spark, path, schemas.REPAIRED_LISTINGS, ["listing_id"], partitions)


def basic_listing_store(spark: SparkSession, path: str) -> Table:
    """Return the table of listings from the basic extraction, partitioned by scope."""
    return Table(
        spark, path, schemas.BASIC_LISTINGS, ["listing_id"], _scope_partition_spec()
    )


def stream_enriched_listing_store(spark: SparkSession, path: str) -> Table:
    """Return the table of listings enriched from a reply stream, partitioned by post id range."""
    return Table(
        spark, path, schemas.STREAM_ENRICHED_LISTINGS, ["listing_id"], ranged_by="tid"
    )


def received_reply_store(spark: SparkSession, path: str) -> Table:
    """Return the table of all replies a stream has received, with the fields enrichment needs."""
    return Table(spark, path, schemas.RECEIVED_REPLIES, ranged_by="tid")


def search_store(spark: SparkSession, path: str) -> Table:
    """Return the search index, partitioned by job bucket and sorted by place.

    Each listing is indexed under each of its jobs and under the wildcard.
    """
    partitions = {"jobs": _job_partition_value(col("job"))}
    return Table(
        spark,
        path,
        schemas.SEARCH_INDEX,
        ["job", "listing_id"],
        partitions,
        sort_by="place",
    )


def quarantine_store(spark: SparkSession, path: str) -> Table:
    """Return the table of invalid lines with their file and reason, partitioned by id range."""
    partitions = {"lines": shiftright("line_id", _LINE_RANGE_BITS).cast("string")}
    return Table(spark, path, schemas.QUARANTINE, ["file_name", "line_id"], partitions)


def reply_store(spark: SparkSession, path: str) -> Table:
    """Return the table of entity model replies, one per post."""
    return Table(spark, path, schemas.REPLIES, ["tid"], ranged_by="tid")


def line_store(spark: SparkSession, path: str) -> Table:
    """Return the table with one record per imported text line, partitioned by scope."""
    return Table(
        spark, path, schemas.LINE_RECORDS, ["record_id"], _scope_partition_spec()
    )


def word_count_store(spark: SparkSession, path: str) -> CountTable:
    """Return the table that counts the posts containing each word."""
    return CountTable(spark, path, schemas.WORD_COUNTS, ["word"])


def trend_tables(spark: SparkSession, path: str) -> TrendTables:
    """Return the three trend tables, stored in subdirectories of ``path``."""
    return TrendTables(
        words=Table(spark, f"{path}/words", schemas.WORD_TRENDS, ["ts", "word"]),
        urls=Table(spark, f"{path}/urls", schemas.URL_TRENDS, ["ts", "url"]),
        pairs=Table(spark, f"{path}/pairs", schemas.PAIR_TRENDS, ["ts", "w1", "w2"]),
    )


def period_trend_store(spark: SparkSession, path: str) -> CountTable:
    """Return the table of word and URL counts, partitioned by period."""
    key_columns = ["period_end", "kind", "item"]
    return CountTable(
        spark,
        path,
        schemas.PERIOD_TRENDS,
        key_columns,
        _run_partition_spec("period_end"),
    )


def hourly_quality_store(spark: SparkSession, path: str) -> Table:
    """Return the table of data quality counters per hour of arrival."""
    return Table(spark, path, schemas.HOURLY_QUALITY, ["hour_start"])


def seen_id_store(spark: SparkSession, path: str) -> Table:
    """Return the table of all post ids a stream has seen."""
    return Table(spark, path, schemas.SEEN_IDS, ["tid"], ranged_by="tid")


def poll_count_store(spark: SparkSession, path: str) -> Table:
    """Return the table with each poll's row count, new id count and maximum id."""
    return Table(spark, path, schemas.POLL_COUNTS, ["fetched_at"])


def job_board_store(spark: SparkSession, path: str) -> Table:
    """Return the table of the latest adverts for each job and location."""
    return Table(spark, path, schemas.JOB_BOARD, ["job", "location", "rank"])


def daily_sketch_store(spark: SparkSession, path: str) -> Table:
    """Return the table of fixed-size id and author sketches per ingest day."""
    return Table(spark, path, schemas.DAILY_SKETCHES, ["day"])


def frequent_item_store(spark: SparkSession, path: str) -> Table:
    """Return the single-row table that holds a stream's frequent-items sketch."""
    return Table(spark, path, schemas.FREQUENT_ITEMS)


def model_store(spark: SparkSession, path: str) -> Table:
    """Return the table of trained classifier weights."""
    return Table(spark, path, schemas.MODEL_WEIGHTS, ["feature", "label"])


def scope_filter(scope: Scope) -> Part:
    """Build a filter for one scope of a table that is partitioned by scope."""
    return Part(
        col("scope") == _scope_partition_value(*scope.literals()), scope.contains_row()
    )


def run_range_filter(start: datetime | Column, end: datetime | Column) -> Part:
    """Build a listing store filter for the runs from ``start`` to ``end``, inclusive."""
    lower_bound = lit(start)
    upper_bound = lit(end)
    partition_filter = col("run").between(
        _run_partition_value(lower_bound), _run_partition_value(upper_bound)
    )
    return Part(partition_filter, col("run_ts").between(lower_bound, upper_bound))


def runs_since_filter(start: datetime) -> Part:
    """Build a listing store filter for the runs at or after ``start``."""
    return Part(col("run") >= _run_partition_value(lit(start)), col("run_ts") >= start)


def created_since_filter(start: Column) -> Part:
    """Build a post store filter for the posts created at or after ``start``."""
    return Part(col("day") >= _day_partition_value(start), col("created_at") >= start)


def created_before_filter(end: Column) -> Part:
    """Build a post store filter for the posts created before ``end``."""
    inclusive_end = least(
        timestamp_micros(unix_micros(end) - 1), lit(_MAX_PARTITION_DATE)
    )
    return Part(
        col("day") <= _day_partition_value(inclusive_end), col("created_at") < end
    )


def job_filter(job: Column) -> Part:
    """Build a search store filter for the rows indexed under ``job``."""
    return Part(col("jobs") == _job_partition_value(job), col("job") == job)


def scan_posts(
    store: Table,
    scope: Scope | None = None,
    since: str | date | datetime | None = None,
    until: str | date | datetime | None = None,
) -> DataFrame:
    """Read the posts created at or after ``since`` and before ``until``, in one scope or all.

    Only the partitions for that scope and date range are listed and read.
    """
    scan_filter = Part.of(scope_filter(scope) if scope else None)
    if since is not None:
        scan_filter &= created_since_filter(lit(as_utc(since)))
    if until is not None:
        scan_filter &= created_before_filter(lit(as_utc(until)))
    return store.read(scan_filter)


def lookup_by_post_ids(
    table: Table, posts: DataFrame, scope: Scope | None = None
) -> DataFrame:
    """Return the table rows matching the ids in ``posts``, scanning only candidate partitions."""
    scan_filter = (
        table.near(posts) & scope_filter(scope) if scope else table.near(posts)
    )
    return (
        table.read(scan_filter)
        .join(posts, "tid", "left_semi")
        .select(*table.schema.names)
    )


def _scope_partition_spec() -> dict[str, Column]:
    return {"scope": _scope_partition_value(col("namespace"), col("ancestor"))}


def _run_partition_spec(column: str) -> dict[str, Column]:
    return {"run": _run_partition_value(col(column))}


def _scope_partition_value(namespace: Column, ancestor: Column) -> Column:
    """Combine the scope's first word, for readability, with a checksum to disambiguate it."""
    scope_name = concat_ws("/", namespace, ancestor)
    return concat_ws(
        "-",
        regexp_extract(scope_name, "[A-Za-z0-9]{1,40}", 0),
        F.hex(crc32(scope_name)),
    )


def _day_partition_value(timestamp: Column | str) -> Column:
    return coalesce(to_utc_date(timestamp).cast("string"), lit("undated"))


def _run_partition_value(timestamp: Column) -> Column:
    """Return the scheduled run's date and hour; an off-schedule run maps to the next one."""
    scheduled_ts = least(period_end(timestamp), lit(_MAX_PARTITION_DATE))
    hour = pmod(floor(unix_seconds(scheduled_ts) / SECONDS_PER_HOUR), lit(24))
    return concat_ws(
        "-", _day_partition_value(scheduled_ts), lpad(hour.cast("string"), 2, "0")
    )


def _job_partition_value(job: Column) -> Column:
    return when(job == ANY_JOB, "any").otherwise(
        (crc32(job) % _JOB_BUCKETS).cast("string")
    )
