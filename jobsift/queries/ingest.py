"""Queries for ingesting posts from deliveries and landing files into the post store."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jobsift.operators import backfill, selection, statuses
from jobsift.plans import ingest
from jobsift.queries import sql
from jobsift.queries.inputs import load_deliveries, create_seeded_post_store
from jobsift.schemas import POST_COLUMNS
from jobsift.scope import ROOT_SCOPE
from jobsift.sources import stores
from jobsift.sources.dataset import load
from jobsift.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

APRIL_BACKFILL = backfill.BackfillConfig(
    cities=("Palo Alto", "Mountain View", "Cupertino"),
    since=date(2018, 4, 22),
    until=date(2018, 4, 30),
)


def flatten_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivered status into a post row, without deduplicating."""
    return load_deliveries(spark, data_dir).select("ingest_seq", *POST_COLUMNS)


FLATTEN_STATUSES_SQL = f"SELECT ingest_seq, {sql.POST_COLUMNS} FROM {sql.DELIVERIES}"


def load_status_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON landing files into an empty post store, quarantining invalid lines."""
    store = stores.post_store(spark, new_scratch_path(spark, "posts"))
    quarantine = stores.quarantine_store(spark, new_scratch_path(spark, "quarantine"))
    ingest.load_lines(load(spark, data_dir, "status_lines"), store, quarantine)
    return store.read().select(*POST_COLUMNS)


def _json_type_predicate(json_type: str, *paths: str) -> str:
    return " AND ".join(
        f"coalesce(json_type(doc, '$.{path}'), 'NULL') IN ('NULL', '{json_type}')"
        for path in paths
    )


_PARSED_LINES_SQL = f"""(
SELECT line_id, file_name, raw_line, line_id AS ingest_seq, NULL AS fetched_at,
    CASE WHEN NOT regexp_matches(raw_line, '{sql.NON_WHITESPACE_PATTERN}') THEN 'blank'
        WHEN (json_type(doc) = 'OBJECT' AND {_json_type_predicate("OBJECT", "user", "place", "entities")}
            AND {_json_type_predicate("ARRAY", "entities.urls", "entities.hashtags")}
            AND {_json_type_predicate("VARCHAR", "text", "created_at", "user.screen_name")}
            AND {_json_type_predicate("VARCHAR", "place.country", "place.name")}) IS NOT TRUE THEN 'malformed'
        WHEN {_json_type_predicate("NULL", "id")} THEN 'no_id'
        WHEN json_type(doc, '$.id') NOT IN ('BIGINT', 'UBIGINT')
            OR try_cast(doc ->> '$.id' AS BIGINT) IS NULL THEN 'malformed' END AS reason,
    unnest(from_json(doc, '{{"id": "BIGINT", "text": "VARCHAR", "created_at": "VARCHAR",
        "user": {{"screen_name": "VARCHAR"}}, "place": {{"country": "VARCHAR", "name": "VARCHAR"}},
        "entities": {{"urls": [{{"expanded_url": "VARCHAR"}}],
            "hashtags": [{{"text": "VARCHAR"}}]}}}}'))
FROM (SELECT *, if(json_valid(raw_line), raw_line, NULL)::JSON AS doc FROM status_lines))"""
_GOOD_LINES_SQL = sql.flattened(f"(FROM {_PARSED_LINES_SQL} WHERE reason IS NULL)")
LOAD_STATUS_FILES_SQL = (
    f"SELECT {sql.POST_COLUMNS} FROM {sql.latest_per_id(_GOOD_LINES_SQL)}"
)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined on load, with their source file and rejection reason."""
    lines_df = load(spark, data_dir, "status_lines")
    return (
        statuses.parse_lines(lines_df)
        .select(*lines_df.columns, "reason")
        .dropna(subset="reason")
    )


QUARANTINED_LINES_SQL = f"""
SELECT line_id, file_name, raw_line, reason FROM {_PARSED_LINES_SQL} WHERE reason IS NOT NULL"""


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, blank, missing-id and malformed lines per landing file."""
    return statuses.landing_file_report(load(spark, data_dir, "status_lines"))


LANDING_FILE_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines, count(g.tid) AS good,
    count(*) FILTER (reason = 'blank') AS blank, count(*) FILTER (reason = 'no_id') AS no_id,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(g.tid) - count(g.created_at) AS bad_time, count(DISTINCT g.tid) AS distinct_ids
FROM {_PARSED_LINES_SQL} l LEFT JOIN {_GOOD_LINES_SQL} g USING (ingest_seq) GROUP BY file_name"""


def ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all polls and landing files in one run and return row counts by outcome per batch."""
    quarantine = stores.quarantine_store(spark, new_scratch_path(spark, "quarantine"))
    statuses_df = load(spark, data_dir, "statuses")
    lines_df = load(spark, data_dir, "status_lines")
    return ingest.ingest_batches(
        [statuses_df], [lines_df], create_seeded_post_store(spark, data_dir), quarantine
    )


INGEST_BATCHES_SQL = f"""
WITH fetched AS (
    SELECT 'statuses' AS source,
        strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d %H:%M:%S.%f') AS batch,
        id, ingest_seq FROM statuses
    UNION ALL
    SELECT 'status_lines', file_name, if(reason IS NULL, id, NULL), line_id FROM {_PARSED_LINES_SQL}
), ranked AS (
    SELECT *, id IN (SELECT tid FROM posts) AS known,
        {sql.row_number("source = 'statuses', ingest_seq DESC", "id")} = 1 AND id IS NOT NULL AS won
    FROM fetched)
SELECT source, batch, count(*) AS fetched, count(*) - count(id) AS quarantined,
    count(id) FILTER (NOT won) AS superseded, count(*) FILTER (won AND NOT known) AS inserted,
    count(*) FILTER (won AND known) AS replaced
FROM ranked GROUP BY source, batch"""


def poll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post store after a poll has added the San Francisco hiring posts above its last id."""
    store = create_seeded_post_store(spark, data_dir)
    log.info("%s", ingest.poll(load(spark, data_dir, "statuses"), store))
    return store.read().select(*POST_COLUMNS, "ingest_seq")


_ABOVE_MARK_SQL = "coalesce(tid > (SELECT max(tid) FROM posts), true)"
POLL_INGEST_SQL = (
    f"FROM {sql.upserted(f'(FROM {sql.POLLED_POSTS} WHERE {_ABOVE_MARK_SQL})')}"
)


def filter_since_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next poll's input: deliveries above the high-water mark (maximum stored id)."""
    incremental_df = selection.filter_since_id(
        load_deliveries(spark, data_dir), load(spark, data_dir, "posts")
    )
    return incremental_df.select("ingest_seq", *POST_COLUMNS)


FILTER_SINCE_ID_SQL = f"{FLATTEN_STATUSES_SQL} WHERE {_ABOVE_MARK_SQL}"


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries and return the stored posts with the merge action for each id."""
    store = create_seeded_post_store(spark, data_dir)
    ingest.upsert_posts(load_deliveries(spark, data_dir), store)
    existing_ids_df = load(spark, data_dir, "posts").select(
        "tid", lit(True).alias("was_stored")
    )
    action_col = (
        when(col("ingest_seq").isNull(), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    merged_df = store.read().join(existing_ids_df, "tid", "left")
    return merged_df.select(*POST_COLUMNS, "ingest_seq", action_col.alias("action"))


UPSERT_POSTS_SQL = f"""
SELECT *, CASE WHEN tid NOT IN (SELECT id FROM statuses) THEN 'kept'
    WHEN tid IN (SELECT tid FROM posts) THEN 'replaced' ELSE 'inserted' END AS action
FROM {sql.upserted(sql.DELIVERIES)}"""


def unseen_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered posts that are not yet in the store, with their delivery counts."""
    new_posts_df = statuses.unseen_posts(
        load_deliveries(spark, data_dir), load(spark, data_dir, "posts")
    )
    return new_posts_df.select(*POST_COLUMNS, "deliveries")


UNSEEN_POSTS_SQL = f"""
SELECT {sql.POST_COLUMNS},
    (SELECT count(DISTINCT s.ingest_seq) FROM statuses s WHERE s.id = tid) AS deliveries
FROM {sql.latest_per_id(sql.DELIVERIES)} ANTI JOIN posts USING (tid)"""


def ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batches, rows and distinct posts fetched, per day and overall."""
    return statuses.ingest_totals(load_deliveries(spark, data_dir))


INGEST_TOTALS_SQL = f"""
SELECT coalesce(day::VARCHAR, 'all') AS period, count(DISTINCT fetched_at) AS batches,
    count(*) AS fetched, count(DISTINCT id) AS distinct_ids
FROM (SELECT *, {sql.utc_date("fetched_at")} AS day FROM statuses) GROUP BY ROLLUP (day)"""


def filter_hiring_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hiring posts for each of the ten search cities."""
    hiring_posts_df = selection.filter_hiring_posts_by_city(
        load(spark, data_dir, "posts")
    )
    return hiring_posts_df.select("search_city", "tid", "user_name", "created_at")


FILTER_HIRING_POSTS_SQL = f"""
SELECT unnest([c FOR c IN ['San Francisco', 'San Jose', 'Oakland', 'Berkley', 'Palo Alto',
        'Mountain View', 'Cupertino', 'Fremont', 'Sunnyvale', 'Sacramento']
    IF contains(lower(text), lower(c))]) AS search_city, tid, user_name, created_at
FROM posts WHERE {sql.HAS_HIRING_TAG}"""


def latest_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored post with the maximum id, from which the next poll resumes."""
    return selection.latest_post(load(spark, data_dir, "posts")).select(*POST_COLUMNS)


LATEST_POST_SQL = f"SELECT {sql.POST_COLUMNS} FROM posts ORDER BY tid DESC LIMIT 1"


def scan_scoped_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition posts by scope and day, then scan the root scope over the backfill date range."""
    store = create_seeded_post_store(spark, data_dir)
    posts_df = stores.scan_posts(
        store, ROOT_SCOPE, APRIL_BACKFILL.since, APRIL_BACKFILL.until
    )
    return posts_df.select(*POST_COLUMNS)


_ON_BACKFILL_DAYS_SQL = (
    f"{sql.utc_date('created_at')} BETWEEN '2018-04-22' AND '2018-04-29'"
)
SCAN_SCOPED_POSTS_SQL = f"""
SELECT {sql.POST_COLUMNS} FROM posts
WHERE namespace = '' AND ancestor = 'root' AND {_ON_BACKFILL_DAYS_SQL}"""


def backfill_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 hiring posts per backfill slice (city and day)."""
    sliced_df = backfill.assign_slices(load_deliveries(spark, data_dir), APRIL_BACKFILL)
    keys_df = sliced_df.select("search_city", "day", "tid", "created_at", "ingest_seq")
    latest_df = backfill.get_latest_per_slice(keys_df, APRIL_BACKFILL.limit)
    return latest_df.select(
        "search_city", "day", "rank", "tid", "created_at", "ingest_seq"
    )


_CITIES_SQL = "['Palo Alto', 'Mountain View', 'Cupertino']"
_SLICED_SQL = f"""(
SELECT unnest([c FOR c IN {_CITIES_SQL} IF contains(lower(text), lower(c))]) AS search_city,
    {sql.utc_date("created_at")} AS day, *
FROM {sql.DELIVERIES} WHERE {sql.HAS_HIRING_TAG} AND {_ON_BACKFILL_DAYS_SQL})"""
_KEPT_SQL = f"""(
SELECT *, {sql.row_number("created_at DESC, tid DESC", "search_city, day")} AS rank
FROM (FROM {_SLICED_SQL} QUALIFY {sql.row_number("ingest_seq DESC", "search_city, day, tid")} = 1)
QUALIFY rank <= 100)"""
BACKFILL_SLICES_SQL = (
    f"SELECT search_city, day, rank, tid, created_at, ingest_seq FROM {_KEPT_SQL}"
)


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct ids, retained ids and cumulative retained posts per slice."""
    sliced_df = backfill.assign_slices(load_deliveries(spark, data_dir), APRIL_BACKFILL)
    return backfill.build_slice_report(
        sliced_df, backfill_slices(spark, data_dir), APRIL_BACKFILL
    )


BACKFILL_REPORT_SQL = f"""
WITH sliced AS {_SLICED_SQL}, kept AS {_KEPT_SQL}, grid AS (
    SELECT search_city, DATE '2018-04-22' + unnest(range(8))::INT AS day
    FROM (SELECT unnest({_CITIES_SQL}) AS search_city))
SELECT g.search_city, g.day, count(s.tid) AS fetched, count(DISTINCT s.tid) AS distinct_ids,
    least(count(DISTINCT s.tid), 100) AS kept,
    (SELECT count(DISTINCT k.tid) FROM kept k
     WHERE (list_position({_CITIES_SQL}, k.search_city), k.day)
        <= (list_position({_CITIES_SQL}, g.search_city), g.day)) AS seen
FROM grid g LEFT JOIN sliced s USING (search_city, day) GROUP BY g.search_city, g.day"""


def backfill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latest posts for each city and day and return all stored posts."""
    store = create_seeded_post_store(spark, data_dir)
    for row in ingest.backfill(
        load(spark, data_dir, "statuses"), store, APRIL_BACKFILL
    ).collect():
        log.info("%s", row.asDict())
    return store.read().select(*POST_COLUMNS, "ingest_seq")


BACKFILL_INGEST_SQL = f"FROM {sql.upserted(_KEPT_SQL)}"
