"""Audits of posts missed, duplicated or overwritten by polling, upserts and the fixed schedule."""

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import audits
from jobsift.queries import sql
from jobsift.queries.inputs import load_deliveries
from jobsift.sources.dataset import load


def schedule_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts that the 20-hour extraction schedule misses or processes twice."""
    return audits.find_schedule_gaps(load(spark, data_dir, "posts"))


SCHEDULE_GAP_AUDIT_SQL = f"""
WITH counted AS (
    SELECT tid, created_at, stored_at, coalesce(len([
        run FOR run IN range({sql.epoch_seconds("stored_at")} // 72000 - 1,
                             {sql.epoch_seconds("created_at")} // 72000 + 3)
        IF epoch_us(stored_at) <= (run * 72000 + 1800) * 1000000
            AND {sql.epoch_seconds("created_at")} > (run - 1) * 72000]), 0) AS runs
    FROM posts)
SELECT *, CASE WHEN created_at IS NULL THEN 'no_time' WHEN runs = 0 THEN 'lost'
    ELSE 'repeated' END AS problem
FROM counted WHERE runs <> 1"""


def late_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts a poller skips because they first arrive below its id high-water mark."""
    return audits.find_late_posts(load_deliveries(spark, data_dir))


LATE_POST_AUDIT_SQL = """
FROM (
    SELECT *, (SELECT max(id) FROM statuses WHERE fetched_at < first_fetched_at) AS mark
    FROM (SELECT id AS tid, min(fetched_at) AS first_fetched_at FROM statuses GROUP BY id)
) WHERE tid < mark"""


def redelivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's version history (text, author, URLs, city), which upserts overwrite."""
    return audits.redelivery_history(load_deliveries(spark, data_dir))


REDELIVERY_HISTORY_SQL = f"""
WITH compared AS (
    SELECT *, to_json((text, user_name, urls, city))::VARCHAR AS content,
        content IS DISTINCT FROM lag(content) OVER (PARTITION BY tid ORDER BY ingest_seq) AS changed
    FROM (SELECT DISTINCT * FROM {sql.DELIVERIES})
), versions AS (
    SELECT tid, version, text, user_name, urls, city, count(*) AS deliveries,
        arg_min(fetched_at, ingest_seq) AS valid_from
    FROM (
        SELECT *, (sum(changed::INT) OVER (PARTITION BY tid ORDER BY ingest_seq))::INT AS version
        FROM compared)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY tid ORDER BY version) AS valid_to FROM versions"""
