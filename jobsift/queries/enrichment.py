"""Queries for named entity recognition and listing enrichment."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobsift.operators import enrichment, tagging
from jobsift.plans import listings
from jobsift.plans.job_board import publish_job_board
from jobsift.queries import sql
from jobsift.scope import SCOPE_COLUMNS
from jobsift.sources import stores
from jobsift.sources.dataset import load, load_repartitioned
from jobsift.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

ENRICH_TIME = "2018-04-14 04:00:00"


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all stored listings with entity service annotations and return the final table."""
    listings_df = load(spark, data_dir, "listings")
    final_table = stores.listing_store(spark, new_scratch_path(spark, "final"))
    log.info(
        "%s",
        listings.enrich(listings_df, load(spark, data_dir, "annotations"), final_table),
    )
    return final_table.read().select(*listings_df.columns)


ENRICH_LISTINGS_SQL = f"FROM {sql.ENRICHED_LISTINGS}"


def enrich_recent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the listings from the last four hours and merge them into the final table."""
    listings_df = load(spark, data_dir, "listings")
    annotations_df = load(spark, data_dir, "annotations")
    final_table = stores.listing_store(spark, new_scratch_path(spark, "final"))
    log.info(
        "%s",
        listings.enrich_recent(listings_df, annotations_df, final_table, ENRICH_TIME),
    )
    return final_table.read().select(*listings_df.columns)


ENRICH_RECENT_LISTINGS_SQL = f"""
FROM {sql.ENRICHED_LISTINGS} WHERE run_ts >= TIMESTAMPTZ '2018-04-14 00:00:00+00'"""


def enrichment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing annotations, failed annotations and enrichment changes per extraction run."""
    listings_df = load(spark, data_dir, "listings")
    annotations_df = load(spark, data_dir, "annotations")
    return enrichment.enrichment_report(listings_df, annotations_df)


ENRICHMENT_REPORT_SQL = f"""
SELECT l.run_ts, count(*) AS listings, count(*) - count(a.tid) AS no_reply,
    count(a.error) AS failed,
    count(*) FILTER (e.company_name IS DISTINCT FROM l.company_name) AS company_changed,
    count(*) FILTER (l.location IS NULL AND e.location <> '') AS location_filled
FROM listings l JOIN {sql.ENRICHED_LISTINGS} e USING (listing_id) LEFT JOIN annotations a ON a.tid = l.tid
GROUP BY l.run_ts"""


def tag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gazetteer organisations and locations mentioned in each post, in text order."""
    tagger = tagging.GazetteerTagger(load(spark, data_dir, "gazetteer"))
    return tagging.explode_entities(
        tagger.annotate(load_repartitioned(spark, data_dir, "posts"))
    )


TAG_ENTITIES_SQL = f"FROM {sql.tag_posts('posts')}"


def annotate_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mention model on all posts and upsert its annotations, including failures."""
    model = tagging.build_mention_model()
    table = stores.reply_store(spark, new_scratch_path(spark, "replies"))
    table.upsert(
        tagging.annotate_posts(
            load_repartitioned(spark, data_dir, "posts"), lambda: model
        )
    )
    failed_col = col("error").isNotNull().alias("failed")
    return table.read().select("tid", "entities", failed_col, "error")


def tagger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the gazetteer tagger against the entity service on successfully annotated posts."""
    posts_df = load_repartitioned(spark, data_dir, "posts")
    annotations_df = load(spark, data_dir, "annotations").filter(col("error").isNull())
    tagger = tagging.GazetteerTagger(load(spark, data_dir, "gazetteer"))
    tagged_df = tagger.annotate(posts_df.join(annotations_df, "tid", "left_semi"))
    return tagging.tagger_agreement(
        tagged_df, annotations_df.join(posts_df, "tid", "left_semi")
    )


TAGGER_AGREEMENT_SQL = f"""
WITH answered AS (FROM posts JOIN annotations USING (tid) WHERE error IS NULL),
ours AS (SELECT DISTINCT tid, type, lower(name) FROM {sql.tag_posts("answered")}),
theirs AS (
    SELECT DISTINCT tid, e.type, lower(e.name)
    FROM (SELECT tid, unnest(entities) AS e FROM answered) WHERE e.name <> ''),
counts AS (
    SELECT t.type, (SELECT count(*) FROM ours WHERE type = t.type) AS tagged,
        (SELECT count(*) FROM theirs WHERE type = t.type) AS replied,
        (SELECT count(*) FROM (FROM ours INTERSECT FROM theirs) WHERE type = t.type) AS agreed
    FROM (VALUES ('ORGANIZATION'), ('LOCATION')) t(type))
SELECT *, agreed / nullif(tagged, 0) AS precision, agreed / nullif(replied, 0) AS recall
FROM counts"""


def gazetteer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity service names missing from the gazetteer, with the precision of each."""
    input_dfs = (load(spark, data_dir, name) for name in ("annotations", "gazetteer"))
    return tagging.gazetteer_candidates(
        load_repartitioned(spark, data_dir, "posts"), *input_dfs
    )


GAZETTEER_CANDIDATES_SQL = f"""
WITH answered AS MATERIALIZED (
    SELECT tid, entities, ' ' || array_to_string({sql.tokens("text")}, ' ') || ' ' AS words
    FROM posts JOIN annotations USING (tid) WHERE error IS NULL
), known AS (
    SELECT array_to_string({sql.tokens("name")}, ' ') AS name FROM gazetteer
    WHERE type IN ('ORGANIZATION', 'LOCATION')
), named AS (
    SELECT DISTINCT tid, words, array_to_string({sql.tokens("e.name")}, ' ') AS name, e.type
    FROM (SELECT *, unnest(entities) AS e FROM answered)
    WHERE e.type IN ('ORGANIZATION', 'LOCATION')
), counts AS (
    SELECT name, type, count(*) AS replied,
        (SELECT count(*) FROM answered a WHERE contains(a.words, ' ' || name || ' ')) AS mentioned,
        count(*) FILTER (contains(words, ' ' || name || ' ')) AS agreed
    FROM named ANTI JOIN known USING (name) WHERE name <> '' GROUP BY name, type)
SELECT *, agreed / nullif(mentioned, 0) AS precision FROM counts"""


def statuses_to_job_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from empty tables: ingest, extract, tag and enrich."""
    base_path = new_scratch_path(spark, "job-board")
    final_table = stores.listing_store(spark, f"{base_path}/final")
    publish_job_board(
        load(spark, data_dir, "statuses"),
        tagging.GazetteerTagger(load(spark, data_dir, "gazetteer")),
        posts=stores.post_store(spark, f"{base_path}/posts"),
        listings=stores.listing_store(spark, f"{base_path}/listings"),
        final=final_table,
    )
    return final_table.read().drop(*SCOPE_COLUMNS)


STATUSES_TO_JOB_BOARD_SQL = (
    f"FROM {sql.tag_and_enrich(sql.latest_per_id(sql.POLLED_POSTS))}"
)
