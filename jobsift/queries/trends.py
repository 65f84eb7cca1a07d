"""Queries that count, rank and publish words, URLs and word pairs."""

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import trends, word_graph
from jobsift.operators.word_pairs import WordPairStats
from jobsift.plans import trends as trend_jobs
from jobsift.plans import word_counts
from jobsift.queries import sql
from jobsift.queries.inputs import RUN_TIME, load_deliveries
from jobsift.scope import ROOT_SCOPE
from jobsift.sources import stores
from jobsift.sources.dataset import load, load_repartitioned
from jobsift.sources.export import TextExport
from jobsift.sources.scratch import new_scratch_path
from jobsift.sources.table import Batch


def post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct word in each post, excluding stop words."""
    return trends.post_words(load_repartitioned(spark, data_dir, "posts"), "tid")


POST_WORDS_SQL = f"SELECT tid, unnest({sql.WORDS}) AS word FROM posts"


def post_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lowercased URL in each post, keeping duplicates."""
    return trends.explode_urls(load(spark, data_dir, "posts"), "tid")


POST_URLS_SQL = f"SELECT tid, unnest({sql.URLS}) AS url FROM posts"


def word_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and fraction of posts that contain each word."""
    return trends.word_shares(load_repartitioned(spark, data_dir, "posts"))


WORD_SHARES_SQL = f"""
SELECT *, count / (SELECT count(*) FROM posts) AS percent FROM {sql.word_counts("posts")}"""


def url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each URL."""
    return trends.url_counts(load(spark, data_dir, "posts"))


URL_COUNTS_SQL = f"FROM {sql.url_counts('posts')}"


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and score of each pair of words that co-occur in a post."""
    return WordPairStats(load_repartitioned(spark, data_dir, "posts")).scores()


PAIR_SCORES_SQL = f"FROM {sql.pair_scores('posts')}"


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words across all posts."""
    return trends.top_words(load_repartitioned(spark, data_dir, "posts"))


TOP_WORDS_SQL = f"""
SELECT {sql.row_number("count DESC, word")} AS rank, * FROM ({WORD_SHARES_SQL}) QUALIFY rank <= 50"""


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most shared URLs across all posts."""
    return trends.top_urls(load(spark, data_dir, "posts"))


TOP_URLS_SQL = f"""
SELECT {sql.row_number("count DESC, url")} AS rank, * FROM ({URL_COUNTS_SQL}) QUALIFY rank <= 50"""


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-scoring word pairs across all posts."""
    return WordPairStats(load_repartitioned(spark, data_dir, "posts")).top()


_PAIR_RANK_SQL = sql.row_number("round(log_weight, 6) DESC, w1, w2")
TOP_PAIRS_SQL = (
    f"SELECT {_PAIR_RANK_SQL} AS rank, * FROM ({PAIR_SCORES_SQL}) QUALIFY rank <= 50"
)


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the word co-occurrence graph."""
    return word_graph.word_centrality(load_repartitioned(spark, data_dir, "posts"))


WORD_CENTRALITY_SQL = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, count / sum(count) OVER (PARTITION BY word) AS share
    FROM (SELECT unnest([w1, w2]) AS word, unnest([w2, w1]) AS target, count
          FROM ({PAIR_SCORES_SQL}))
), steps AS (
    SELECT 0 AS step, word, 1 / count(*) OVER () AS even, even AS score FROM edges GROUP BY word
    UNION ALL
    SELECT step + 1, target, even, 0.15 * even + 0.85 * sum(score * share)
    FROM steps JOIN edges USING (word) WHERE step < 20 GROUP BY step, target, even)
SELECT word, score FROM steps WHERE step = 20"""


def word_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each word to a community (a job theme) in the word co-occurrence graph."""
    return word_graph.word_communities(load_repartitioned(spark, data_dir, "posts"))


def top_words_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words (such as skills) in each job's adverts, ranked by TF-IDF."""
    return trends.top_words_per_job(load_repartitioned(spark, data_dir, "posts"))


TOP_WORDS_PER_JOB_SQL = f"""
WITH jobs AS (SELECT tid, unnest({sql.DISTINCT_JOBS}) AS job FROM posts), scored AS (
    SELECT job, word, count(*) AS count,
        count(*) * ln((SELECT count(*) FROM posts) / max(overall.count)) AS score
    FROM jobs JOIN ({POST_WORDS_SQL}) USING (tid)
        JOIN {sql.word_counts("posts")} overall USING (word)
    GROUP BY job, word)
SELECT job, {sql.row_number("round(score, 6) DESC, word", "job")} AS rank, word, count, score
FROM scored QUALIFY rank <= 20"""


def top_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most shared URLs per day, with their distinct author counts."""
    return trends.top_urls_per_day(load(spark, data_dir, "posts"))


TOP_URLS_PER_DAY_SQL = f"""
SELECT day, {sql.row_number("count(*) DESC, url", "day")} AS rank, url, count(*) AS count,
    count(DISTINCT user_name) AS authors
FROM (SELECT {sql.utc_date("created_at")} AS day, unnest({sql.URLS}) AS url, user_name FROM posts)
WHERE day IS NOT NULL GROUP BY day, url QUALIFY rank <= 50"""


def rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing words per 20-hour period, relative to the previous period."""
    return trends.rising_words(load_repartitioned(spark, data_dir, "posts"))


RISING_WORDS_SQL = f"""
WITH dated AS (SELECT {sql.period_end("created_at")} AS period_end, text FROM posts), counts AS (
    SELECT period_end, word, count(*) AS count
    FROM (SELECT period_end, unnest({sql.WORDS}) AS word FROM dated) GROUP BY ALL
), compared AS (
    SELECT c.*, coalesce(p.count, 0) AS previous, (c.count + 1) / (previous + 1) AS growth
    FROM counts c LEFT JOIN counts p
        ON p.word = c.word AND p.period_end = c.period_end - INTERVAL 20 HOURS
    WHERE c.period_end - INTERVAL 20 HOURS IN (SELECT period_end FROM dated))
SELECT period_end, {sql.row_number("growth DESC, count DESC, word", "period_end")} AS rank,
    word, count, previous, growth
FROM compared WHERE count > previous QUALIFY rank <= 20"""


def publish_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top words, URLs and pairs of the last 20 hours to three timestamped tables."""
    tables = stores.trend_tables(spark, new_scratch_path(spark, "trends"))
    return trend_jobs.publish_trends(load(spark, data_dir, "posts"), tables, RUN_TIME)


PUBLISH_TRENDS_SQL = f"""
WITH recent AS {sql.RECENT_POSTS}
SELECT *, {sql.RUN_TS} AS ts FROM (
    SELECT 'pair' AS kind, {_PAIR_RANK_SQL} AS rank, w1 AS item, w2 AS item2, count,
        log_weight AS score
    FROM {sql.pair_scores("recent")}
    UNION ALL
    SELECT 'word', {sql.row_number("count DESC, word")}, word, NULL, count,
        count / (SELECT count(*) FROM recent)
    FROM {sql.word_counts("recent")}
    UNION ALL
    SELECT 'url', {sql.row_number("count DESC, url")}, url, NULL, count, NULL
    FROM {sql.url_counts("recent")}
) WHERE rank <= 50"""


def export_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export word counts for the root scope's posts as text files and read them back."""
    export = TextExport(spark, new_scratch_path(spark, "word-export"))
    word_counts.export_word_counts(load_repartitioned(spark, data_dir, "posts"), export)
    return word_counts.read_export(export)


EXPORT_WORD_COUNTS_SQL = f"""
WITH scoped AS (FROM posts WHERE namespace = '' AND ancestor = 'root')
FROM {sql.word_counts("scoped")}"""


def import_and_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the documents as text files, one record per line, and export their word counts."""
    base_dir = new_scratch_path(spark, "line-import")
    documents_df = load_repartitioned(spark, data_dir, "documents")
    documents_df.select("text").dropna().write.text(f"{base_dir}/files")

    line_store = stores.line_store(spark, f"{base_dir}/records")
    export = TextExport(spark, f"{base_dir}/counts")
    word_counts.import_lines(f"{base_dir}/files", line_store)
    word_counts.export_word_counts(
        line_store.read(stores.scope_filter(ROOT_SCOPE)), export
    )
    return word_counts.read_export(export)


IMPORT_AND_COUNT_LINES_SQL = rf"""
WITH lines AS (SELECT unnest(string_split_regex(text, '\r\n|\r|\n')) AS text FROM documents)
FROM {sql.word_counts("lines")}"""


def update_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored word counts before and after merging in the deliveries."""
    posts_df = load_repartitioned(spark, data_dir, "posts")
    count_store = stores.word_count_store(spark, new_scratch_path(spark, "word-counts"))
    count_store.overwrite(trends.word_counts(posts_df))
    old_counts_df = count_store.read().toDF("word", "old_count")
    word_counts.update_word_counts(
        count_store, posts_df, load_deliveries(spark, data_dir), Batch("polls", 1)
    )
    return old_counts_df.join(
        count_store.read().toDF("word", "new_count"), "word", "full"
    ).fillna(0)


UPDATE_WORD_COUNTS_SQL = f"""
SELECT word, coalesce(a.count, 0) AS old_count, coalesce(b.count, 0) AS new_count
FROM {sql.word_counts("posts")} a
    FULL JOIN {sql.word_counts(sql.upserted(sql.DELIVERIES))} b USING (word)"""
