"""Queries for matching posts against the hashtag lexicon and finding candidate tags to add."""

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import hashtags
from jobsift.queries import sql
from jobsift.sources.dataset import load

_TAGS_SQL = f"""
lexicon AS (
    SELECT DISTINCT lower(regexp_replace(trim(entry, ' '), '^#', '')) AS tag
    FROM hashtag_lexicon WHERE tag <> ''),
tags AS (SELECT tid, unnest({sql.distinct_lowercase("hashtags")}) AS tag FROM posts)"""


def match_hashtag_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that contain at least one lexicon tag."""
    matched_df = hashtags.match_lexicon(*_load_posts_and_lexicon(spark, data_dir))
    return matched_df.select("tid", "text", "matched_tags")


MATCH_HASHTAG_LEXICON_SQL = f"""
WITH {_TAGS_SQL}
SELECT tid, text, list(tag ORDER BY tag) AS matched_tags
FROM posts JOIN tags USING (tid) JOIN lexicon USING (tag) GROUP BY tid, text"""


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags missing from the lexicon and how often they co-occur with lexicon tags."""
    return hashtags.lexicon_candidates(*_load_posts_and_lexicon(spark, data_dir))


LEXICON_CANDIDATES_SQL = f"""
WITH {_TAGS_SQL}, matched AS (SELECT DISTINCT tid FROM tags JOIN lexicon USING (tag))
SELECT tag, count(*) AS posts, count(m.tid) AS together, count(m.tid) / count(*) AS share
FROM tags ANTI JOIN lexicon USING (tag) LEFT JOIN matched m USING (tid)
GROUP BY tag HAVING together > 0"""


def lexicon_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags reachable from the lexicon in the co-occurrence graph, with their hop counts."""
    return hashtags.find_reachable_tags(*_load_posts_and_lexicon(spark, data_dir))


LEXICON_REACH_SQL = f"""
WITH RECURSIVE {_TAGS_SQL},
edges AS (SELECT DISTINCT a.tag, b.tag AS neighbour FROM tags a JOIN tags b USING (tid)),
reached(tag, hops) USING KEY (tag) AS (
    SELECT tag, 0 FROM lexicon
    UNION ALL
    SELECT DISTINCT neighbour, hops + 1 FROM reached JOIN edges USING (tag)
    WHERE neighbour NOT IN (SELECT tag FROM recurring.reached))
SELECT tag, hops, count(tid) AS posts FROM reached LEFT JOIN tags USING (tag) GROUP BY tag, hops"""


def _load_posts_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "posts"), load(spark, data_dir, "hashtag_lexicon")
