"""Job market analytics queries for demand, employers and campaigns."""

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import aliases, market, reposts
from jobsift.queries import sql
from jobsift.queries.inputs import load_enriched_listings
from jobsift.sources.dataset import load, load_repartitioned

_LINKS_SQL = f"""(
SELECT tid, user_name, created_at, unnest({sql.distinct_lowercase("urls")}) AS url FROM posts)"""


def job_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per job, location and day, with a rolling seven-day total."""
    return market.job_demand_daily(load_repartitioned(spark, data_dir, "posts"))


JOB_DEMAND_DAILY_SQL = f"""
SELECT job, location, day, count(*) AS posts, count(DISTINCT user_name) AS authors,
    (sum(count(*)) OVER (
        PARTITION BY job, location ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING
    ))::BIGINT AS posts_7d
FROM (SELECT *, {sql.utc_date("created_at")} AS day FROM {sql.ADVERTS}) GROUP BY job, location, day"""


def top_companies_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies in each location by number of job posts."""
    return market.top_companies_per_location(load_enriched_listings(spark, data_dir))


TOP_COMPANIES_PER_LOCATION_SQL = f"""
WITH companies AS (
    SELECT {sql.normalize("location")} AS place, company_name, count(DISTINCT tid) AS posts
    FROM {sql.ENRICHED_LISTINGS} WHERE job_list <> '' AND company_name <> '' AND place <> '' GROUP BY ALL)
SELECT place AS location, {sql.row_number("posts DESC, company_name", "place")} AS rank, company_name,
    posts, posts / sum(posts) OVER (PARTITION BY place) AS share
FROM companies QUALIFY rank <= 10"""


def author_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each author's most-mentioned organisation to distinguish companies from job boards."""
    posts_df = load(spark, data_dir, "posts")
    annotations_df = load(spark, data_dir, "annotations")
    return market.author_companies(posts_df, annotations_df)


AUTHOR_COMPANIES_SQL = f"""
WITH named AS (
    SELECT user_name, nullif({sql.last_entity("ORGANIZATION")}, '') AS org
    FROM posts LEFT JOIN annotations USING (tid) WHERE user_name <> ''
), favourite AS (
    SELECT user_name, org AS company, count(*) AS n FROM named WHERE org IS NOT NULL
    GROUP BY user_name, org QUALIFY {sql.row_number("count(*) DESC, org", "user_name")} = 1)
SELECT user_name, count(*) AS posts, count(org) AS named, count(DISTINCT org) AS organisations,
    company, n / count(org) AS share
FROM named LEFT JOIN favourite USING (user_name) GROUP BY user_name, company, n"""


def link_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each URL's posts into campaigns to measure how long it was promoted."""
    return market.link_campaigns(load(spark, data_dir, "posts"))


LINK_CAMPAIGNS_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (
        PARTITION BY url ORDER BY created_at) AS gap
    FROM {_LINKS_SQL} WHERE created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 20 * {sql.MICROS_PER_HOUR}) OVER (
        PARTITION BY url ORDER BY created_at) AS campaign
    FROM gaps)
SELECT url, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS posts,
    count(DISTINCT user_name) AS authors
FROM numbered GROUP BY url, campaign"""


def advert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts into adverts (connected components by shared URL) across reposts and mirrors."""
    return market.advert_groups(load(spark, data_dir, "posts"))


ADVERT_GROUPS_SQL = f"""
WITH RECURSIVE links AS {_LINKS_SQL},
edges AS (SELECT DISTINCT a.url, b.url AS neighbour FROM links a JOIN links b USING (tid)),
reached AS (
    SELECT url, min(tid) AS origin FROM links GROUP BY url
    UNION SELECT neighbour, origin FROM reached JOIN edges USING (url)
), grouped AS (
    SELECT tid, coalesce(min(origin), tid) AS group_id
    FROM posts LEFT JOIN links USING (tid)
        LEFT JOIN (SELECT url, min(origin) AS origin FROM reached GROUP BY url) USING (url)
    GROUP BY tid)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped"""


def company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve name variants and accounts to a canonical company so that rankings count it once."""
    listings_df = load(spark, data_dir, "listings")
    annotations_df = load(spark, data_dir, "annotations")
    return aliases.company_aliases(listings_df, annotations_df)


COMPANY_ALIASES_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT tid, nullif(company_name, '') AS account,
        nullif({sql.last_entity("ORGANIZATION")}, '') AS spelling
    FROM listings LEFT JOIN annotations USING (tid)
), names AS MATERIALIZED (
    SELECT name, {sql.tokens("name")} AS form, count(DISTINCT tid) AS posts
    FROM (SELECT spelling AS name, tid FROM uses UNION ALL SELECT account, NULL FROM uses)
    WHERE name IS NOT NULL GROUP BY name
), links AS MATERIALIZED (
    SELECT a.name AS x, b.name AS y FROM names a JOIN names b USING (form) WHERE len(form) > 0
    UNION ALL
    SELECT a.name, min(b.name) FROM names a JOIN names b ON list_contains(b.form, a.form[1])
    WHERE a.posts > 0 AND b.posts > 0 AND len(a.form) = 1 AND len(b.form) > 1
    GROUP BY a.name HAVING count(DISTINCT b.form) = 1
    UNION ALL
    SELECT account, min(spelling) FROM uses JOIN names ON name = spelling GROUP BY account, form
    QUALIFY len(form) > 0 AND count(*) >= 3
        AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY account)
), reached AS (
    SELECT name, name AS other FROM names
    UNION SELECT name, y FROM reached JOIN (FROM links UNION SELECT y, x FROM links) ON x = other
), grouped AS (
    SELECT r.name, first(other ORDER BY posts DESC, other) AS company
    FROM reached r JOIN names n ON n.name = other GROUP BY r.name)
SELECT name, company, (
    SELECT count(DISTINCT tid) FROM uses JOIN grouped m ON m.name = coalesce(spelling, account)
    WHERE m.company = g.company) AS company_posts
FROM grouped g"""


def trace_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each repost's parent and origin to attribute an advert to its original author."""
    return reposts.trace_reposts(load(spark, data_dir, "posts"))


TRACE_REPOSTS_SQL = """
WITH RECURSIVE reposts AS (
    SELECT tid, unnest(regexp_extract(text, '(?s)^RT @([A-Za-z0-9_]+): (.*)', ['author', 'said']))
    FROM posts WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+: ')
), parents AS MATERIALIZED (
    SELECT r.tid, max(p.tid) AS parent_tid, author
    FROM reposts r JOIN posts p ON p.user_name = author AND p.tid < r.tid
    WHERE p.text = said OR (said LIKE '%…' AND starts_with(p.text, left(said, length(said) - 1)))
    GROUP BY r.tid, author
), walk AS (
    SELECT tid, parent_tid, parent_tid AS reached, author, 1 AS hops FROM parents
    UNION ALL
    SELECT w.tid, w.parent_tid, p.parent_tid, p.author, hops + 1
    FROM walk w JOIN parents p ON p.tid = reached)
SELECT tid, max(parent_tid) AS parent_tid, min(reached) AS origin_tid,
    arg_max(w.author, hops) AS origin_author, coalesce(max(hops), 0) AS hops
FROM reposts LEFT JOIN walk w USING (tid) GROUP BY tid"""
