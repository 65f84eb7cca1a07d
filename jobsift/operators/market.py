"""Job market analytics over adverts: demand, employers and campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lit,
    min_by,
    nullif,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from jobsift.functions.entities import ORGANIZATION, reply_entity_name
from jobsift.functions.lists import distinct_lowercase_elements
from jobsift.functions.text import fold
from jobsift.functions.times import add_hours, period_end, to_utc_date
from jobsift.operators.components import connected_components
from jobsift.operators.extraction import extract_job_adverts
from jobsift.operators.joins import lookup_join
from jobsift.operators.ranking import top_k_per_group
from jobsift.sources.scratch import stage_to_parquet
from jobsift.vocabulary import FULL_VOCABULARY, PERIOD_HOURS, Vocabulary

_DAYS_PER_WEEK = 7


def job_demand_daily(
    posts: DataFrame, vocabulary: Vocabulary = FULL_VOCABULARY
) -> DataFrame:
    """Count posts and authors per job, location and UTC day, with a rolling 7-day post count."""
    daily_counts = (
        extract_job_adverts(posts, vocabulary)
        .groupBy("job", "location", to_utc_date("created_at").alias("day"))
        .agg(count("*").alias("posts"), count_distinct("user_name").alias("authors"))
    )
    # Window partitions stay small: after aggregation, each job and location has one row per day.
    rolling_window = (
        Window.partitionBy("job", "location")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - _DAYS_PER_WEEK, Window.currentRow)
    )
    return daily_counts.withColumn("posts_7d", F.sum("posts").over(rolling_window))


def top_companies_per_location(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` companies by job posts per case-folded location, with their share."""
    adverts = listings.withColumn("location", fold("location")).filter(
        (col("job_list") != "") & (col("company_name") != "") & (col("location") != "")
    )
    company_counts = adverts.groupBy("location", "company_name").agg(
        count_distinct("tid").alias("posts")
    )
    totals = company_counts.groupBy("location").agg(F.sum("posts").alias("total"))
    ranked = top_k_per_group(
        company_counts, ["location"], [desc("posts"), "company_name"], k
    )
    share = (col("posts") / col("total")).alias("share")
    return ranked.join(totals, "location").select(
        "location", "rank", "company_name", "posts", share
    )


def author_companies(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each author's most mentioned organisation and its share of the author's mentions.

    A company's own account has a share near 1, while a job board mentions many organisations.
    """
    post_authors = posts.filter(col("user_name") != "").select("tid", "user_name")
    mentions = replies.select(
        "tid", nullif(reply_entity_name(ORGANIZATION), lit("")).alias("company")
    )
    counts = (
        post_authors.join(mentions, "tid", "left")
        .groupBy("user_name", "company")
        .count()
    )

    mention_count = when(col("company").isNotNull(), col("count"))
    sort_key = when(col("company").isNotNull(), struct(-col("count"), "company"))
    return counts.groupBy("user_name").agg(
        F.sum("count").alias("posts"),
        zeroifnull(F.sum(mention_count)).alias("named"),
        count("company").alias("organisations"),
        min_by("company", sort_key).alias("company"),
        (F.max(mention_count) / F.sum(mention_count)).alias("share"),
    )


def link_campaigns(posts: DataFrame, gap_hours: int = PERIOD_HOURS) -> DataFrame:
    """Sessionize each link's posts into campaigns, splitting on gaps longer than ``gap_hours``.

    Posts within one period of that length always share a campaign, so each link is pre-aggregated
    to one row per period and only those rows are sorted.
    """
    post_links = _explode_post_links(
        posts.filter(col("created_at").isNotNull())
    ).withColumn("period", period_end("created_at", gap_hours))
    periods = post_links.groupBy("url", "period").agg(
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
        count("*").alias("rows"),
    )
    url_window = Window.partitionBy("url").orderBy("period")
    is_within_gap = col("first") <= add_hours(lag("last").over(url_window), gap_hours)
    with_starts = periods.withColumn(
        "start", when(~is_within_gap.eqNullSafe(True), col("first"))
    )
    started_at = F.max("start").over(url_window).alias("started_at")
    campaigns = stage_to_parquet(
        with_starts.select("url", "period", "rows", started_at)
    )
    return (
        lookup_join(
            post_links, campaigns, ["url", "period"], spread_by="tid", uses="rows"
        )
        .groupBy("url", "started_at")
        .agg(
            F.max("created_at").alias("ended_at"),
            count("*").alias("posts"),
            count_distinct("user_name").alias("authors"),
        )
    )


def advert_groups(posts: DataFrame) -> DataFrame:
    """Group posts transitively connected by shared links, using the minimum ``tid`` as group ID.

    Each link is represented by its first post (the anchor), so a hot link adds one row per post
    rather than per pair. Only posts with multiple links connect anchors, keeping the graph small.
    """
    links = _explode_post_links(posts).select("tid", "url")
    link_anchors = links.groupBy("url").agg(
        F.min("tid").alias("anchor"), count("*").alias("rows")
    )
    post_anchors = stage_to_parquet(
        lookup_join(
            links, stage_to_parquet(link_anchors), ["url"], spread_by="tid", uses="rows"
        )
        .groupBy("tid")
        .agg(F.min("anchor").alias("node"), collect_set("anchor").alias("anchors"))
    )
    components = connected_components(post_anchors.select("node", explode("anchors")))

    post_groups = lookup_join(
        post_anchors, components, ["node"], spread_by="tid", how="left"
    ).select("tid", coalesce("component", "node").alias("group_id"))
    group_sizes = stage_to_parquet(
        post_groups.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    with_sizes = lookup_join(
        post_groups, group_sizes, ["group_id"], spread_by="tid", uses="group_size"
    )
    return (
        posts.select("tid")
        .join(with_sizes, "tid", "left")
        .withColumn("group_id", coalesce("group_id", "tid"))
        .fillna({"group_size": 1})
    )


def _explode_post_links(posts: DataFrame) -> DataFrame:
    return posts.withColumn("url", explode(distinct_lowercase_elements("urls")))
