"""Extract job listings from posts. Only the repair operations shuffle rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    min_by,
    posexplode_outer,
    split,
    struct,
    substring,
    unix_micros,
    when,
)

from jobsift.functions import text
from jobsift.functions.lists import join_list, lowercase_elements, split_list
from jobsift.functions.times import period_end
from jobsift.scope import ROOT_SCOPE, Scope
from jobsift.vocabulary import BASIC_VOCABULARY, FULL_VOCABULARY, Vocabulary


def listing_key(scope: Scope, run_ts: Column) -> Column:
    """Return the deterministic listing key for a post and run, which is stable across reruns."""
    return scope.record_key("listings", col("tid"), unix_micros(run_ts))


def post_location(vocabulary: Vocabulary = FULL_VOCABULARY) -> Column:
    """Return the post's geotag, falling back to the first city in its text, then the default.

    A post without text keeps its geotag unchanged, even if it is null or blank.
    """
    fallback = coalesce(
        text.extract_first_city("text", vocabulary), lit(vocabulary.default_location)
    )
    return when(text.is_empty("text") | ~text.is_blank("city"), col("city")).otherwise(
        fallback
    )


def resolve_locations(
    posts: DataFrame, vocabulary: Vocabulary = FULL_VOCABULARY
) -> DataFrame:
    """Return each post's ``location`` and its ``source``: no_text, geotag, text or default."""
    source = (
        when(text.is_empty("text"), "no_text")
        .when(~text.is_blank("city"), "geotag")
        .when(
            col("text").rlike(text.build_alternation_regex(vocabulary.cities)), "text"
        )
        .otherwise("default")
    )
    return posts.select(
        "tid", post_location(vocabulary).alias("location"), source.alias("source")
    )


def job_term_matches(
    posts: DataFrame, vocabulary: Vocabulary = FULL_VOCABULARY
) -> DataFrame:
    """Return one row per job term match, flagging matches inside a longer word."""
    segments = posts.select(
        "tid",
        text.job_terms("text", vocabulary).alias("terms"),
        split("text", text.build_alternation_regex(vocabulary.jobs)).alias("gaps"),
    )
    matches = segments.select("*", posexplode_outer("terms").alias("index", "term"))
    index = col("index")
    # The gap between adjacent terms is empty, so the adjacent character comes from the other term.
    before = concat_ws("", get("terms", index - 1), get("gaps", index))
    after = concat_ws("", get("gaps", index + 1), get("terms", index + 1))
    adjacent_chars = concat(substring(before, -1, 1), substring(after, 1, 1))
    return matches.filter(index.isNotNull()).select(
        "tid",
        (index + 1).alias("match_no"),
        "term",
        text.fold("term").alias("job"),
        adjacent_chars.rlike("[A-Za-z]").alias("inside_word"),
    )


def derived_columns(
    vocabulary: Vocabulary = FULL_VOCABULARY, scope: Scope = ROOT_SCOPE
) -> dict[str, Column]:
    """Return the expressions for a listing's derived columns, in dependency order."""
    return {
        "listing_id": listing_key(scope, col("run_ts")),
        "job_terms": text.job_terms("text", vocabulary),
        "job_list": join_list("job_terms"),
        "job_url": join_list("job_urls"),
    }


def extract_listings(
    posts: DataFrame,
    run_ts: Column,
    vocabulary: Vocabulary = FULL_VOCABULARY,
    scope: Scope = ROOT_SCOPE,
) -> DataFrame:
    """Extract exactly one listing per post, using the author as the company.

    Posts without text or job terms are included.
    """
    listings = scope.stamp(posts).withColumns(
        {"job_urls": lowercase_elements("urls"), "run_ts": run_ts}
    )
    for name, expr in derived_columns(vocabulary, scope).items():
        listings = listings.withColumn(name, expr)
    return listings.select(
        "listing_id",
        "tid",
        text.null_to_empty("text").alias("text"),
        "job_terms",
        "job_list",
        text.null_to_empty("user_name").alias("company_name"),
        post_location(vocabulary).alias("location"),
        "job_urls",
        "job_url",
        col("created_at").alias("posted_at"),
        "run_ts",
        "namespace",
        "ancestor",
    )


def extract_by_period(
    posts: DataFrame,
    vocabulary: Vocabulary = FULL_VOCABULARY,
    scope: Scope = ROOT_SCOPE,
) -> DataFrame:
    """Extract a listing per timestamped post, with ``run_ts`` at the end of its event-time period.

    Unlike a processing-time lookback, this neither misses late posts nor processes a post twice.
    """
    dated_posts = posts.filter(col("created_at").isNotNull())
    return extract_listings(dated_posts, period_end("created_at"), vocabulary, scope)


def extract_basic_listings(
    posts: DataFrame,
    vocabulary: Vocabulary = BASIC_VOCABULARY,
    scope: Scope = ROOT_SCOPE,
) -> DataFrame:
    """Extract one listing per post from its text, ignoring the geotag, URL list and timestamp."""
    location = coalesce(
        text.extract_first_city("text", vocabulary), lit(vocabulary.default_location)
    )
    listings = posts.select(
        scope.record_key("basic_listings", col("tid")).alias("listing_id"),
        "tid",
        text.null_to_empty("text").alias("text"),
        text.job_terms("text", vocabulary).alias("job_terms"),
        text.null_to_empty("user_name").alias("company_name"),
        location.alias("location"),
        text.extract_first_url("text").alias("job_url"),
    )
    return scope.stamp(listings)


def extract_job_adverts(
    posts: DataFrame, vocabulary: Vocabulary = FULL_VOCABULARY
) -> DataFrame:
    """Return one row per timestamped post and distinct ``job``, with a case-folded ``location``."""
    dated_posts = posts.filter(col("created_at").isNotNull())
    jobs = dated_posts.withColumn(
        "job", explode(text.extract_distinct_jobs("text", vocabulary))
    )
    return jobs.withColumn("location", text.fold(post_location(vocabulary)))


def quality_metrics(vocabulary: Vocabulary = BASIC_VOCABULARY) -> list[Column]:
    """Return aggregates counting all posts, empty posts, and non-empty posts with no job or URL."""
    is_empty = text.is_empty("text")
    return [
        count("*").alias("posts"),
        count_if(is_empty).alias("empty_tweets"),
        count_if(~is_empty & ~text.has_job_term("text", vocabulary)).alias("no_job"),
        count_if(~is_empty & (text.extract_first_url("text") == "")).alias("no_url"),
    ]


def compute_quality_counters(
    posts: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Compute ``quality_metrics`` for each named vocabulary in a single scan."""
    metric_structs = [
        struct(lit(name).alias("vocabulary"), *quality_metrics(vocabulary))
        for name, vocabulary in vocabularies.items()
    ]
    return posts.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def restore_list_columns(listings: DataFrame) -> DataFrame:
    """Rebuild ``job_terms`` and ``job_urls`` from their delimited string columns, if missing."""
    source_columns = {"job_terms": "job_list", "job_urls": "job_url"}
    missing_columns = [name for name in source_columns if name not in listings.columns]
    return listings.withColumns(
        {name: split_list(source_columns[name]) for name in missing_columns}
    )


def deduplicate_listings(listings: DataFrame, scope: Scope = ROOT_SCOPE) -> DataFrame:
    """Deduplicate listings from reruns to one row per post and run, with a deterministic key.

    Keeps the row with the smallest ``listing_id`` and preserves that ID as ``old_id``.
    """
    value_struct = struct(*listings.drop("tid", "run_ts").columns)
    grouped = listings.groupBy("tid", "run_ts").agg(
        min_by(value_struct, "listing_id").alias("first"), count("*").alias("copies")
    )
    deduplicated = grouped.select(
        "tid", "run_ts", "copies", "first.*"
    ).withColumnRenamed("listing_id", "old_id")
    rekeyed = deduplicated.withColumn("listing_id", listing_key(scope, col("run_ts")))
    return scope.stamp(restore_list_columns(rekeyed))


def diff_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two sets of listings, each unique on ``tid``.

    Returns the listings that differ, with ``change`` set to insert, update or delete. Inserts and
    updates contain the new values; deletes contain the old values.
    """
    value_struct = struct(*new.drop("tid").columns)
    before, after = col("before"), col("after")
    joined = old.select("tid", value_struct.alias("before")).join(
        new.select("tid", value_struct.alias("after")), "tid", "full"
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    is_changed = ~before.dropFields("listing_id").eqNullSafe(
        after.dropFields("listing_id")
    )
    changes = joined.filter(is_changed).select(
        "tid", change_type.alias("change"), coalesce(after, before).alias("listing")
    )
    return changes.select("tid", "change", "listing.*")
