"""Word and URL statistics for posts. Each word is counted once per post."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    explode_outer,
    lag,
    lit,
    ln,
    when,
)

from jobsift.functions.lists import lowercase_elements
from jobsift.functions.text import extract_distinct_jobs, extract_distinct_words
from jobsift.functions.times import add_hours, period_end, to_utc_date
from jobsift.operators.joins import lookup_join
from jobsift.operators.ranking import top_k, top_k_per_group
from jobsift.sources.scratch import stage_to_parquet
from jobsift.vocabulary import FULL_VOCABULARY, PERIOD_HOURS, Vocabulary

SCORE_DECIMALS = 6


def score_desc(column: str) -> Column:
    """Sort by score descending, rounding so that floating-point error does not break ties."""
    return F.round(column, SCORE_DECIMALS).desc()


def post_words(posts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per post and distinct ``word``, along with ``keep_cols``."""
    return posts.select(
        *keep_cols, explode(extract_distinct_words("text")).alias("word")
    )


def explode_urls(posts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per URL occurrence as a lowercase ``url``, along with ``keep_cols``."""
    return posts.select(*keep_cols, explode(lowercase_elements("urls")).alias("url"))


def word_counts(posts: DataFrame) -> DataFrame:
    """Count the posts containing each word."""
    return post_words(posts).groupBy("word").count()


def word_shares(posts: DataFrame) -> DataFrame:
    """Return ``word_counts`` with ``percent``, the fraction of all posts containing the word.

    The denominator includes posts with no words.
    """
    return word_counts(posts).withColumn("percent", col("count") / _row_count(posts))


def word_count_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Compute the net change in each word's ``count`` from added and removed posts."""
    signed = added.select("text", lit(1).alias("sign")).unionByName(
        removed.select("text", lit(-1).alias("sign"))
    )
    deltas = (
        post_words(signed, "sign").groupBy("word").agg(F.sum("sign").alias("count"))
    )
    return deltas.filter(col("count") != 0)


def url_counts(posts: DataFrame) -> DataFrame:
    """Count the occurrences of each URL, including duplicates within a post."""
    return explode_urls(posts).groupBy("url").count()


def top_words(posts: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most frequent words, ranked."""
    return top_k(word_shares(posts), [desc("count"), "word"], k)


def top_urls(posts: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most shared URLs, ranked."""
    return top_k(url_counts(posts), [desc("count"), "url"], k)


def top_urls_per_day(posts: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most shared URLs per UTC day, with their distinct author counts."""
    dated_posts = posts.filter(col("created_at").isNotNull())
    daily_counts = (
        explode_urls(dated_posts, to_utc_date("created_at").alias("day"), "user_name")
        .groupBy("day", "url")
        .agg(count("*").alias("count"), count_distinct("user_name").alias("authors"))
    )
    ranked = top_k_per_group(daily_counts, ["day"], [desc("count"), "url"], k)
    return ranked.select("day", "rank", "url", "count", "authors")


def top_words_per_job(
    posts: DataFrame, k: int = 20, vocabulary: Vocabulary = FULL_VOCABULARY
) -> DataFrame:
    """Return the ``k`` most distinctive words in each job's posts, ranked by TF-IDF."""
    # Add the sentinel job '' to every post to compute the overall counts in the same pass.
    jobs = array_append(extract_distinct_jobs("text", vocabulary), "")
    words = post_words(posts.withColumn("jobs", jobs), "jobs")
    counts = stage_to_parquet(
        words.withColumn("job", explode_outer("jobs")).groupBy("job", "word").count()
    )
    overall_counts = counts.filter(col("job") == "").select(
        "word", col("count").alias("overall")
    )
    scored = (
        counts.filter(col("job") != "")
        .join(overall_counts, "word")
        .withColumn("score", col("count") * ln(_row_count(posts) / col("overall")))
    )
    ranked = top_k_per_group(scored, ["job"], [score_desc("score"), "word"], k)
    return ranked.select("job", "rank", "word", "count", "score")


def rising_words(posts: DataFrame, k: int = 20, hours: int = PERIOD_HOURS) -> DataFrame:
    """Rank words by period-over-period growth, skipping periods that follow an empty period."""
    dated_posts = posts.filter(col("created_at").isNotNull()).withColumn(
        "period_end", period_end("created_at", hours)
    )
    counts = post_words(dated_posts, "period_end").groupBy("word", "period_end").count()

    # Aggregation leaves at most one row per word and period, so frequent words cause no skew.
    word_window = Window.partitionBy("word").orderBy("period_end")
    is_consecutive = lag("period_end").over(word_window) == add_hours(
        "period_end", -hours
    )
    with_previous = counts.withColumn(
        "previous", when(is_consecutive, lag("count").over(word_window)).otherwise(0)
    )
    comparable_periods = stage_to_parquet(
        dated_posts.select(
            add_hours("period_end", hours).alias("period_end")
        ).distinct()
    )
    rising = (
        lookup_join(
            with_previous,
            comparable_periods,
            ["period_end"],
            spread_by="word",
            how="left_semi",
        )
        .filter(col("count") > col("previous"))
        .withColumn("growth", (col("count") + 1) / (col("previous") + 1))
    )
    ranked = top_k_per_group(
        rising, ["period_end"], [desc("growth"), desc("count"), "word"], k
    )
    return ranked.select("period_end", "rank", "word", "count", "previous", "growth")


def period_counts(
    posts: DataFrame, hours: int = PERIOD_HOURS, allowed_delay_hours: float = 1
) -> DataFrame:
    """Count words and URLs per period, excluding posts stored after its end plus the delay."""
    deadline = add_hours(period_end("created_at", hours), allowed_delay_hours)
    on_time_posts = posts.filter(col("stored_at") <= deadline)
    return period_count_deltas(on_time_posts.withColumn("sign", lit(1)), hours)


def period_count_deltas(changes: DataFrame, hours: int = PERIOD_HOURS) -> DataFrame:
    """Compute net count changes per period from added (``sign`` 1) and removed (-1) posts."""
    dated_changes = changes.filter(col("created_at").isNotNull())
    items_by_kind = create_map(
        lit("word"),
        extract_distinct_words("text"),
        lit("url"),
        lowercase_elements("urls"),
    )
    return (
        dated_changes.withColumn("period_end", period_end("created_at", hours))
        .select("period_end", "sign", explode(items_by_kind).alias("kind", "items"))
        .select("period_end", "sign", "kind", explode("items").alias("item"))
        .groupBy("period_end", "kind", "item")
        .agg(F.sum("sign").alias("count"))
        .filter(col("count") != 0)
    )


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
