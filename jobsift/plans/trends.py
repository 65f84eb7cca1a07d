"""Publish the top words, URLs and word pairs for a run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from jobsift.functions.times import as_utc
from jobsift.operators.ranking import top_k
from jobsift.operators.selection import filter_recent
from jobsift.operators.trends import score_desc, top_urls
from jobsift.operators.word_pairs import WordPairStats
from jobsift.sources.stores import TrendTables
from jobsift.vocabulary import PERIOD_HOURS


def publish_trends(
    posts: DataFrame,
    tables: TrendTables,
    run_time: str | datetime,
    hours: float = PERIOD_HOURS,
    k: int = 50,
) -> DataFrame:
    """Write the top ``k`` words, URLs and pairs of the last ``hours`` with the run timestamp.

    A rerun overwrites only rows with the same timestamp. Returns the stored rows as a single
    DataFrame, ranked within each kind.
    """
    run_ts = lit(as_utc(run_time))
    run_filter = col("ts") == run_ts
    recent_posts = filter_recent(posts, run_time, hours)
    pair_stats = WordPairStats(recent_posts)
    words = top_k(pair_stats.word_counts, [desc("count"), "word"], k).withColumn(
        "percent", col("count") / pair_stats.total_posts
    )
    for table, df in zip(tables, (words, top_urls(recent_posts, k), pair_stats.top(k))):
        table.replace(df.withColumn("ts", run_ts), run_filter)
    return _union_ranked_trends(
        *(table.read(run_filter) for table in tables), pair_stats.total_posts, k
    )


def _union_ranked_trends(
    words: DataFrame, urls: DataFrame, pairs: DataFrame, total_posts: int, k: int
) -> DataFrame:
    words = words.withColumn(
        "count", F.round(col("percent") * total_posts).cast("bigint")
    )
    words = top_k(words, [desc("count"), "word"], k).withColumn("kind", lit("word"))
    urls = top_k(urls, [desc("count"), "url"], k).withColumn("kind", lit("url"))
    pairs = top_k(pairs, [score_desc("log_weight"), "w1", "w2"], k).withColumn(
        "kind", lit("pair")
    )
    return (
        pairs.withColumnsRenamed({"w1": "item", "w2": "item2", "log_weight": "score"})
        .unionByName(
            words.withColumnsRenamed({"word": "item", "percent": "score"}),
            allowMissingColumns=True,
        )
        .unionByName(urls.withColumnRenamed("url", "item"), allowMissingColumns=True)
        .select("kind", "rank", "item", "item2", "count", "score", "ts")
    )
