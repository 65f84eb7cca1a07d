"""Approximate aggregations using sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    transform,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from jobsift.functions.times import to_utc_date
from jobsift.operators.trends import post_words

# 2^14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of estimated quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_sketches(deliveries: DataFrame) -> DataFrame:
    """Return the row count and mergeable HLL sketches of ``ids`` and ``authors`` per UTC fetch date."""
    return deliveries.groupBy(to_utc_date("fetched_at").alias("day")).agg(
        count("*").alias("fetched"),
        hll_sketch_agg("tid", _HLL_LG_CONFIG_K).alias("ids"),
        hll_sketch_agg(_author_hash(), _HLL_LG_CONFIG_K).alias("authors"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids and authors from ``build_daily_sketches``, per day and overall (``all``)."""
    daily = sketches.withColumn("period", col("day").cast("string")).drop("day")
    overall = sketches.agg(
        lit("all").alias("period"),
        zeroifnull(F.sum("fetched")).alias("fetched"),
        hll_union_agg("ids").alias("ids"),
        hll_union_agg("authors").alias("authors"),
    )
    return daily.unionByName(overall).select(
        "period",
        "fetched",
        hll_sketch_estimate("ids").alias("distinct_ids"),
        hll_sketch_estimate("authors").alias("distinct_authors"),
    )


def estimate_authors_per_word(posts: DataFrame) -> DataFrame:
    """Return each word's exact post count and approximate distinct author count.

    Most words have few authors, so their sketches stay in the compact list representation.
    """
    authors = hll_sketch_estimate(hll_sketch_agg("author", _HLL_LG_CONFIG_K))
    return (
        post_words(posts.withColumn("author", _author_hash()), "author")
        .groupBy("word")
        .agg(count("*").alias("posts"), authors.alias("authors"))
    )


def estimate_delay_percentiles(posts: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from creation to storage, in seconds, per UTC storage date."""
    delay = unix_seconds("stored_at") - unix_seconds("created_at")
    quantiles = percentile_approx(delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    daily = (
        posts.filter(col("created_at").isNotNull())
        .groupBy(to_utc_date("stored_at").alias("day"))
        .agg(count("*").alias("posts"), quantiles.alias("quantiles"))
    )
    quantile_columns = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return daily.select("day", "posts", *quantile_columns)


def update_frequent_items(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge exact ``item, count`` rows into a one-row summary of at most ``capacity`` counters.

    This is the mergeable Misra-Gries summary (Agarwal et al., 2012): add the counts, then decrement
    all by the (capacity + 1)-th largest. ``slack`` is the sum of those decrements. It bounds the
    undercount of any item and never exceeds ``total / (capacity + 1)``. ``summary`` may be empty.
    """
    top_counters = (
        summary.select(inline("counters"))
        .unionByName(counts)
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "item")
        .limit(capacity + 1)
        .agg(
            collect_list(struct("item", "count")).alias("counters"),
            when(count("*") > capacity, F.min("count")).otherwise(0).alias("cut"),
        )
    )
    decremented = transform(
        "counters", lambda c: c.withField("count", c["count"] - col("cut"))
    )
    return top_counters.select(
        (_scalar_sum(summary, "total") + _scalar_sum(counts, "count")).alias("total"),
        (_scalar_sum(summary, "slack") + col("cut")).alias("slack"),
        F.filter(decremented, lambda counter: counter["count"] > 0).alias("counters"),
    )


def get_frequent_items(summary: DataFrame, min_share: float) -> DataFrame:
    """Return the items that may reach ``min_share`` of the total, with lower bounds on their counts.

    There are no false negatives as long as ``min_share`` is at least ``1 / capacity``.
    """
    counters = summary.select("total", "slack", inline("counters"))
    is_candidate = col("count") + col("slack") >= min_share * col("total")
    return counters.filter(is_candidate).select("item", "count")


def _author_hash() -> Column:
    # Hash because the sketch skips empty strings; check for null because xxhash64(null) is not null.
    return when(col("user_name").isNotNull(), xxhash64("user_name"))


def _scalar_sum(df: DataFrame, column: str) -> Column:
    return df.agg(zeroifnull(F.sum(column))).scalar()
