"""Match and expand the curated job hashtag lexicon. Case-insensitive but accent-sensitive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    explode,
    lower,
    regexp_replace,
    size,
    sort_array,
    trim,
    xxhash64,
)

from jobsift.functions.lists import distinct_lowercase_elements
from jobsift.operators.itemsets import filter_allowed_items
from jobsift.operators.set_graph import shortest_hop_counts
from jobsift.sources.scratch import stage_to_parquet


def get_lexicon_tags(lexicon: DataFrame) -> DataFrame:
    """Return the lexicon's distinct ``tag`` values, trimmed, lowercased and without leading '#'."""
    tag = lower(regexp_replace(trim("entry"), "^#", ""))
    return lexicon.select(tag.alias("tag")).filter(col("tag") != "").distinct()


def match_lexicon(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per post that has a lexicon tag, with its sorted ``matched_tags``."""
    tagged = posts.withColumn("matched_tags", distinct_lowercase_elements("hashtags"))
    matched = filter_allowed_items(tagged, "matched_tags", get_lexicon_tags(lexicon))
    return matched.filter(size("matched_tags") > 0).withColumn(
        "matched_tags", sort_array("matched_tags")
    )


def lexicon_candidates(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return non-lexicon tags with the share of their posts where a lexicon tag co-occurs."""
    tagged = posts.select("tid", distinct_lowercase_elements("hashtags").alias("tags"))
    with_known_tags = filter_allowed_items(
        tagged.withColumn("known", col("tags")), "known", get_lexicon_tags(lexicon)
    )
    return (
        with_known_tags.select(
            "known", explode(array_except("tags", "known")).alias("tag")
        )
        .groupBy("tag")
        .agg(count("*").alias("posts"), count_if(size("known") > 0).alias("together"))
        .filter(col("together") > 0)
        .withColumn("share", col("together") / col("posts"))
    )


def find_reachable_tags(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the tags reachable from the lexicon by co-occurrence, with hop and post counts."""
    tag_sets = stage_to_parquet(
        posts.groupBy(
            sort_array(distinct_lowercase_elements("hashtags")).alias("tags")
        ).count()
    )
    keyed_sets = tag_sets.select(xxhash64("tags"), "tags")
    reachable_tags = shortest_hop_counts(get_lexicon_tags(lexicon), keyed_sets).toDF(
        "tag", "hops"
    )
    post_counts = (
        tag_sets.select(explode("tags").alias("tag"), "count")
        .groupBy("tag")
        .agg(F.sum("count").alias("posts"))
    )
    return reachable_tags.join(post_counts, "tag", "left").fillna({"posts": 0})
