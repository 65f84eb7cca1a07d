"""Centrality and community detection on the word co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, max_by, struct

from jobsift.functions.text import extract_distinct_words
from jobsift.operators.communities import detect_communities
from jobsift.operators.joins import lookup_join
from jobsift.operators.ordering import add_global_position
from jobsift.operators.set_graph import co_occurrence_pagerank
from jobsift.operators.word_pairs import WordPairStats
from jobsift.sources.scratch import stage_to_parquet

# Scale scores to integer thousandths so that sums do not depend on summation order.
_WEIGHT_SCALE = 1000


def word_centrality(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every word that co-occurs with another. Scores sum to 1."""
    word_sets = posts.select("tid", extract_distinct_words("text"))
    return co_occurrence_pagerank(word_sets, iterations).toDF("word", "score")


def word_communities(posts: DataFrame, resolution: float = 3.0) -> DataFrame:
    """Assign each word to a community, labeled by the word most strongly connected within it.

    Each co-occurring word pair is an edge weighted by its score. A word with no positively scored
    pair forms a singleton community. Returns ``word, posts, community, community_size``.
    """
    pair_stats = WordPairStats(posts)
    word_ids = stage_to_parquet(add_global_position(pair_stats.word_counts, ["word"]))
    weight = ceil(_WEIGHT_SCALE * col("log_weight"))
    edges = pair_stats.scores_by_id(word_ids).select("id1", "id2", weight)
    memberships = detect_communities(edges, resolution)

    word_ids = word_ids.toDF("node", "word", "posts")
    words = word_ids.join(memberships, "node", "left").withColumn(
        "group", coalesce("community", "node")
    )
    communities = words.groupBy("group").agg(
        max_by("word", struct("bond", "word")).alias("name"), count("*").alias("size")
    )
    labeled_words = lookup_join(
        words, stage_to_parquet(communities), ["group"], spread_by="word", uses="size"
    )
    return labeled_words.selectExpr(
        "word", "posts", "name AS community", "size AS community_size"
    )
