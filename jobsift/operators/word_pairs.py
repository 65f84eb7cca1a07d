"""Co-occurrence counts and scores for words in the same post, whether adjacent or not.

A pair's ``log_weight`` is ``count * ln(N / max(n1, n2))``, where N is the total number of posts and
n1 and n2 are the numbers of posts containing each word. This favors frequent pairs and penalizes
those with a very common word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    ln,
)

from jobsift.functions.lists import filter_allowed_elements
from jobsift.functions.text import extract_distinct_words
from jobsift.operators.itemsets import (
    MAX_INLINED_ITEMS,
    count_pairs,
    filter_allowed_items,
)
from jobsift.operators.joins import lookup_join
from jobsift.operators.ranking import top_k
from jobsift.operators.set_graph import encode_sets
from jobsift.operators.trends import SCORE_DECIMALS, score_desc
from jobsift.session import can_broadcast
from jobsift.sources.scratch import checkpoint_dataframe, stage_to_parquet

_FIRST_PASS_WORDS_PER_RANK = 4


class WordPairStats:
    """Word pair statistics for a set of posts. Tokens and word counts are computed only once."""

    def __init__(self, posts: DataFrame) -> None:
        self.word_sets = stage_to_parquet(
            posts.select("tid", extract_distinct_words("text").alias("words"))
        )
        self.total_posts = self.word_sets.count()
        words = self.word_sets.select(explode("words").alias("word"))
        self.word_counts = stage_to_parquet(words.groupBy("word").count())

    def scores(self, allowed_words: DataFrame | None = None) -> DataFrame:
        """Return ``w1, w2, count, log_weight``, optionally restricting both words to ``allowed_words``."""
        pairs = (
            self._all_pairs()
            if allowed_words is None
            else self.with_word_counts(self.counts(allowed_words))
        )
        max_word_count = greatest("n1", "n2")
        return pairs.select(
            "w1",
            "w2",
            "count",
            self.log_weight(col("count"), max_word_count).alias("log_weight"),
        )

    def counts(self, allowed_words: DataFrame | None = None) -> DataFrame:
        """Return ``w1, w2, count``, optionally restricting both words to ``allowed_words``."""
        if allowed_words is None:
            return count_pairs(self.word_sets, "words")
        return count_pairs(
            filter_allowed_items(self.word_sets, "words", allowed_words.select("word")),
            "words",
        )

    def scores_by_id(self, word_ids: DataFrame) -> DataFrame:
        """Return ``id1, id2, log_weight`` for all pairs, given ``word_counts`` with a ``position``.

        Each word's position and count are packed into one integer before pairing. This avoids a
        join against the pairs, which far outnumber the words.
        """
        base = self.total_posts + 1
        encoded_words = word_ids.select("word", col("position") * base + col("count"))
        counts = count_pairs(encode_sets(self.word_sets, encoded_words), "numbers")
        max_word_count = greatest(col("w1") % base, col("w2") % base)
        return counts.select(
            expr(f"w1 DIV {base} AS id1"),
            expr(f"w2 DIV {base} AS id2"),
            self.log_weight(col("count"), max_word_count).alias("log_weight"),
        )

    def top(self, k: int = 50) -> DataFrame:
        """Return the exact top ``k`` pairs, ranked, pruning pairs that cannot qualify.

        For a word in n posts, ``n * ln(N / n)`` is an upper bound on the score of its pairs. The
        first pass pairs the words with the highest upper bounds. Its k-th score is a lower bound
        for the result, so a second pass is needed only if another word's upper bound reaches it.
        """
        order_by = [score_desc("log_weight"), "w1", "w2"]
        upper_bound = self.log_weight(col("count"), col("count"))
        first_pass_size = _FIRST_PASS_WORDS_PER_RANK * k
        first_pass_words = self.word_counts.orderBy(upper_bound.desc(), "word").limit(
            first_pass_size
        )
        top_pairs = checkpoint_dataframe(
            top_k(self.scores(first_pass_words), order_by, k)
        )

        num_pairs, min_score = top_pairs.agg(count("*"), F.min("log_weight")).first()
        lower_bound = min_score - 2 * 10**-SCORE_DECIMALS if num_pairs == k > 0 else 0.0
        candidate_words = self.word_counts.filter(upper_bound >= lower_bound)
        if candidate_words.count() <= first_pass_size:
            return top_pairs
        return top_k(self.scores(candidate_words), order_by, k)

    def frequent(self, min_share: float = 0.005) -> DataFrame:
        """Return the pairs that occur in at least ``min_share`` of the posts, with their counts.

        Both words of a frequent pair must themselves be frequent (the Apriori property). There are
        at most (words per post) / ``min_share`` such words, so the number of candidate pairs does
        not grow with the number of posts, and the counts are exact.
        """
        is_frequent = col("count") >= min_share * self.total_posts
        return self.counts(self.word_counts.filter(is_frequent)).filter(is_frequent)

    def with_word_counts(
        self,
        pairs: DataFrame,
        lookup_counts: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Add ``n1`` and ``n2``, the numbers of posts containing ``w1`` and ``w2``.

        Counts come from ``lookup_counts``, a subset of ``word_counts`` that defaults to all of it.
        """
        lookup_counts = self.word_counts if lookup_counts is None else lookup_counts
        w1_counts = lookup_counts.toDF("w1", "n1")
        w2_counts = lookup_counts.toDF("w2", "n2")
        with_n1 = lookup_join(
            pairs, w1_counts, ["w1"], spread_by="w2", how=how, uses="n1"
        )
        return lookup_join(
            with_n1, w2_counts, ["w2"], spread_by="w1", how=how, uses="n2"
        )

    def log_weight(self, pair_count: Column, max_word_count: Column) -> Column:
        """Compute a pair's score from its count and the count of its more frequent word."""
        return pair_count * ln(lit(self.total_posts) / max_word_count)

    def _all_pairs(self) -> DataFrame:
        """Return ``w1, w2, count, n1, n2`` for all pairs. The smaller word count may be null.

        Joining a vocabulary that is too large to broadcast costs two extra shuffles of the pairs.
        However, most pairs contain one of the most frequent words, and no word outside that short
        list has a higher count. The list is therefore broadcast, and only pairs of two rare words
        need the extra shuffles.
        """
        if can_broadcast(self.word_counts):
            return self.with_word_counts(self.counts())
        common_words = stage_to_parquet(
            self.word_counts.orderBy(desc("count"), "word").limit(MAX_INLINED_ITEMS)
        )
        if not can_broadcast(common_words):
            return self.with_word_counts(self.counts())

        common_counts = dict(common_words.collect())
        rare_words = self.word_counts.filter(
            col("count") <= min(common_counts.values(), default=0)
        )
        word_sets = self.word_sets.withColumn(
            "common", filter_allowed_elements("words", common_counts)
        )
        word_sets = word_sets.withColumn("rare", array_except("words", "common"))
        pairs_with_common = count_pairs(word_sets, "common").unionByName(
            _count_rare_common_pairs(word_sets)
        )
        rare_pairs = self.with_word_counts(count_pairs(word_sets, "rare"), rare_words)
        return self.with_word_counts(
            pairs_with_common, common_words, how="left"
        ).unionByName(rare_pairs)


def _count_rare_common_pairs(word_sets: DataFrame) -> DataFrame:
    """Return ``w1, w2, count`` for pairs of one ``rare`` and one ``common`` word in the same row.

    These pairs seldom repeat within a task, so they are generated after the shuffle. No rare word
    is a hot key, since every common word is at least as frequent.
    """
    # A plain explode would add a filter that recomputes the rare/common split for every row.
    rare_occurrences = word_sets.select(
        explode_outer("rare").alias("word"), "common"
    ).dropna(subset="word")
    pairs = rare_occurrences.repartition("word").select(
        "word", explode_outer("common").alias("partner")
    )
    counts = pairs.dropna(subset="partner").groupBy("word", "partner").count()
    return counts.selectExpr(
        "least(word, partner) AS w1", "greatest(word, partner) AS w2", "count"
    )
