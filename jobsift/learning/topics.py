"""Topic modelling of posts with a mixture of unigrams, fit by expectation-maximisation (EM).

Posts are short, so each is assigned a single topic (Nigam et al., 2000). Without seeding, topics
would converge on advert boilerplate. The most frequent jobs therefore each seed a topic, the other
topics are initialised randomly, and words are weighted by how informative they are about the job.

Feature hashing maps words to a fixed number of buckets (cells), which bounds the model size. Each
iteration is one pass in which tasks pre-aggregate expected counts, so only those are shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    nullifzero,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    transform,
)

from jobsift.functions.lists import literal_array
from jobsift.functions.text import extract_distinct_jobs, extract_distinct_words
from jobsift.functions.times import to_utc_date
from jobsift.operators.ranking import top_k_per_group
from jobsift.sources.scratch import stage_to_parquet
from jobsift.vocabulary import FULL_VOCABULARY, Vocabulary

_LINK_OR_MENTION_PATTERN = r"(?i)http\S+|@\w+"
_WORDS_PER_TOPIC = 8
# Probabilities are summed as fixed-point integers, so results do not depend on the partitioning.
_FIXED_POINT_SCALE = 1000
# Pseudo-counts that smooth each word towards the topic prior, so rare words have little influence.
_SMOOTHING_POSTS = 10
_MIN_WORD_WEIGHT = 0.05

# Maps a batch of posts to a (posts, topics) matrix of probabilities.
Posterior = Callable[[pa.RecordBatch], np.ndarray]


def assign_topics(
    posts: DataFrame,
    topics: int = 20,
    word_cells: int = 1 << 18,
    iterations: int = 10,
    vocabulary: Vocabulary = FULL_VOCABULARY,
) -> DataFrame:
    """Assign each post a 1-based ``topic`` and that topic's most distinctive ``top_words``.

    All words are used; words that collide in one of the ``word_cells`` hash buckets share their
    counts. The topic is null only for posts with no words.
    """
    words = extract_distinct_words(
        regexp_replace("text", _LINK_OR_MENTION_PATTERN, " ")
    ).alias("words")
    job = get(extract_distinct_jobs("text", vocabulary), 0).alias("job")
    cells = transform("words", lambda word: pmod(F.hash(word), lit(word_cells)))
    documents = stage_to_parquet(
        posts.select("tid", "created_at", words, job).withColumn("cells", cells)
    )

    def seed_posterior(batch: pa.RecordBatch) -> np.ndarray:
        return np.eye(topics)[batch["seed"].to_numpy()]

    spark = posts.sparkSession
    counts = _compute_expected_counts(
        _add_seed_topics(documents, topics), seed_posterior, (word_cells, topics)
    )
    weights = _compute_word_weights(counts)
    for _ in range(iterations):
        posterior = _build_posterior(spark, counts, weights)
        counts = _compute_expected_counts(
            documents.select("cells"), posterior, counts.shape
        )
    posterior = _build_posterior(spark, counts, weights)

    @arrow_udf("int")
    def predict_topic(cell_lists: pa.Array) -> pa.Array:
        best_topics = posterior(pa.record_batch({"cells": cell_lists})).argmax(axis=1)
        return pa.array(
            best_topics + 1, pa.int32(), mask=cell_lists.value_lengths().to_numpy() == 0
        )

    assignments = stage_to_parquet(
        documents.withColumn("topic", predict_topic("cells")).drop("cells", "job")
    )
    # Safe to broadcast: the table has one row per topic.
    with_top_words = assignments.join(
        broadcast(_get_top_words(assignments)), "topic", "left"
    )
    return with_top_words.select("tid", "created_at", "topic", "top_words")


def daily_topic_shares(assignments: DataFrame) -> DataFrame:
    """Count posts per topic and UTC day, with each topic's share of the daily total."""
    daily_counts = (
        assignments.filter(col("created_at").isNotNull())
        .groupBy(to_utc_date("created_at").alias("day"), "topic", "top_words")
        .agg(count("*").alias("posts"))
    )
    daily_total = F.sum("posts").over(Window.partitionBy("day"))
    return daily_counts.withColumn("share", col("posts") / daily_total)


def _add_seed_topics(documents: DataFrame, topics: int) -> DataFrame:
    """Assign initial topics, seeding up to two thirds of them from the most frequent jobs."""
    job_counts = documents.filter(col("job").isNotNull()).groupBy("job").count()
    top_jobs = [
        row.job
        for row in job_counts.orderBy(desc("count"), "job").take(2 * topics // 3)
    ]
    job_topic = nullifzero(array_position(literal_array(top_jobs), col("job"))) - 1
    fallback_topic = len(top_jobs) + pmod(F.hash("tid"), lit(topics - len(top_jobs)))
    return documents.select("cells", coalesce(job_topic, fallback_topic).alias("seed"))


def _compute_topic_shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return smoothed estimates of P(topic) and P(topic | word)."""
    prior = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
    word_totals = counts.sum(axis=1, keepdims=True)
    return prior, (counts + _SMOOTHING_POSTS * prior) / (word_totals + _SMOOTHING_POSTS)


def _compute_word_weights(counts: np.ndarray) -> np.ndarray:
    """Return weights near 1 for job-specific words and near 0 for words common to all jobs."""
    prior, topic_given_word = _compute_topic_shares(counts)
    return np.maximum(
        np.abs(topic_given_word - prior).sum(axis=1) / 2, _MIN_WORD_WEIGHT
    )


def _build_posterior(
    spark: SparkSession, counts: np.ndarray, weights: np.ndarray
) -> Posterior:
    used_cells = np.flatnonzero(counts.any(axis=1))
    prior, topic_given_word = _compute_topic_shares(counts[used_cells])
    log_ratios = (
        weights[used_cells] / weights.max() * np.log(topic_given_word / prior).T
    )
    model = spark.sparkContext.broadcast(
        (used_cells, log_ratios.astype(np.float32), np.log(prior))
    )

    def compute_posterior(batch: pa.RecordBatch) -> np.ndarray:
        cells, ratios_by_topic, log_prior = model.value
        cell_indices = np.searchsorted(cells, batch["cells"].flatten().to_numpy())
        row_indices = np.arange(len(batch)).repeat(
            batch["cells"].value_lengths().to_numpy()
        )
        sums = [
            np.bincount(row_indices, ratios[cell_indices], len(batch))
            for ratios in ratios_by_topic
        ]
        scores = np.stack(sums, axis=1) + log_prior
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    return compute_posterior


def _compute_expected_counts(
    documents: DataFrame, posterior: Posterior, shape: tuple[int, int]
) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape[::-1], np.int64)
        for batch in batches:
            cells = batch["cells"].flatten().to_numpy()
            lengths = batch["cells"].value_lengths().to_numpy()
            for total, scaled_probs in zip(
                totals,
                np.rint(posterior(batch).T * _FIXED_POINT_SCALE).astype(np.int64),
            ):
                np.add.at(total, cells, scaled_probs.repeat(lengths))
        used_cells = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [used_cells, *totals[:, used_cells]], ["cell", *topic_columns]
        )

    topic_columns = [f"topic_{topic}" for topic in range(shape[1])]
    partial_counts = documents.mapInArrow(
        aggregate_partition, " bigint, ".join(["cell", *topic_columns]) + " bigint"
    )
    cells, *topic_sums = (
        partial_counts.groupBy("cell").sum(*topic_columns).toArrow().columns
    )
    counts = np.zeros(shape)
    counts[cells.to_numpy()] = (
        np.stack([column.to_numpy() for column in topic_sums], axis=1)
        / _FIXED_POINT_SCALE
    )
    return counts


def _get_top_words(assignments: DataFrame) -> DataFrame:
    """Return each topic's top words, scored by frequency and exclusivity to the topic."""
    grouped = assignments.select("topic", explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = grouped.count().withColumn("score", col("count") * share * share)
    top_words = top_k_per_group(
        scored, ["topic"], [desc("score"), "word"], _WORDS_PER_TOPIC
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))
    return top_words.groupBy("topic").agg(ranked_words["word"].alias("top_words"))
