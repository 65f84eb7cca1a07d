"""Machine learning queries that supplement fixed vocabularies and replace the entity service."""

from pyspark.sql import DataFrame, SparkSession

from jobsift.learning import entities, terms, topics
from jobsift.learning.posts import predict_job_categories, predict_locations
from jobsift.operators import tagging
from jobsift.sources.dataset import load, load_repartitioned


def learn_post_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's city, training on geotagged posts, to improve on the fixed default."""
    return predict_locations(load_repartitioned(spark, data_dir, "posts"))


def learn_job_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's job category, including posts that match no vocabulary term."""
    return predict_job_categories(load_repartitioned(spark, data_dir, "posts"))


def learn_company_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the company mentioned in each post, training on entity service annotations."""
    return entities.predict_companies(*_load_posts_and_replies(spark, data_dir))


def recognize_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger and return the named entities in each post, with their types."""
    posts_df, annotations_df = _load_posts_and_replies(spark, data_dir)
    return tagging.explode_entities(
        entities.train_tagger(posts_df, annotations_df).annotate(posts_df)
    )


def learned_tagger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trained tagger precision and recall against the entity service on held-out posts."""
    posts_df, annotations_df = _load_posts_and_replies(spark, data_dir)
    return entities.evaluate_tagger(
        entities.train_tagger(posts_df, annotations_df), posts_df, annotations_df
    )


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the posts and return each topic's daily share."""
    return topics.daily_topic_shares(
        topics.assign_topics(load_repartitioned(spark, data_dir, "posts"))
    )


def suggest_job_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest out-of-vocabulary job titles: phrases used in similar contexts to known terms."""
    return terms.suggest_job_terms(load_repartitioned(spark, data_dir, "posts"))


def _load_posts_and_replies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_repartitioned(spark, data_dir, "posts"), load(
        spark, data_dir, "annotations"
    )
