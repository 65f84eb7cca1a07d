"""Predict a post's city or job category by training on labelled posts.

Both functions return ``tid, split, label, predicted`` for every post with text. Models are fit on
the train split only, so the test split estimates how reliable predictions for unlabelled posts are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobsift.functions.lists import distinct_lowercase_elements
from jobsift.functions.text import build_alternation_regex, fold, job_terms, tokens
from jobsift.learning.classifier import TRAIN, Classifier, train_test_split_column
from jobsift.sources.scratch import stage_to_parquet
from jobsift.vocabulary import FULL_VOCABULARY, GEOTAG_CITIES, Vocabulary


def predict_locations(
    posts: DataFrame, cities: Sequence[str] = GEOTAG_CITIES
) -> DataFrame:
    """Predict the geotagged city from a post's unigrams, bigrams, hashtags and author."""
    words = col("tokens")
    next_words = F.slice(words, lit(2), size(words))
    features = concat(
        words,
        zip_with(
            words, next_words, lambda first, second: concat_ws(" ", first, second)
        ),
        transform(
            distinct_lowercase_elements("hashtags"), lambda tag: concat(lit("#"), tag)
        ),
        array_compact(array(concat(lit("@"), "user_name"))),
    )
    label = when(col("city").isin(*cities), col("city"))
    return _fit_and_predict(posts.withColumn("tokens", tokens("text")), label, features)


def predict_job_categories(
    posts: DataFrame, vocabulary: Vocabulary = FULL_VOCABULARY
) -> DataFrame:
    """Predict a post's first job term from the rest of its text.

    Job terms are masked to avoid label leakage, since unlabelled posts contain none.
    """
    label = fold(get(job_terms("text", vocabulary), 0))
    features = tokens(
        regexp_replace("text", build_alternation_regex(vocabulary.jobs), " ")
    )
    return _fit_and_predict(posts, label, features)


def _fit_and_predict(posts: DataFrame, label: Column, features: Column) -> DataFrame:
    labelled = posts.filter(col("text") != "").withColumn("label", label)
    split = train_test_split_column(col("label").isNotNull())
    hashed_features = array_distinct(
        transform(features, lambda feature: xxhash64(feature))
    )
    dataset = stage_to_parquet(
        labelled.select(
            "tid", split.alias("split"), "label", hashed_features.alias("features")
        )
    )
    return Classifier.fit(
        dataset.filter(col("split") == TRAIN), complement=True
    ).predict(dataset)
