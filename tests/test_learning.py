"""Tests for the ML models, evaluated on held-out posts and synthetic posts with known labels."""

import pickle
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from jobsift import schemas
from jobsift.learning import entities, terms, topics
from jobsift.learning.classifier import FEATURE_BUCKETS, Classifier
from jobsift.learning.posts import predict_job_categories, predict_locations
from jobsift.operators.tagging import GazetteerTagger, explode_entities
from jobsift.queries import learning
from jobsift.sources.dataset import load
from jobsift.sources.stores import model_store
from jobsift.vocabulary import FULL_VOCABULARY
from tests.helpers import collect_column, to_records, to_sorted_tuples
from tests.made_up import frame, post, create_posts_df


@pytest.mark.parametrize(
    ("query", "margin"),
    [
        (learning.learn_post_location, 0.3),
        (learning.learn_job_category, 0.6),
        (learning.learn_company_tagger, 0.35),
    ],
)
def test_held_out_accuracy_beats_majority_class_baseline(
    spark, medium_data, query, margin
):
    rows = to_records(query(spark, medium_data))
    assert len(rows) == load(spark, medium_data, "posts").filter("text <> ''").count()
    for row in rows:
        split_if_labelled = "test" if row["tid"] % 5 == 0 else "train"
        assert row["split"] == (
            "unlabelled" if row["label"] is None else split_if_labelled
        )
        assert row["predicted"] is not None
    held_out = [row for row in rows if row["split"] == "test"]
    correct_count = sum(
        row["predicted"].lower() == row["label"].lower() for row in held_out
    )
    majority_count = max(Counter(row["label"] for row in held_out).values())
    assert (correct_count - majority_count) / len(held_out) > margin


def test_location_predictions_are_independent_of_test_labels_and_partitioning(
    spark, small_data
):
    posts_df = load(spark, small_data, "posts")
    relabelled_df = posts_df.withColumn(
        "city", expr("if(tid % 5 = 0, 'Fremont', city)")
    ).repartition(3)
    expected, actual = (
        collect_column(predict_locations(df), "predicted")
        for df in (posts_df, relabelled_df)
    )
    assert expected == actual


def test_company_predictions_are_substrings_of_edge_case_text_and_ignore_test_labels(
    spark, odd_data
):
    posts_df = load(spark, odd_data, "posts")
    replies_df = load(spark, odd_data, "annotations")
    predicted = collect_column(
        entities.predict_companies(posts_df, replies_df), "predicted"
    )
    without_test_labels_df = entities.predict_companies(
        posts_df.repartition(3), replies_df.filter("tid % 5 <> 0")
    )
    assert any(predicted) and predicted == collect_column(
        without_test_labels_df, "predicted"
    )
    texts = collect_column(posts_df.filter("text <> ''"), "text")
    assert all(name in text for name, text in zip(predicted, texts, strict=True))


@pytest.mark.parametrize(
    ("texts", "predicted"),
    [
        (["tea"], None),
        (["chef", "🚀"], "chef"),
        (["sales", "sales", "chef", " "], "sales"),
    ],
)
def test_job_category_prediction_with_insufficient_training_data(
    spark, texts, predicted
):
    posts_df = create_posts_df(
        spark, *(post(n, text) for n, text in enumerate(texts, 1)), post(5, "teacher")
    )
    assert set(collect_column(predict_job_categories(posts_df), "predicted")) == {
        predicted
    }


def test_classifier_keeps_rare_features_and_bounds_model_size(spark):
    features_expr = "transform(sequence(0, 9), n -> xxhash64(id, n)) AS features"
    train_df = spark.range(30_000).selectExpr("string(id % 2) AS label", features_expr)
    assert (
        Classifier.fit(train_df).predict(train_df).filter("label <> predicted").count()
        == 0
    )
    assert len(Classifier.fit(train_df, buckets=64).features) == 65


def measure_broadcast_bytes(spark, func):
    sc = spark.sparkContext
    with patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        rows = to_sorted_tuples(func())
    return rows, sum(
        len(pickle.dumps(call.args[0])) for call in broadcast_spy.call_args_list
    )


def test_broadcast_model_is_compact_and_preserves_predictions(spark):
    rng = np.random.default_rng(9)
    buckets = 50_000
    labels = tuple("abcdefghijklmn")
    weights = -np.log(rng.integers(1, 2_000, (buckets, len(labels))))
    model = Classifier(labels, np.append(-buckets, np.arange(1, buckets)), weights)
    known_features = [rng.integers(1, buckets, n % 6).tolist() for n in range(200)]
    rows_with_unknown_feature = [
        (n, [*features, 0]) for n, features in enumerate(known_features)
    ]
    features_df = frame(
        spark, "n int, features array<bigint>", rows_with_unknown_feature
    )
    predicted, broadcast_bytes = measure_broadcast_bytes(
        spark, lambda: model.predict(features_df)
    )
    expected_labels = [
        labels[weights[[*features, 0]].sum(axis=0).argmax()]
        for features in known_features
    ]
    assert predicted == list(enumerate(expected_labels))
    assert 0 < broadcast_bytes < weights.nbytes / 3


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("complement", [False, True])
def test_fit_keeps_single_copy_of_weights_in_memory(spark, complement):
    train_df = spark.range(600_000).selectExpr(
        "string(id % 23) AS label", "array(id) AS features"
    )
    model, peak_bytes = measure_peak_memory(
        lambda: Classifier.fit(train_df, complement=complement, buckets=200_000)
    )
    assert model.weights.shape == (200_001, 23)
    assert peak_bytes < 2 * model.weights.nbytes


@pytest.mark.parametrize(
    ("complement", "weights"),
    [
        (False, np.log([[2, 1], [3 / 5, 1 / 3], [2 / 5, 2 / 3]])),
        (True, np.log([[2, 1], [1 / 3, 3 / 5], [2 / 3, 2 / 5]]) * [[1e-9], [-1], [-1]]),
    ],
)
def test_fitted_and_reloaded_weights_match_hand_computed_values(
    spark, tmp_path, complement, weights
):
    examples = [("b", [90_000]), ("a", [90_000, 7]), ("a", [7])]
    train_df = frame(spark, "label string, features array<bigint>", examples)
    fitted_model = Classifier.fit(train_df, complement=complement)
    store = model_store(spark, str(tmp_path))
    fitted_model.save(store)
    for model in (fitted_model, Classifier.load(store)):
        assert model.labels == ("a", "b")
        assert model.features.tolist() == [-FEATURE_BUCKETS, 7, 90_000]
        assert model.weights.tolist() == weights.tolist()


def test_tagger_does_not_merge_adjacent_entities_of_same_type(spark):
    def make_example(index):
        names = [f"Aa{index} Labs", f"Bb{index} Foods"]
        return f"thanks to {' '.join(names)} today", [
            (name, "ORGANIZATION") for name in names
        ]

    train_df = frame(
        spark,
        f"text string, entities {schemas.ENTITIES_TYPE}",
        map(make_example, range(40)),
    )
    unseen_df = create_posts_df(spark, post(1, "thanks to Zu Labs Yo Foods today"))
    entities_df = explode_entities(
        entities.LearnedTagger.fit(train_df).annotate(unseen_df)
    )
    assert collect_column(entities_df, "name", "entity_no") == ["Zu Labs", "Yo Foods"]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(6)

    def generate_name(num_words):
        return " ".join(
            "".join(rng.sample("abcdefghijk", 6)).title() for _ in range(num_words)
        )

    def make_example():
        company = generate_name(rng.randint(1, 4))
        location = generate_name(1)
        entity_labels = [
            (location, "LOCATION"),
            (company, "ORGANIZATION"),
            (None, "OTHER"),
            ("", "OTHER"),
        ]
        return f"come work at {company} in {location} today", entity_labels

    schema = f"text string, entities {schemas.ENTITIES_TYPE}"
    return entities.LearnedTagger.fit(
        frame(spark, schema, [make_example() for _ in range(80)])
    )


def test_tagger_does_not_truncate_long_text(spark, tagger):
    long_post_df = create_posts_df(
        spark, post(1, "come work at Zu Yo in Quux today " * 10_000)
    )
    entity_counts_df = (
        explode_entities(tagger.annotate(long_post_df)).groupBy("name", "type").count()
    )
    assert to_sorted_tuples(entity_counts_df) == [
        ("Quux", "LOCATION", 10_000),
        ("Zu Yo", "ORGANIZATION", 10_000),
    ]


def test_tagger_recognizes_unseen_entities(spark, tagger):
    unseen_df = create_posts_df(
        spark, post(1, "come work at Zu Yo  Xi Wa Vu in Quux today"), post(2, None)
    )
    assert to_sorted_tuples(explode_entities(tagger.annotate(unseen_df))) == [
        (1, 1, "Zu Yo  Xi Wa Vu", "ORGANIZATION"),
        (1, 2, "Quux", "LOCATION"),
    ]


def test_broadcast_tagger_uses_under_two_bytes_per_bucket(spark):
    text_expr = "concat('work at Zu', id, ' today ', md5(string(id)), ' ', sha1(string(id))) AS text"
    entities_expr = "array(named_struct('name', concat('Zu', id), 'type', 'ORGANIZATION')) AS entities"
    tagger = entities.LearnedTagger.fit(
        spark.range(20_000).selectExpr(text_expr, entities_expr)
    )
    unseen_df = create_posts_df(spark, post(1, "work at Zulu today 1a 2b"))
    entity_rows, broadcast_bytes = measure_broadcast_bytes(
        spark, lambda: explode_entities(tagger.annotate(unseen_df))
    )
    assert entity_rows == [(1, 1, "Zulu", "ORGANIZATION")]
    assert 0 < broadcast_bytes < 2 * FEATURE_BUCKETS < tagger.classifier.weights.nbytes


def test_tagger_agrees_with_annotation_service_on_held_out_posts(spark, medium_data):
    rows = to_records(learning.learned_tagger_agreement(spark, medium_data))
    metrics_by_type = {row["type"]: row for row in rows}
    for entity_type in ("ORGANIZATION", "LOCATION"):
        assert (
            metrics_by_type[entity_type]["precision"] > 0.8
            and metrics_by_type[entity_type]["recall"] > 0.85
        )


def test_recognized_entities_are_in_text_order_without_overlap(spark, odd_data):
    remaining_text = dict(
        to_sorted_tuples(load(spark, odd_data, "posts").select("tid", "text"))
    )
    entity_rows = to_sorted_tuples(learning.recognize_entities(spark, odd_data))
    assert entity_rows
    for tid, _, name, _ in entity_rows:
        _, match, remaining_text[tid] = remaining_text[tid].partition(name)
        assert match


def test_daily_topic_shares_track_topic_shift(spark):
    rng = random.Random(7)
    letters = "abcdefghijklmnop"
    vocabularies = [
        [f"{prefix}{a}{b}" for a in letters for b in letters] for prefix in "xy"
    ]
    rows = [
        post(n, " ".join(rng.sample(vocabularies[n % 2], 12)), f"2018-04-2{n % 2}")
        for n in range(1000)
    ]
    assignments_df = topics.assign_topics(
        create_posts_df(spark, *rows, post(-1, None, "2018-04-25")), topics=2
    )
    shares_df = topics.daily_topic_shares(assignments_df)
    dominant_topics = to_records(shares_df.filter("share > 0.95").orderBy("day"))
    assert [
        row["top_words"] and {word[0] for word in row["top_words"]}
        for row in dominant_topics
    ] == [
        {"x"},
        {"y"},
        None,
    ]


def test_small_model_assigns_topic_to_every_post_with_tokens(spark):
    texts = [
        "once",
        *["sales"] * 60,
        *(f"x{a}{b}" for a in "abcdef" for b in "abcdef"),
        "the",
    ]
    posts_df = create_posts_df(spark, *(post(n, text) for n, text in enumerate(texts)))
    assigned_topics = collect_column(
        topics.assign_topics(posts_df, word_cells=8, iterations=1), "topic"
    )
    assert all(assigned_topics[:-1]) and assigned_topics[-1] is None


def test_topics_capture_job_themes_and_exclude_boilerplate(spark, medium_data):
    top_words_df = (
        learning.post_topics(spark, medium_data).select("top_words").dropna().distinct()
    )
    top_word_sets = [set(words) for (words,) in to_sorted_tuples(top_words_df)]
    for theme in ({"chef", "menu"}, {"teacher", "lessons"}, {"sales", "quota"}):
        assert any(theme <= words for words in top_word_sets)
    assert not any(words & {"crew", "short", "hiring"} for words in top_word_sets)


def test_topic_shares_cover_every_post_with_timestamp(spark, odd_data):
    shares_df = learning.post_topics(spark, odd_data)
    daily_totals = to_sorted_tuples(
        shares_df.groupBy("day").agg(F.sum("posts"), F.sum("share"))
    )
    timestamped_df = load(spark, odd_data, "posts").filter("created_at IS NOT NULL")
    assert sum(count for _, count, _ in daily_totals) == timestamped_df.count()
    assert all(share == pytest.approx(1) for *_, share in daily_totals)


def test_suggests_titles_removed_from_vocabulary(spark, medium_data):
    reduced_vocabulary = replace(
        FULL_VOCABULARY,
        jobs=tuple(
            job for job in FULL_VOCABULARY.jobs if job not in ("teacher", "chef")
        ),
    )
    suggestions_df = terms.suggest_job_terms(
        load(spark, medium_data, "posts"), reduced_vocabulary
    )
    top_terms = collect_column(suggestions_df.filter("rank <= 30"), "term", "rank")
    assert any("teacher" in term for term in top_terms) and any(
        "chef" in term for term in top_terms
    )
    gazetteer_df = load(spark, medium_data, "gazetteer").filter("type = 'ORGANIZATION'")
    terms_as_posts_df = suggestions_df.selectExpr("rank AS tid", "term AS text")
    assert GazetteerTagger(gazetteer_df).annotate(terms_as_posts_df).collect() == []


@pytest.mark.parametrize(
    "unknown", ["Night Nurse", "Senior Night Ward Nurse of the East Wing"]
)
def test_suggests_only_phrases_sharing_context_with_known_titles(spark, unknown):
    titles = ["Chef", "Teacher", "Director", unknown]
    texts = [
        f"{prefix} {title}!"
        for title in titles
        for prefix in ("we need a", "be our next")
    ]
    texts += ["we like a picnic!", "see our big picnic!", None, ""]
    posts_df = create_posts_df(spark, *(post(n, text) for n, text in enumerate(texts)))
    assert collect_column(terms.suggest_job_terms(posts_df), "term", "rank") == [
        unknown.lower()
    ]


def test_frequent_title_does_not_suppress_rare_titles(spark):
    prefixes = [
        f"team {first}{second} seeks" for first in "bcdfghjk" for second in "lmnpqrstvw"
    ]
    prefixes_by_title = dict.fromkeys(
        ["Chef", "Teacher", "Director", "Night Nurse"], prefixes
    )
    prefixes_by_title |= {"Glass Blower": prefixes[:4], "Picnic": prefixes[4:6]}
    texts = [
        f"{prefix} {title}!"
        for title, title_prefixes in prefixes_by_title.items()
        for prefix in title_prefixes
    ]
    posts_df = create_posts_df(spark, *(post(n, text) for n, text in enumerate(texts)))
    assert to_sorted_tuples(
        terms.suggest_job_terms(posts_df).select("rank", "term", "slots", "is_weak")
    ) == [
        (1, "night nurse", 80, False),
        (2, "glass blower", 4, False),
        (3, "picnic", 2, True),
    ]
