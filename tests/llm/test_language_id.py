"""Tests for language identification: held-out accuracy, sparsity and calibration."""

import zlib
from collections import Counter

import numpy as np
import pytest

from jobsift.llm import language_id, queries
from jobsift.llm.ftrl import Ftrl, fit_temperature, softmax
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import ODD_TEXTS, SYLLABLES, write_dataset, documents, prose

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def test_identifies_held_out_documents_without_label_leakage(spark, tmp_path):
    true_languages = [list(SYLLABLES)[n % 3] for n in range(300)]
    held_out = [zlib.crc32(b"%d" % n) % 3 == 1 for n in range(300)]
    rows = [
        (n, prose(n, 15 + n % 50, lang), "unseen" if held_out[n] else lang)
        for n, lang in enumerate(true_languages)
    ]
    mostly_french = f"{prose(1, 30)} {prose(1, 50_000, 'fr')}"
    rows += [
        (300 + n, text, None) for n, text in enumerate([mostly_french, *ODD_TEXTS])
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS label"
    )
    predictions_df = queries.document_languages(
        spark, write_dataset(tmp_path, documents=docs_df)
    )
    _, folds, languages, scores = zip(*to_sorted_tuples(predictions_df))
    assert list(folds[:300]) == held_out and "unseen" not in languages
    assert (
        np.mean([languages[n] == true_languages[n] for n in range(300) if held_out[n]])
        >= 0.98
    )
    assert languages[300] == "fr" and all(0 <= score <= 1 for score in scores)
    has_no_letters = [not any(map(str.isalpha, text or "")) for text in ODD_TEXTS]
    assert [language == "und" for language in languages[301:]] == has_no_letters


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, "a", None)], [("und", 0.0)]),
        ([(0, "a", "xx")] * 2, [("xx", 1.0)] * 2),
    ],
)
def test_handles_fewer_than_two_classes(spark, rows, expected):
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    prediction = language_id.LanguageModel.fit(docs_df).identify("text")
    assert (
        to_sorted_tuples(docs_df.select(prediction.alias("guess")).select("guess.*"))
        == expected
    )


def test_idf_is_computed_over_all_documents(spark):
    texts = [prose(seed, 10) for seed in range(50)]
    idf = language_id.inverse_document_frequencies(documents(spark, texts))
    counts = Counter(
        feature for text in texts for feature in language_id.ngram_counts(text)[0]
    )
    assert idf[[*counts]] == pytest.approx(
        [1 + np.log(51 / (1 + n)) for n in counts.values()]
    )


def test_l1_penalty_drops_uninformative_features():
    labels = [n % 2 for n in range(400)]
    rows = [
        (np.array([label, 2 + n // 2]), np.ones(2)) for n, label in enumerate(labels)
    ]
    features, weights = Ftrl(l1=1.0).fit(rows, labels, classes=2)
    assert features.tolist() == weights.argmax(axis=1).tolist() == [0, 1]
    assert len(Ftrl(l1=0.0).fit(rows, labels, classes=2)[0]) > 100


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5_000, 3))
    labels = [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
