"""Tests for the byte-level quality classifier: gradients, chunk coverage and held-out accuracy."""

import zlib

import numpy as np
import pytest

from jobsift.llm import queries
from jobsift.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    split_into_chunks,
)
from jobsift.llm.quality_classifier import QualityClassifier
from jobsift.llm.training_sample import SampleLimits, collect_labelled_sample
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import ODD_TEXTS, write_dataset, documents, junk, prose

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("size", [CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1_000])
def test_chunks_cover_every_filter_window(size):
    content = bytes(np.random.default_rng(size).integers(33, 127, size).tolist())
    chunks = [bytes(chunk.tolist()) for chunk in split_into_chunks(content.decode())]
    assert all(
        any(content[i : i + FILTER_BYTES] in chunk for chunk in chunks)
        for i in range(size)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in vars(ByteNetwork.untrained(rng)).values()]
    network = ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))
    text = prose(1, 70)
    gradient = network.gradient(split_into_chunks(text)[None], np.ones(1))
    for name, weights in vars(network).items():
        step = rng.normal(0, 1e-7, weights.shape)
        loss_before = -np.log(network.probability(text))
        weights += step
        loss_delta = -np.log(network.probability(text)) - loss_before
        assert loss_delta == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-3
        )


def test_scores_held_out_documents_without_label_leakage(spark, tmp_path):
    texts = [(prose if n % 3 else junk)(n, 40 + n) for n in range(300)]
    held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(300)]
    # Flip the held-out labels, which must not be used for training.
    labels = [(n, int(bool(n % 3) != held_out[n])) for n in range(300)] + [
        (300, None),
        (999, 1),
    ]
    text_with_junk_suffix = f"{prose(1, 500)} {junk(0, 30_000)}"
    docs_df = documents(
        spark, [*texts, *ODD_TEXTS, text_with_junk_suffix], "score", "label", "quality"
    )
    data_dir = write_dataset(
        tmp_path,
        documents=docs_df,
        labels=spark.createDataFrame(labels * 2, LABELS_SCHEMA),
    )
    _, folds, scores, predictions = zip(
        *to_sorted_tuples(queries.quality_scores(spark, data_dir))
    )
    assert list(folds[:300]) == held_out
    assert (
        np.mean([predictions[n] == bool(n % 3) for n in range(300) if held_out[n]])
        >= 0.95
    )
    assert all(
        0 <= s <= 1 and prediction == (s >= 0.3)
        for s, prediction in zip(scores, predictions)
    )
    assert scores[300] == scores[301] and predictions[-1] == 0


def test_keeps_all_documents_without_labels(spark):
    docs_df = documents(spark, [None, "text", "text"], "score")
    classifier = QualityClassifier.fit(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert to_sorted_tuples(classifier.keep_good(docs_df)) == to_sorted_tuples(docs_df)
    assert classifier.keep_good(documents(spark, [])).collect() == []


def test_training_sample_respects_limits_and_ignores_duplicates(spark):
    texts = [f"text {n:03}" for n in range(60)] + ["text 000"] * 60
    labels_df = spark.range(120).selectExpr(
        "id AS doc_id", "int(id BETWEEN 1 AND 3) AS label"
    )
    for limits in (SampleLimits(documents=10), SampleLimits(text_bytes=80)):
        sample = collect_labelled_sample(documents(spark, texts), labels_df, limits)
        assert sorted(label for _, label in set(sample)) == [0] * 5 + [1] * 3
