"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from jobsift.llm import neighbours, queries
from jobsift.llm.stable_hash import StableHashFamily
from tests.helpers import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import write_dataset

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(spark, data_dir, vectors):
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    results = to_sorted_tuples(
        queries.embedding_neighbours(
            spark, write_dataset(data_dir, embeddings=vectors_df)
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    assert [row[:2] for row in results] == [
        (query_id, rank)
        for query_id in range(0, len(vectors), 50)
        for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(cosines[q, v], abs=1e-12) for q, _, v, score in results
    )
    return np.mean([v in np.argsort(-cosines[q])[:5] for q, _, v, _ in results])


def test_recall_on_random_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 32)) * rng.lognormal(0, 3, (3_000, 1))
    assert compute_recall(spark, tmp_path, vectors) >= 0.9


def test_recall_with_skewed_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_CELL", 16 * 300)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 16))
    vectors[::3] = 1 + vectors[::3] / 1_000
    assert compute_recall(spark, tmp_path, vectors) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [3.0, 4.0]),
        (9, [3.0, 4.0]),
        (8, [3.0, 4.0]),
        (7, [1e300]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *((50 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS cell"
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5
    )
    expected = [(0, 1, 7, 1.0), (0, 2, 8, 0.6), (0, 3, 9, 0.6)]
    assert_same_rows(result_df, spark.createDataFrame(expected))


def test_identical_vectors_return_smallest_ids_excluding_self(spark):
    vectors_df = spark.range(3_000).selectExpr(
        "id AS vec_id", "array(0.1D, 0.7D) AS embedding"
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 2999)"), k=3
    )
    assert [row[2] for row in to_sorted_tuples(result_df)] == [0, 2, 3, 0, 1, 2]


def test_outlier_query_returns_k_neighbours(spark):
    cluster = 1 + np.random.default_rng(2).normal(size=(600, 8)) / 1_000
    vectors_df = spark.createDataFrame(
        [(-1, [-1.0] * 8), *enumerate(cluster.tolist())], VECTORS_SCHEMA
    )
    assert (
        neighbours.nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id < 0"), k=5
        ).count()
        == 5
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert neighbours.nearest_neighbours(vectors_df, vectors_df, k=5).collect() == []


def test_earlier_probes_have_higher_hit_rate():
    rng = np.random.default_rng(3)
    family = StableHashFamily(16, 1, 6, width=4.0, probes=40)
    query_vectors = rng.normal(size=(4_000, 16))
    probes = family.probe_sequence(query_vectors)
    assert (probes[:, :1] == family.buckets(query_vectors)).all() and len(
        set(probes[0])
    ) == 40
    hits = (
        probes
        == family.buckets(query_vectors + rng.normal(size=query_vectors.shape) / 3)
    ).sum(axis=0)
    assert (np.diff(hits.reshape(4, 10).sum(axis=1)) < 0).all()
