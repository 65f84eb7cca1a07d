"""Tests for the Jaccard similarity join and its components against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.llm import jaccard_join, queries, shingle_index
from jobsift.llm.divide_skip import IndexShard, WeightedSet, merge_skip
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import ODD_TEXTS, write_dataset, documents, prose

SMALL_SETS = st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=12)


def brute_force_clusters(texts, shingle_size, threshold):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    cluster_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def generate_near_duplicates(seed, count):
    """Generate texts by randomly editing earlier ones. Many share a common passage."""
    rng = random.Random(seed)
    texts = [f"{prose(n, 60 + 30 * n)} {prose(99, 40) * (n % 2)}" for n in range(5)]
    while len(texts) < count:
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = [f"edit{rng.randrange(4)}"]
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@settings(max_examples=300, deadline=None, database=None)
@given(SMALL_SETS, st.integers(1, 12))
def test_merge_skip_returns_all_items_meeting_min_weight(sets, min_weight):
    weights = [1 + index % 3 for index in range(len(sets))]
    totals = Counter(
        item for items, weight in zip(sets, weights) for item in [*items] * weight
    )
    actual = merge_skip([sorted(items) for items in sets], weights, min_weight)
    assert list(actual) == sorted(
        entry for entry in totals.items() if entry[1] >= min_weight
    )


@settings(max_examples=300, deadline=None, database=None)
@given(SMALL_SETS, st.fractions(Fraction(1, 10), 1, max_denominator=20))
def test_shard_search_matches_brute_force(sets, threshold):
    def total_weight(items):
        return sum(1 + item % 4 for item in items)

    weighted_sets = [
        WeightedSet(
            doc_id, total_weight(items), np.array([*items]), np.array([*items]) % 4 + 1
        )
        for doc_id, items in enumerate(sets)
    ]
    matches = IndexShard(weighted_sets, threshold).search(
        weighted_sets[0], np.ones(len(sets), bool)
    )
    assert matches.tolist() == [
        doc_id
        for doc_id, items in enumerate(sets)
        if total_weight(items & sets[0]) >= threshold * total_weight(items | sets[0])
    ]


def test_duplicate_groups_match_brute_force(spark, tmp_path):
    words = [f"w{number}" for number in range(23)]
    boundary_texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    short_texts = ["A b", "a\tB ", "b a", "É", "é"]
    long_texts = [prose(7, 20_000), prose(7, 20_000) + " more"]
    texts = [
        *ODD_TEXTS * 2,
        *boundary_texts,
        *short_texts,
        *long_texts,
        *generate_near_duplicates(1, 150),
    ]
    data_dir = write_dataset(
        tmp_path, documents=documents(spark, texts, "size", "component_id")
    )
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_clusters(texts, 4, 0.85)


def test_groups_unaffected_by_hot_shingles_small_shards_and_extra_shuffles(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(shingle_index, "HOT_LIST_LENGTH", 45)
    monkeypatch.setattr(shingle_index, "FAN_OUT", (20, 3))
    monkeypatch.setattr(jaccard_join, "SHARD_DOCUMENTS", 3)
    texts = generate_near_duplicates(2, 250)
    groups_df = jaccard_join.find_duplicate_groups(documents(cluster_like, texts))
    assert to_sorted_tuples(groups_df) == brute_force_clusters(texts, 5, 0.8)


def test_large_duplicate_group_needs_few_shard_searches_per_document(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SHARD_DOCUMENTS", 20)
    words = prose(1, 200).split()
    texts = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 :]])
        for n in range(1_500)
    ]
    halves = [" ".join(words[:100]), " ".join(words[100:])]
    index_cls = jaccard_join._ShardedIndex
    with patch.object(
        index_cls, "_search", autospec=True, side_effect=index_cls._search
    ) as search_spy:
        groups_df = jaccard_join.find_duplicate_groups(documents(spark, texts + halves))
    assert to_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 1_500),
        (1_500, 1),
        (1_501, 1),
    ]
    assert sum(
        call.args[1].distinct().count() for call in search_spy.call_args_list
    ) < 5 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [
        *[(5, text), (8, other_text)] * 2,
        (3, f"{text} end"),
        (None, "x"),
        (9, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "7 AS row", "*"
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert to_sorted_tuples(deduplicated_df) == [
        (7, 3, f"{text} end"),
        (7, 8, other_text),
        (7, 9, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join.find_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_join.find_duplicate_groups(documents(spark, []), threshold=0)
