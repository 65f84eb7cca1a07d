"""Tests for word pairs and graph algorithms against hand-computed and brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise, product
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id

from jobsift.operators import components
from jobsift.operators.communities import detect_communities
from jobsift.operators.components import connected_components
from jobsift.operators.ordering import add_global_position
from jobsift.operators.set_graph import (
    _Blocks,
    co_occurrence_pagerank,
    shortest_hop_counts,
)
from jobsift.operators.word_graph import word_centrality, word_communities
from jobsift.operators.word_pairs import WordPairStats
from jobsift.session import estimate_size_bytes, session_settings
from jobsift.sources.dataset import load
from jobsift.sources.scratch import stage_to_parquet
from tests.helpers import run_with_shuffle_count, to_sorted_tuples
from tests.made_up import frame, post, create_posts_df


def create_posts_from_texts(spark, texts):
    return create_posts_df(spark, *(post(n, text) for n, text in enumerate(texts)))


def test_pair_weight_uses_more_frequent_word(spark):
    posts_df = create_posts_from_texts(
        spark, ["RT Spark spark jobs", "spark jobs in Oakland", "your chef jobs", "who"]
    )
    assert to_sorted_tuples(WordPairStats(posts_df).top()) == [
        (1, "oakland", "spark", 1, pytest.approx(math.log(2))),
        (2, "jobs", "spark", 2, pytest.approx(2 * math.log(4 / 3))),
        (3, "chef", "jobs", 1, pytest.approx(math.log(4 / 3))),
        (4, "jobs", "oakland", 1, pytest.approx(math.log(4 / 3))),
    ]


def test_finds_top_pair_when_other_words_have_higher_score_bounds(spark):
    single_word_texts = ["aa", "bb", "cc", "dd", "ee"] * 9
    posts_df = create_posts_from_texts(
        spark, [*single_word_texts, "aa bb", *["rare pair"] * 3]
    )
    assert to_sorted_tuples(
        WordPairStats(posts_df).top(1).select("w1", "w2", "count")
    ) == [("pair", "rare", 3)]


def limit_broadcast_threshold(spark, df):
    conf = {"spark.sql.autoBroadcastJoinThreshold": str(estimate_size_bytes(df) - 1)}
    return session_settings(spark, conf)


@pytest.mark.parametrize("common_words", [1, 7, 40])
def test_common_and_rare_pair_scores_match_brute_force(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr("jobsift.operators.word_pairs.MAX_INLINED_ITEMS", common_words)
    monkeypatch.setattr("jobsift.operators.joins.HOT_KEY_ROWS", 3)
    rng = random.Random(3)
    words = [f"x{a}{b}" for a, b in product("abcdefghijklmnop'", repeat=2)]
    # Synthetic posts with many tied counts, duplicate and null IDs, and null or empty texts.
    word_sets = [rng.sample(words, size) for size in (0, 1, 2, 9, 9, 65, 150)] + [
        words[:10]
    ] * 3
    rows = [
        post(n % 3 or None, " ".join(word_set)) for n, word_set in enumerate(word_sets)
    ]
    pair_stats = WordPairStats(create_posts_df(spark, *rows, post(1, None)))
    with limit_broadcast_threshold(spark, pair_stats.word_counts):
        actual = to_sorted_tuples(pair_stats.scores())

    doc_freq = Counter(word for word_set in word_sets for word in word_set)
    pair_counts = Counter(
        pair for word_set in word_sets for pair in combinations(sorted(word_set), 2)
    )
    assert actual == [
        (
            a,
            b,
            count,
            pytest.approx(
                count * math.log((len(word_sets) + 1) / max(doc_freq[a], doc_freq[b]))
            ),
        )
        for (a, b), count in sorted(pair_counts.items())
    ]


def test_pairs_with_common_word_are_shuffled_once(spark):
    rare_words = [
        "x" + "".join(letters) for letters in product("abcdefghijk", repeat=4)
    ]
    common_text = " ".join(f"y{letter}" for letter in "abcdefgh")
    pair_stats = WordPairStats(
        create_posts_from_texts(spark, [f"{common_text} {word}" for word in rare_words])
    )
    with limit_broadcast_threshold(spark, pair_stats.word_counts):
        totals, shuffled_rows = run_with_shuffle_count(
            spark, lambda: pair_stats.scores().agg(F.count("log_weight"))
        )
    distinct_pairs = 8 * len(rare_words) + math.comb(8, 2)
    assert totals == [(distinct_pairs,)]
    assert shuffled_rows < 2 * distinct_pairs


def test_centrality_sums_to_one_over_paired_words(spark):
    scores = dict(
        to_sorted_tuples(
            word_centrality(
                create_posts_from_texts(spark, ["hub aa", "hub bb", "alone"]), 1
            )
        )
    )
    assert scores == pytest.approx(
        {"hub": 0.05 + 0.85 * 2 / 3, "aa": 0.575 / 3, "bb": 0.575 / 3}
    )


def test_pagerank_iteration_shuffles_fewer_rows_than_nodes(spark, monkeypatch):
    monkeypatch.setattr("jobsift.operators.set_graph.BLOCK_SIZES", (10, 1_000))
    rng, num_nodes = random.Random(9), 500
    node_sets = [rng.sample(range(num_nodes), 2 + n % 9) for n in range(1_000)]
    sets_df = frame(spark, "key int, nodes array<int>", enumerate(node_sets))
    sets_df = sets_df.withColumn("nodes", col("nodes").cast("array<string>"))
    weights, expected = np.zeros((num_nodes, num_nodes)), np.full(
        num_nodes, 1 / num_nodes
    )
    for nodes in node_sets:
        weights[np.ix_(nodes, nodes)] += 1 - np.eye(len(nodes))
    for _ in range(7):
        expected = 0.15 / num_nodes + 0.85 * weights @ (expected / weights.sum(axis=0))

    initial_ranks, setup_shuffled_rows = run_with_shuffle_count(
        spark, lambda: co_occurrence_pagerank(sets_df, 0)
    )
    final_ranks, total_shuffled_rows = run_with_shuffle_count(
        spark, lambda: co_occurrence_pagerank(sets_df, 7)
    )
    assert dict(initial_ranks) == {
        str(node): 1 / num_nodes for node in range(num_nodes)
    }
    assert dict(final_ranks) == pytest.approx(
        {str(n): s for n, s in enumerate(expected)}, rel=1e-12
    )
    assert 0 < (total_shuffled_rows - setup_shuffled_rows) / 7 < num_nodes


@pytest.mark.parametrize("edges_per_contraction", [1, 10_000])
def test_connected_components_of_long_chains_and_hubs(
    cluster_like, edges_per_contraction
):
    rng = random.Random(3)
    nodes = rng.sample(range(-(2**61), 2**61), 900)
    chain = nodes[:600]
    star = nodes[600:890]
    clique = nodes[890:]
    edges = [
        *pairwise(chain),
        *((star[5], leaf) for leaf in star),
        *combinations(clique, 2),
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        frame(cluster_like, "a bigint, b bigint", edges * 2), edges_per_contraction
    )
    groups = (chain, star, clique)
    assert to_sorted_tuples(components_df) == sorted(
        (n, min(g)) for g in groups for n in g if n != min(g)
    )


def test_small_graph_is_contracted_on_all_cores_and_merged_by_star_steps(spark):
    chain_df = spark.range(40, numPartitions=1).selectExpr(
        "id + 1 AS high", "id AS low"
    )
    partition_ids_df = (
        components._contract_in_tasks(chain_df, 10_000)
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism
    with patch.object(
        components, "_large_star", wraps=components._large_star
    ) as large_star_spy:
        assert to_sorted_tuples(connected_components(chain_df)) == [
            (node, 0) for node in range(1, 41)
        ]
    assert large_star_spy.called


def test_hop_counts_follow_shortest_paths(spark):
    node_sets = map(list, ["ab", "bc", "cde", "ea", "xy", "c"])
    sets_df = frame(spark, "key int, nodes array<string>", enumerate(node_sets))
    seeds_df = frame(spark, "node string", zip("aq"))
    expected = {"a": 0, "q": 0, "b": 1, "e": 1, "c": 2, "d": 2}
    assert to_sorted_tuples(shortest_hop_counts(seeds_df, sets_df)) == sorted(
        expected.items()
    )


def test_hop_counts_propagate_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("jobsift.operators.set_graph.BLOCK_SIZES", (2, 4))
    ring = [[f"n{step}", f"n{(step + 1) % 13}"] for step in range(13)]
    sets_df = frame(spark, "key int, nodes array<string>", enumerate(ring))
    expected = sorted((f"n{step}", min(step, 13 - step)) for step in range(13))
    assert (
        to_sorted_tuples(
            shortest_hop_counts(frame(spark, "node string", [("n0",)]), sets_df)
        )
        == expected
    )


def test_hop_counts_skip_blocks_without_updates(spark, monkeypatch):
    monkeypatch.setattr("jobsift.operators.set_graph.BLOCK_SIZES", (2, 2))
    disjoint_sets = [[f"a{n}", f"b{n}"] for n in range(40)]
    sets_df = frame(spark, "key int, nodes array<string>", enumerate(disjoint_sets))
    with patch.object(
        _Blocks, "only", autospec=True, side_effect=_Blocks.only
    ) as block_filter_spy:
        hop_counts_df = shortest_hop_counts(
            frame(spark, "node string", [("a7",)]), sets_df
        )
    assert to_sorted_tuples(hop_counts_df) == [("a7", 0), ("b7", 1)]
    assert {len(call.args[1]) for call in block_filter_spy.call_args_list} == {1}


def test_weakly_linked_cliques_form_separate_communities(cluster_like):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [(a, b, 10) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(left[0], right[1], 3) for left, right in pairwise(cliques)]
    members_df = detect_communities(
        frame(cluster_like, "a bigint, b bigint, w bigint", edges)
    )
    communities_df = members_df.groupBy("community").agg(
        sort_array(collect_list("node"))
    )
    assert sorted(nodes for _, nodes in to_sorted_tuples(communities_df)) == [
        list(clique) for clique in cliques
    ]


def test_community_detection_shuffles_fewer_rows_than_edges(cluster_like):
    pairs_df = cluster_like.range(500_000).selectExpr(
        "id DIV 500 AS a", "id % 500 AS b"
    )
    edges_df = pairs_df.selectExpr(
        "a", "b + a DIV 500 * 500 AS b", "1L AS weight"
    ).filter("a < b")
    members, shuffled_rows = run_with_shuffle_count(
        cluster_like, lambda: detect_communities(edges_df)
    )
    assert len({(node // 500, community) for node, community, _ in members}) == 2
    assert len({community for _, community, _ in members}) == 2
    assert shuffled_rows < edges_df.count()


def test_modularity_gains_are_exact_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("jobsift.operators.adjacency.BLOCK_SIZES", (10, 50))
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**61), 2**61), 40)
    edges = [(*rng.choices(nodes, k=2), rng.choice([0, 7, 2**33])) for _ in range(150)]
    members = to_sorted_tuples(
        detect_communities(frame(spark, "a bigint, b bigint, w bigint", edges))
    )
    community_by_node = {node: community for node, community, _ in members}
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    inverse_total_weight = 1 / sum(weight for *_, weight in directed_edges)
    assert [node for node, *_ in members] == sorted({a for a, *_ in directed_edges})
    for node, community, modularity_gain in members:
        degree = sum(weight for a, _, weight in directed_edges if a == node)
        other_members_degree = sum(
            weight
            for a, _, weight in directed_edges
            if a != node and community_by_node[a] == community
        )
        internal_weight = sum(
            weight
            for a, b, weight in directed_edges
            if a == node and community_by_node[b] == community
        )
        assert modularity_gain == math.floor(
            internal_weight - inverse_total_weight * degree * other_members_degree
        )


def test_pair_scores_by_id_match_scores_by_word(cluster_like):
    rng = random.Random(8)
    words = [f"x{a}{b}" for a in "abcdefghijklm" for b in "abcdefghijklm"]
    texts = [" ".join(rng.sample(words, size)) for size in (0, 1, 2, 9, 9, 64, 65, 150)]
    pair_stats = WordPairStats(
        create_posts_from_texts(cluster_like, [*texts, *texts[:4], None])
    )
    word_ids_df = stage_to_parquet(
        add_global_position(pair_stats.word_counts, ["word"])
    )
    word_by_id = dict(to_sorted_tuples(word_ids_df.select("position", "word")))
    actual = [
        (word_by_id[a], word_by_id[b], score)
        for a, b, score in to_sorted_tuples(pair_stats.scores_by_id(word_ids_df))
    ]
    assert actual == to_sorted_tuples(pair_stats.scores().drop("count"))


def test_word_communities_match_post_topics(spark):
    rng = random.Random(4)
    topics = [[f"{prefix}{suffix}" for suffix in "abcde"] for prefix in "klnopqrs"]
    texts = [" ".join(rng.sample(topic, 3)) for topic in topics for _ in range(40)]
    texts += ["ka kb la rarity", "alone", "seen once", None]
    members_df = word_communities(create_posts_from_texts(spark, texts))
    communities_df = members_df.groupBy("community", "community_size").agg(
        sort_array(collect_list("word"))
    )
    expected = [["alone"], [*topics[0], "rarity"], *topics[1:], ["once", "seen"]]
    assert sorted(words for *_, words in to_sorted_tuples(communities_df)) == sorted(
        expected
    )
    assert all(
        name in words and size == len(words)
        for name, size, words in to_sorted_tuples(communities_df)
    )


def test_word_communities_group_by_job_without_giant_community(spark, medium_data):
    members_df = word_communities(load(spark, medium_data, "posts"))
    community_by_word = dict(to_sorted_tuples(members_df.select("word", "community")))
    job_skill_pairs = [
        ("chef", "menu"),
        ("teacher", "lessons"),
        ("sales", "quota"),
        ("nurse", "patients"),
    ]
    assert all(
        community_by_word[job] == community_by_word[skill]
        for job, skill in job_skill_pairs
    )
    assert len({community_by_word[job] for job, _ in job_skill_pairs}) == len(
        job_skill_pairs
    )
    assert (
        members_df.agg(F.max("community_size")).first()[0] < len(community_by_word) / 10
    )
