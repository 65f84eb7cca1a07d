"""Tests for skew-handling operators against standard window functions and brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from jobsift.operators.itemsets import count_pairs, filter_allowed_items
from jobsift.operators.joins import lookup_join
from jobsift.operators.ordering import DistributedWindow, add_global_position
from jobsift.operators.ranking import top_k_per_group
from jobsift.session import session_settings
from tests.helpers import assert_same_rows, collect_column, to_sorted_tuples
from tests.made_up import frame


@pytest.fixture
def skewed(cluster_like):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [(rng.choice(keys), n, rng.choice([None, n % 50, -n])) for n in range(400)]
    rng.shuffle(rows)
    return frame(cluster_like, "key string, n int, value int", rows)


def test_global_positions_are_contiguous_across_blocks(skewed):
    order_by = [desc_nulls_last("key"), "value", "n"]
    expected_df = skewed.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
    assert_same_rows(add_global_position(skewed, order_by), expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_distributed_window_matches_standard_window(skewed, keys):
    window = DistributedWindow(keys, ["n"])
    standard_window = Window.partitionBy(*keys).orderBy("n")
    blocks_df = window.split(skewed)
    assert blocks_df.filter("key = 'hot'").select("_block").distinct().count() > 1

    totals_df = window.running(
        blocks_df, sums={"total": "value"}, maxima={"peak": "value"}
    )
    actual_df = window.neighbours(
        totals_df, previous={"before": "value"}, following={"after": "value"}
    )
    functions = {"total": F.sum, "peak": F.max, "before": lag, "after": lead}
    expected_df = skewed.withColumns(
        {name: f("value").over(standard_window) for name, f in functions.items()}
    )
    assert_same_rows(
        actual_df.select(*expected_df.columns), expected_df.fillna({"total": 0})
    )


def test_salted_top_k_matches_unsalted(spark, skewed):
    order_by = [desc("value"), "n"]
    expected = to_sorted_tuples(top_k_per_group(skewed, ["key"], order_by, 5))
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert (
            to_sorted_tuples(top_k_per_group(skewed, ["key"], order_by, 5)) == expected
        )
    assert len(expected) == 20


@pytest.mark.parametrize("tile_width", [1, 3, 64])
def test_tiling_counts_each_pair_exactly_once(spark, tile_width):
    rng = random.Random(2)
    word_sets = [rng.sample("abcdefghijklm'", size) for size in range(14)]
    pairs_df = count_pairs(
        frame(spark, "words array<string>", zip(word_sets)), "words", tile_width
    )
    expected = Counter(
        pair for words in word_sets for pair in combinations(sorted(words), 2)
    )
    assert to_sorted_tuples(pairs_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


@pytest.mark.parametrize("max_inlined", [0, 10])
def test_allowlist_filter_gives_same_result_with_and_without_inlining(
    spark, max_inlined
):
    special_char_tags = ["${x}", "\\", "it's", "é"]
    df = frame(
        spark,
        "tid bigint, tags array<string>",
        enumerate([[*special_char_tags, "e"], ["e"], []]),
    )
    allowed_df = frame(spark, "tag string", zip(special_char_tags))
    filtered_df = filter_allowed_items(df, "tags", allowed_df, max_inlined=max_inlined)
    assert [sorted(tags) for tags in collect_column(filtered_df, "tags")] == [
        special_char_tags,
        [],
        [],
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("uses", ["uses", None])
def test_lookup_join_spreads_hot_key_across_partitions_and_matches_standard_join(
    cluster_like, how, uses
):
    key_expr = "CASE WHEN id % 3 > 0 THEN 7 WHEN id % 30 > 0 THEN id END AS key"
    skewed_df = cluster_like.range(30_000).selectExpr(key_expr, "id")
    lookup_df = cluster_like.range(20_000).selectExpr(
        "int(id) AS key", "if(id = 7, 2e4, 1) AS uses"
    )
    joined_df = lookup_join(
        skewed_df, lookup_df, ["key"], spread_by="id", how=how, uses=uses
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_counts = to_sorted_tuples(
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("key") == 7))
    )
    assert max(hot_rows for _, hot_rows in partition_counts) < 8_000
