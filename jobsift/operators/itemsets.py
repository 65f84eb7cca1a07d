"""Operations on itemset columns, such as a post's distinct words or hashtags."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from jobsift.functions.lists import filter_allowed_elements
from jobsift.operators.grouping import (
    hash_to_block,
    factorize_ids,
    chunk_by_size,
    sum_weights_by_pair,
)
from jobsift.operators.joins import lookup_join
from jobsift.operators.parcels import MESSAGE_SCHEMA, binary_to_numpy, scatter_messages
from jobsift.session import estimate_size_bytes, max_parallelism
from jobsift.sources.scratch import stage_to_parquet
from jobsift.sources.shipping import ship_library

MAX_INLINED_ITEMS = 5_000
TILE_WIDTH = 64
# Stored itemsets grow about 100x when expanded into pairs.
_SET_BYTES_PER_TASK = 4 << 20
_PAIRS_PER_BATCH = 3_000_000


def filter_allowed_items(
    df: DataFrame,
    column: str,
    allowed: DataFrame,
    key: str = "tid",
    max_inlined: int = MAX_INLINED_ITEMS,
) -> DataFrame:
    """Filter each row's itemset to the values in the single-column DataFrame ``allowed``.

    A small allowlist is inlined into the plan to avoid a shuffle. A larger one is semi-joined, and
    the items are regrouped by the unique ``key``. Rows are kept even if their set becomes empty.
    """
    allowed_rows = allowed.limit(max_inlined + 1).collect()
    if len(allowed_rows) <= max_inlined:
        return df.withColumn(
            column,
            filter_allowed_elements(column, (value for (value,) in allowed_rows)),
        )

    items = df.select(key, explode_outer(column).alias("item"))
    matched_items = lookup_join(
        items,
        stage_to_parquet(allowed.toDF("item")),
        ["item"],
        spread_by=key,
        how="left_semi",
    )
    filtered_sets = matched_items.groupBy(key).agg(collect_list("item").alias(column))
    joined = df.drop(column).join(filtered_sets, key, "left")
    return joined.withColumn(column, coalesce(column, array())).select(*df.columns)


def count_pairs(df: DataFrame, column: str, tile_width: int = TILE_WIDTH) -> DataFrame:
    """Count the rows in which each item pair co-occurs, returning ``w1 < w2`` and ``count``.

    A set of n items has about n^2/2 pairs, so one very long text could stall a task for hours.
    To avoid this skew, each set's triangular pair matrix is split into tiles of at most
    ``tile_width`` squared pairs, which are repartitioned evenly before being expanded and counted.

    Items may be strings or bigints. Bigints are counted several times faster; materialize them
    with ``stage_to_parquet`` first.
    """
    spark = df.sparkSession
    target_partitions = max(
        estimate_size_bytes(df) // _SET_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    width, size = lit(tile_width), F.size("items")
    tiles = (
        df.select(sort_array(column).alias("items"))
        .withColumn("top", explode(when(size > 1, sequence(lit(1), size, width))))
        .withColumn("left", explode(sequence("top", size, width)))
        .select(
            F.slice("items", "top", width).alias("firsts"),
            when(col("left") > col("top"), F.slice("items", "left", width)).alias(
                "seconds"
            ),
        )
        .repartition(min(target_partitions, max_parallelism(spark)))
    )
    if dict(df.dtypes)[column] == "array<bigint>":
        num_items = array_size(column).cast("bigint")
        (num_ordered_pairs,) = df.agg(
            zeroifnull(F.sum(num_items * (num_items - 1)))
        ).first()
        return _count_by_sorting(
            tiles, max(num_ordered_pairs // 2 // _PAIRS_PER_BATCH, target_partitions)
        )

    # Diagonal tiles have a null "seconds" and pair each item with the later items in "firsts".
    paired_items = coalesce("seconds", F.slice("firsts", col("offset") + 2, width))
    pairs = tiles.select("*", posexplode_outer("firsts").alias("offset", "w1")).select(
        "w1", explode(paired_items).alias("w2")
    )
    return pairs.groupBy("w1", "w2").count()


def _count_by_sorting(tiles: DataFrame, num_blocks: int) -> DataFrame:
    """Pre-aggregate pairs in bounded chunks of tiles, then hash-partition and sum the counts."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_pairs = [], 0
        for batch in batches:
            left_sizes, right_sizes = _get_tile_lengths(batch)
            pairs_per_tile = np.where(
                right_sizes > 0,
                left_sizes * right_sizes,
                left_sizes * (left_sizes - 1) // 2,
            )
            for chunk in chunk_by_size(pairs_per_tile, _PAIRS_PER_BATCH // 10):
                buffer.append(batch[chunk])
                buffered_pairs += pairs_per_tile[chunk].sum()
                if buffered_pairs >= _PAIRS_PER_BATCH:
                    yield from _count_tile_pairs(pa.concat_batches(buffer), num_blocks)
                    buffer, buffered_pairs = [], 0
        if buffered_pairs:
            yield from _count_tile_pairs(pa.concat_batches(buffer), num_blocks)

    def merge_partial_counts(messages: pa.Table) -> pa.Table:
        w1, w2, counts = binary_to_numpy(messages["content"], "<i8").reshape(-1, 3).T
        (w1, left_codes), (w2, right_codes) = factorize_ids(w1), factorize_ids(w2)
        left_codes, right_codes, counts = sum_weights_by_pair(
            left_codes, right_codes, counts
        )
        return pa.table({"w1": w1[left_codes], "w2": w2[right_codes], "count": counts})

    ship_library(tiles.sparkSession)
    return (
        tiles.mapInArrow(compute_partial_counts, MESSAGE_SCHEMA)
        .repartitionById(min(num_blocks, max_parallelism(tiles.sparkSession)), "block")
        .groupBy("block")
        .applyInArrow(merge_partial_counts, "w1 bigint, w2 bigint, count bigint")
    )


def _get_tile_lengths(tiles: pa.RecordBatch) -> list[np.ndarray]:
    return [
        column.value_lengths().fill_null(0).to_numpy().astype(int)
        for column in tiles.columns
    ]


def _count_tile_pairs(tiles: pa.RecordBatch, num_blocks: int) -> list[pa.RecordBatch]:
    # Concatenate "firsts" (left) then "seconds" (right), so each left item pairs with a contiguous range.
    items, codes = factorize_ids(
        np.concatenate([column.flatten().to_numpy() for column in tiles.columns])
    )
    left_sizes, right_sizes = _get_tile_lengths(tiles)
    num_left_items = left_sizes.sum()
    range_ends = np.where(
        right_sizes > 0, num_left_items + right_sizes.cumsum(), left_sizes.cumsum()
    ).repeat(left_sizes)
    right_sizes = right_sizes.repeat(left_sizes)
    pairs_per_item = np.where(
        right_sizes > 0, right_sizes, range_ends - np.arange(num_left_items) - 1
    )
    right_indices = (range_ends - pairs_per_item.cumsum()).repeat(pairs_per_item)
    right_indices += np.arange(len(right_indices))

    keys = (codes[:num_left_items].astype(np.int64) << 32).repeat(pairs_per_item)
    keys |= codes[right_indices]
    keys.sort()
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    w1 = items[keys >> 32]
    w2 = items[keys & 0xFFFFFFFF]
    return scatter_messages(
        hash_to_block(num_blocks, w1, w2), np.column_stack([w1, w2, counts])
    )
