"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

For unit vectors, maximising cosine similarity is equivalent to minimising Euclidean distance, which
p-stable hashes preserve. The buckets of all hash tables are partitioned into cells of bounded size,
and skewed buckets are salted across several cells. Each query is routed only to the cells holding
the buckets it probes. Candidates are reranked by exact cosine similarity within each cell, and the
per-cell results are merged into a global top k.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    size,
    xxhash64,
)

from jobsift.llm.hashing import find_equal_runs, mix64
from jobsift.llm.reranking import NEIGHBOURS_SCHEMA, Block, TopKCandidates
from jobsift.llm.stable_hash import StableHashFamily
from jobsift.llm.tasks import prepare_workers
from jobsift.operators.ranking import top_k_per_group
from jobsift.session import max_parallelism
from jobsift.sources.scratch import stage_to_parquet

NUMBERS_PER_CELL = 2 << 20

_SLOT_WIDTHS = np.geomspace(0.05, 50, 128)
_MOST_CROWDED_BUCKETS = 100_000
_ROUTED_AT_ONCE = 1 << 17
_CELLS_PER_TASK = 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the LSH index size and slot width tuning.

    Tuning selects the smallest width at which ``tuning_sample`` rows, sampled by hash, achieve
    ``target_recall`` against their exact neighbours in the full dataset.
    """

    tables: int = 8
    probes_per_table: int = 96
    tuning_sample: int = 256
    target_recall: float = 0.98


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and
    the exact cosine ``score``. Every row is indexed, a query never matches its own id, and ties are
    broken by the smaller id. Rows with a null id are dropped, as are vectors that are null, all
    zero, or contain a null or non-finite value. Duplicate ids keep the maximum vector, and shorter
    vectors are zero-padded. A query with fewer than ``k`` candidates in its buckets falls back to
    a brute-force search over all cells.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    # Identical vectors tie, so only their k + 1 smallest ids can appear in any result.
    pruned = top_k_per_group(
        _clean_vectors(vectors), ["embedding"], ["vec_id"], k + 1
    ).drop("rank")
    vectors = stage_to_parquet(pruned)
    queries = stage_to_parquet(_clean_vectors(queries))
    num_rows = vectors.count()
    if not num_rows:
        return _rank_top_k(spark.createDataFrame([], NEIGHBOURS_SCHEMA), k)

    dimensions = vectors.union(queries).agg(F.max(size("embedding"))).first()[0]
    family = _fit_hash_family(vectors, num_rows, dimensions, k, settings)
    approx_results = stage_to_parquet(
        _search(vectors, queries, _build_layout(vectors, num_rows, family), k)
    )
    complete_ids = approx_results.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    incomplete_queries = stage_to_parquet(
        queries.join(complete_ids, "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return approx_results
    single_bucket_family = replace(family, tables=1, hashes=1, width=math.inf, probes=1)
    exact_results = _search(
        vectors,
        incomplete_queries,
        _build_layout(vectors, num_rows, single_bucket_family),
        k,
    )
    return _rank_top_k(approx_results.union(exact_results), k)


def _search(
    vectors: DataFrame, queries: DataFrame, layout: "_Layout", k: int
) -> DataFrame:
    dimensions = layout.family.dimensions

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _search_cells(batches, dimensions, k):
            yield from results.to_batches()

    routed = layout.route(vectors, is_query=False).union(
        layout.route(queries, is_query=True)
    )
    num_partitions = max(
        max_parallelism(vectors.sparkSession), layout.cells // _CELLS_PER_TASK
    )
    by_cell = routed.repartition(num_partitions, "cell").sortWithinPartitions(
        "cell", "is_query"
    )
    return _rank_top_k(by_cell.mapInArrow(search_partition, NEIGHBOURS_SCHEMA), k)


def _clean_vectors(rows: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_rows = rows.filter(is_finite & exists(embedding, lambda x: x != 0)).dropna(
        subset="vec_id"
    )
    by_id = valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_k_per_group(deduplicated, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _fit_hash_family(
    vectors: DataFrame, rows: int, dimensions: int, k: int, settings: IndexSettings
) -> StableHashFamily:
    """Scale the hash count with the row count, then tune the width on recall against brute force."""
    num_hashes = max(2, round(math.log2(rows)))
    sample = vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(settings.tuning_sample)
    queries = Block.of(sample.toArrow().sort_by("vec_id"), dimensions)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = TopKCandidates(queries, Block.of(batch, dimensions), k)
            candidates.compare(np.arange(len(queries.ids)), np.arange(batch.num_rows))
            yield from candidates.best().to_batches()

    # Small enough to broadcast: at most k rows per sampled query.
    ground_truth = broadcast(
        _rank_top_k(vectors.mapInArrow(brute_force_search, NEIGHBOURS_SCHEMA), k)
    )
    true_neighbours = vectors.join(ground_truth, "vec_id").toArrow()
    query_indices = np.searchsorted(queries.ids, true_neighbours["query_id"].to_numpy())
    targets = Block.of(true_neighbours, dimensions).units

    def build_family(width: float) -> StableHashFamily:
        return StableHashFamily(
            dimensions, settings.tables, num_hashes, width, settings.probes_per_table
        )

    def meets_target_recall(width: float) -> bool:
        probes = build_family(width).probe_sequence(queries.units)
        target_buckets = build_family(width).buckets(targets)
        is_found = (
            probes[query_indices][:, None, :] == target_buckets[:, :, None]
        ).any(axis=(1, 2))
        return is_found.sum() >= settings.target_recall * len(is_found)

    return build_family(
        _SLOT_WIDTHS[bisect_left(_SLOT_WIDTHS[:-1], True, key=meets_target_recall)]
    )


@dataclass(frozen=True)
class _Layout:
    """Maps buckets to cells. A skewed bucket is split into ``parts`` across consecutive cells."""

    family: StableHashFamily
    cells: int
    parts: dict[int, int] = field(default_factory=dict)

    def route(self, rows: DataFrame, is_query: bool) -> DataFrame:
        """Return one row per vector and destination cell, with the vector's ``buckets`` in that cell."""
        broadcast_layout = rows.sparkSession.sparkContext.broadcast(self)
        buckets_per_row = self.family.tables * (self.family.probes if is_query else 1)
        chunk_size = max(1, _ROUTED_AT_ONCE // buckets_per_row)

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    yield broadcast_layout.value.route_batch(
                        batch.slice(start, chunk_size), is_query
                    )

        schema = f"{rows.schema.toDDL()}, cell bigint, buckets array<bigint>"
        return rows.mapInArrow(route_partition, schema).withColumn(
            "is_query", lit(is_query)
        )

    def route_batch(self, batch: pa.RecordBatch, is_query: bool) -> pa.RecordBatch:
        """Route a batch to cells.

        Queries are replicated to every part of a skewed bucket; indexed vectors are hashed to one.
        """
        block = Block.of(batch, self.family.dimensions)
        bucket_ids = (self.family.probe_sequence if is_query else self.family.buckets)(
            block.units
        )
        row_indices, buckets = (
            np.arange(len(bucket_ids)).repeat(bucket_ids.shape[1]),
            bucket_ids.ravel(),
        )
        num_parts = np.ones(len(buckets), np.int64)
        is_skewed = np.isin(buckets, list(self.parts))
        num_parts[is_skewed] = [
            self.parts[bucket] for bucket in buckets[is_skewed].tolist()
        ]
        if is_query:
            salt = np.arange(num_parts.sum()) - (num_parts.cumsum() - num_parts).repeat(
                num_parts
            )
            row_indices, buckets = row_indices.repeat(num_parts), buckets.repeat(
                num_parts
            )
        else:
            salt = mix64(block.ids[row_indices]).view(np.int64) % num_parts
        cells = (mix64(buckets).view(np.int64) % self.cells + salt) % self.cells
        row_cell_keys = row_indices * self.cells + cells
        order = np.argsort(row_cell_keys, kind="stable")
        starts, _ = find_equal_runs(row_cell_keys[order])
        bucket_lists = pa.ListArray.from_arrays(
            np.append(starts, len(order)), buckets[order]
        )
        routed = batch.take(row_indices[order[starts]]).append_column(
            "cell", cells[order[starts]]
        )
        return routed.append_column("buckets", bucket_lists)


def _build_layout(vectors: DataFrame, rows: int, family: StableHashFamily) -> _Layout:
    rows_per_cell = max(2, NUMBERS_PER_CELL // family.dimensions)
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    layout = _Layout(
        family, max(num_cores, math.ceil(rows * family.tables / rows_per_cell))
    )
    entries = _Layout(family, 1).route(vectors, is_query=False)
    bucket_sizes = (
        entries.select(explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    part_counts = bucket_sizes.select(
        "bucket", ceil(col("count") / (rows_per_cell // 2)).alias("parts")
    )
    skewed_buckets = (
        part_counts.filter("parts > 1")
        .orderBy(desc("parts"))
        .limit(_MOST_CROWDED_BUCKETS)
    )
    return replace(layout, parts=dict(skewed_buckets.collect()))


def _search_cells(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.Table]:
    """Buffer the indexed vectors of one cell at a time and stream its queries against them."""
    current_cell, buffered, searcher = None, [], None
    for batch in batches:
        run_keys = 2 * batch["cell"].to_numpy() + np.asarray(batch["is_query"])
        for start, count in zip(*find_equal_runs(run_keys)):
            rows, (cell_id, is_query) = batch.slice(start, count), divmod(
                run_keys[start], 2
            )
            if cell_id != current_cell:
                current_cell = cell_id
                buffered = []
                searcher = None
            if not is_query:
                buffered.append(rows)
            elif buffered:
                searcher = searcher or _build_cell_searcher(
                    pa.concat_batches(buffered), dimensions, k
                )
                yield searcher(rows)


def _build_cell_searcher(
    cell: pa.RecordBatch, dimensions: int, k: int
) -> Callable[..., pa.Table]:
    members = Block.of(cell, dimensions)
    members_by_bucket = dict(_group_by_bucket(cell))
    nonempty_buckets = np.array(list(members_by_bucket))

    def search(queries: pa.RecordBatch) -> pa.Table:
        candidates = TopKCandidates(Block.of(queries, dimensions), members, k)
        for bucket, query_indices in _group_by_bucket(queries, nonempty_buckets):
            candidates.compare(query_indices, members_by_bucket[bucket])
        return candidates.best()

    return search


def _group_by_bucket(
    rows: pa.RecordBatch, allowed_buckets: np.ndarray | None = None
) -> Iterator[tuple]:
    """Return (bucket, row indices) pairs, optionally restricted to ``allowed_buckets``."""
    buckets = rows["buckets"].flatten().to_numpy()
    row_indices = np.arange(rows.num_rows).repeat(
        pc.list_value_length(rows["buckets"]).to_numpy()
    )
    if allowed_buckets is not None:
        is_allowed = np.isin(buckets, allowed_buckets)
        buckets = buckets[is_allowed]
        row_indices = row_indices[is_allowed]
    order = np.argsort(buckets)
    starts, _ = find_equal_runs(buckets[order])
    return zip(
        buckets[order[starts]].tolist(), np.split(row_indices[order], starts[1:])
    )
