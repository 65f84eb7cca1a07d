"""Connected components computed with iterative joins and aggregations.

Each iteration is staged to shared storage, so a lost executor costs at most one iteration.
Only the latest iteration is retained.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, greatest, posexplode

from jobsift.operators.joins import lookup_join
from jobsift.sources.scratch import IterationStager

_EDGES_PER_CONTRACTION = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_contraction: int = _EDGES_PER_CONTRACTION
) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node ID it is connected to.

    ``edges`` has two bigint columns. The minimum node of each component is omitted from the result.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so the iteration count is
    logarithmic in the length of the longest path. Between steps, each task locally contracts
    arbitrary chunks of up to about ``edges_per_contraction`` edges. Smaller graphs are still
    distributed across all cores, and the star steps merge the partial results.
    """
    edges = _orient_edges(edges).distinct()
    stager = IterationStager()
    while True:
        edges = stager.advance(
            _contract_in_tasks(stager.stage(edges), edges_per_contraction)
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = stager.stage(
            _large_star(edges, stager.stage(_find_min_neighbours(edges)))
        )
        edges = _small_star(edges, stager.stage(_find_min_neighbours(edges)))


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    return non_loop_edges.select(
        greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"), count("*").alias("n"))


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    least = least.withColumnRenamed("high", "low")
    joined = lookup_join(edges, least, ["low"], spread_by="high", how="left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbour_edges = lookup_join(
        edges, least, ["high"], spread_by="low", uses="n"
    ).select("low", "least")
    return _orient_edges(
        neighbour_edges.union(least.select("high", "least"))
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()


def _contract_in_tasks(edges: DataFrame, edges_per_contraction: int) -> DataFrame:
    """Contract bounded chunks of edges into star graphs with the same connectivity."""

    def contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        endpoints = np.concatenate([table["high"].to_numpy(), table["low"].to_numpy()])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        high, low = indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while len(high):
            np.minimum.at(parent, np.maximum(high, low), np.minimum(high, low))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            is_unmerged = parent[high] != parent[low]
            high = parent[high[is_unmerged]]
            low = parent[low[is_unmerged]]
        is_leaf = parent != np.arange(len(nodes))
        return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent[is_leaf]]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_edges += batch.num_rows
            if buffered_edges >= edges_per_contraction:
                yield contract_to_stars(buffer)
                buffer, buffered_edges = [], 0
        if buffer:
            yield contract_to_stars(buffer)

    # Limit the partition count: with many small partitions, adjacent edges are rarely co-located.
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, 1 + edges.count() // edges_per_contraction)
    return edges.repartition(num_partitions).mapInArrow(
        contract_partition, "high bigint, low bigint"
    )
