"""Algorithms on a co-occurrence graph, where nodes are neighbours if they share a set, such as a post.

Edges are never materialized, so the work is linear in the size of the sets. Sets are hash-partitioned
into blocks of bounded size that are cached on the executors. An iteration shuffles only one value per
node and block containing it, so even a word in a third of all posts costs just one value per block.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, size, zeroifnull

from jobsift.operators.parcels import (
    MESSAGE_SCHEMA,
    CachedBlocks,
    binary_to_numpy,
    unpack_messages,
    resident,
    pack_messages,
)
from jobsift.session import max_parallelism
from jobsift.sources.scratch import (
    checkpoint_dataframe,
    new_scratch_path,
    stage_to_parquet,
)
from jobsift.sources.shipping import ship_library

# Min and max set members per block: enough to amortize task overhead, few enough to fit in memory.
BLOCK_SIZES = (100_000, 4_000_000)
_ITERATIONS_PER_CHECKPOINT = 5
_SLOTS_PER_NODE_PARTITION = 500_000
_NODE_PARTITION_SCHEMA = "block int, nodes array<string>, totals binary, readers binary, slots binary, routes binary"
_CONTRIBUTION_DTYPE = np.dtype([("slot", "<i4"), ("value", "<f8")])

# Takes the node values, the node index of each set member, and the set index of each member.
BlockStep = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def co_occurrence_pagerank(
    sets: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as ``node, score``, weighting each edge by the number of sets with both nodes.

    ``sets`` has an id and a list of distinct strings. Isolated nodes are omitted.

    Nodes are hashed into partitions, which store their nodes' slots in each block. An iteration
    sends one message of contributions from each partition to each block, and one of sums back.
    """

    def compute_scores(sums: pa.Table, partition: pa.Table) -> np.ndarray:
        received = np.bincount(
            binary_to_numpy(partition["routes"], "<i4"), unpack_messages(sums, "<f8")
        )
        return (1 - damping) * uniform_score + damping * received

    def send_contributions(sums: pa.Table, partition: pa.Table) -> pa.Table:
        scores = compute_scores(sums, partition) if len(sums) else uniform_score
        contributions = (scores / binary_to_numpy(partition["totals"], "<f8"))[
            binary_to_numpy(partition["routes"], "<i4")
        ]
        records = np.rec.fromarrays(
            [binary_to_numpy(partition["slots"], "<i4"), contributions],
            dtype=_CONTRIBUTION_DTYPE,
        )
        return pack_messages(
            partition["resident_block"][0].as_py(),
            binary_to_numpy(partition["readers"], "<i4"),
            records,
        )

    def build_score_table(sums: pa.Table, partition: pa.Table) -> pa.Table:
        nodes = partition["nodes"][0].values
        scores = (
            compute_scores(sums, partition)
            if len(sums)
            else np.full(len(nodes), uniform_score)
        )
        return pa.table({"node": nodes, "score": scores})

    with _build_blocks(sets) as blocks, _build_node_partitions(blocks) as partitions:
        uniform_score = 1 / (partitions.rows.agg(F.sum(size("nodes"))).first()[0] or 1)
        sums = sets.sparkSession.createDataFrame([], MESSAGE_SCHEMA)
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                sums = checkpoint_dataframe(sums)
            contributions = partitions.meet(
                sums,
                ["totals", "readers", "slots", "routes"],
                send_contributions,
                MESSAGE_SCHEMA,
            )
            sums = blocks.packed.meet(
                contributions,
                ["slots", "sizes"],
                _compute_block_messages,
                MESSAGE_SCHEMA,
            )
        scores = partitions.meet(
            sums, ["nodes", "routes"], build_score_table, "node string, score double"
        )
        return checkpoint_dataframe(scores)


def _sum_neighbour_values(values: np.ndarray, block: pa.Table) -> np.ndarray:
    """For each slot, sum the values of the other members of every set that contains it."""
    slots = binary_to_numpy(block["slots"], "<i4").astype(np.intp)
    sizes = binary_to_numpy(block["sizes"], "<i4")
    member_values = values[slots]
    neighbour_sums = np.add.reduceat(member_values, sizes.cumsum() - sizes).repeat(
        sizes
    )
    neighbour_sums -= member_values
    return np.bincount(slots, neighbour_sums)


def _compute_block_messages(parcels: pa.Table, block: pa.Table) -> pa.Table:
    """Reply to each node partition with its nodes' neighbour sums in this block, in the order sent."""
    parcels = parcels.sort_by("sender")
    contributions = binary_to_numpy(parcels["content"], _CONTRIBUTION_DTYPE)
    values = np.empty(len(contributions))
    values[contributions["slot"]] = contributions["value"]
    sizes = (
        pc.binary_length(parcels["content"]).to_numpy() // _CONTRIBUTION_DTYPE.itemsize
    )
    partition_ids = parcels["sender"].to_numpy().repeat(sizes)
    return pack_messages(
        parcels["block"][0].as_py(),
        partition_ids,
        _sum_neighbour_values(values, block)[contributions["slot"]],
    )


def _build_node_partitions(blocks: "_Blocks") -> AbstractContextManager[CachedBlocks]:
    """Build partitions holding each node's total weight and a routing table of block, slot and node."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            pa.table(batch[i : i + 1]) for batch in batches for i in range(len(batch))
        ):
            nodes = block["nodes"][0].values
            yield pa.record_batch(
                {
                    "reader": pa.repeat(block["resident_block"][0], len(nodes)),
                    "slot": np.arange(len(nodes), dtype=np.int32),
                    "node": nodes,
                    "weight": _sum_neighbour_values(np.ones(len(nodes)), block),
                }
            )

    def pack_partition(node_slots: pa.Table) -> pa.Table:
        node_slots = node_slots.sort_by(
            [("reader", "ascending"), ("slot", "ascending")]
        )
        nodes = node_slots["node"].combine_chunks().dictionary_encode()
        node_indices = nodes.indices.to_numpy()
        return pa.table(
            {
                "block": node_slots["block"][:1],
                "nodes": pa.ListArray.from_arrays(
                    [0, len(nodes.dictionary)], nodes.dictionary
                ),
                "totals": [
                    np.bincount(node_indices, node_slots["weight"])
                    .astype("<f8")
                    .tobytes()
                ],
                "readers": [node_slots["reader"].to_numpy().astype("<i4").tobytes()],
                "slots": [node_slots["slot"].to_numpy().astype("<i4").tobytes()],
                "routes": [node_indices.astype("<i4").tobytes()],
            }
        )

    spark = blocks.places.sparkSession
    num_cores = min(spark.sparkContext.defaultParallelism, blocks.packed.tasks)
    num_partitions = num_cores * max(
        math.ceil(blocks.places.count() / _SLOTS_PER_NODE_PARTITION / num_cores), 1
    )
    num_tasks = min(max_parallelism(spark), num_partitions)
    packed = (
        blocks.packed.rows.mapInArrow(
            compute_weights, "reader int, slot int, node string, weight double"
        )
        .withColumn("block", pmod(F.hash("node"), lit(num_partitions)))
        .repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(pack_partition, _NODE_PARTITION_SCHEMA)
    )
    return resident(stage_to_parquet(packed), num_tasks)


def shortest_hop_counts(seeds: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``node, hops`` for the distinct seeds and all nodes reachable from them.

    ``sets`` has an id and a list of strings. Each step sends only the frontier (nodes whose distance
    just decreased) to its blocks, and only those blocks run, each computing local shortest paths.
    """

    def relax_distances(
        hops: np.ndarray, nodes: np.ndarray, set_indices: np.ndarray
    ) -> np.ndarray:
        set_min_hops = np.full(set_indices[-1] + 1, np.inf)
        while True:
            np.minimum.at(set_min_hops, set_indices, hops[nodes])
            candidate_hops = set_min_hops[set_indices] + 1
            if not (candidate_hops < hops[nodes]).any():
                return hops
            np.minimum.at(hops, nodes, candidate_hops)

    spark = sets.sparkSession
    scratch_path = new_scratch_path(sets.sparkSession, "hops")
    read_distances = spark.read.schema("node string, value double").parquet
    seeds.toDF("node").withColumn("value", lit(0.0)).write.parquet(
        f"{scratch_path}/step=0"
    )
    with _build_blocks(sets) as blocks:
        for step in count():
            frontier = blocks.places.join(
                read_distances(f"{scratch_path}/step={step}"), "node"
            )
            active_blocks = [
                block for (block,) in frontier.select("block").distinct().collect()
            ]
            known = read_distances(scratch_path).select(
                "node", col("value").alias("known")
            )
            if not active_blocks:
                return known.groupBy("node").agg(
                    F.min("known").cast("int").alias("hops")
                )
            candidates = blocks.only(active_blocks).spread(relax_distances, frontier)
            shortest = candidates.unionByName(known, allowMissingColumns=True).groupBy(
                "node"
            )
            shortest = shortest.agg(
                F.min("value").alias("value"), F.min("known").alias("known")
            )
            updates = shortest.filter("known IS NULL OR value < known").drop("known")
            updates.write.parquet(f"{scratch_path}/step={step + 1}")


def encode_sets(sets: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Encode sets of two or more members as lists of ids, looking each node up once per block.

    ``sets`` has an id and a list of strings, and ``node_ids`` maps each of those strings to a bigint.
    """
    with _build_blocks(sets) as blocks:
        return stage_to_parquet(
            blocks.translate(
                blocks.places.join(node_ids.toDF("node", "number"), "node")
            )
        )


@dataclass(frozen=True)
class _Blocks:
    """Partitioned sets: ``packed`` has a row per block, ``places`` a ``block, slot, node`` per slot."""

    packed: CachedBlocks
    places: DataFrame

    def spread(self, step: BlockStep, slot_values: DataFrame) -> DataFrame:
        """Run ``step`` on ``slot_values``, with other slots set to infinity; return finite values."""

        def run_step(node_slots: pa.Table, block: pa.Table) -> pa.Table:
            nodes = block["nodes"][0].values
            values = np.full(len(nodes), np.inf)
            values[node_slots["slot"].to_numpy()] = node_slots["value"].to_numpy()
            values = step(values, *_members(block))
            return pa.table({"node": nodes, "value": values}).filter(values < np.inf)

        return self.packed.meet(
            slot_values,
            ["nodes", "slots", "sizes"],
            run_step,
            "node string, value double",
        )

    def translate(self, slot_ids: DataFrame) -> DataFrame:
        """Encode each set as a list of ids, using the ``number`` given for each slot."""

        def encode_block(node_slots: pa.Table, block: pa.Table) -> pa.Table:
            nodes, set_indices = _members(block)
            member_ids = node_slots.sort_by("slot")["number"].to_numpy()[nodes]
            offsets = np.append(0, np.bincount(set_indices).cumsum())
            return pa.table({"numbers": pa.ListArray.from_arrays(offsets, member_ids)})

        slot_ids = slot_ids.select("block", "slot", "number")
        return self.packed.meet(
            slot_ids, ["slots", "sizes"], encode_block, "numbers array<bigint>"
        )

    def only(self, block_ids: list[int]) -> "_Blocks":
        """Return a copy with ``packed`` filtered to the given blocks."""
        selected = self.packed.rows.filter(
            f"resident_block IN ({', '.join(map(str, block_ids))})"
        )
        return replace(self, packed=replace(self.packed, rows=selected))


def _members(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.frombuffer(block["sizes"][0].as_buffer(), "<i4")
    return np.frombuffer(block["slots"][0].as_buffer(), "<i4"), np.arange(
        len(sizes)
    ).repeat(sizes)


@contextmanager
def _build_blocks(sets: DataFrame) -> Iterator[_Blocks]:
    def pack_block(rows: pa.Table) -> pa.Table:
        node_lists = rows["nodes"].combine_chunks()
        members = node_lists.flatten().dictionary_encode()
        return pa.table(
            {
                "block": rows["block"][:1],
                "nodes": pa.ListArray.from_arrays(
                    [0, len(members.dictionary)], members.dictionary
                ),
                "slots": [members.indices.to_numpy().astype("<i4").tobytes()],
                "sizes": [
                    node_lists.value_lengths().to_numpy().astype("<i4").tobytes()
                ],
            }
        )

    ship_library(sets.sparkSession)
    multi_node_sets = stage_to_parquet(sets.toDF("key", "nodes")).filter(
        size("nodes") > 1
    )
    (num_members,) = multi_node_sets.agg(zeroifnull(F.sum(size("nodes")))).first()
    num_tasks = max_parallelism(sets.sparkSession)
    min_size, max_size = BLOCK_SIZES
    num_blocks = max(
        min(num_tasks, num_members // min_size), math.ceil(num_members / max_size), 1
    )
    num_tasks = min(num_tasks, num_blocks)
    packed = stage_to_parquet(
        multi_node_sets.select(
            pmod(F.hash("key"), lit(num_blocks)).alias("block"), "nodes"
        )
        .repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(
            pack_block, "block int, nodes array<string>, slots binary, sizes binary"
        )
    )
    node_slots = packed.select("block", posexplode("nodes").alias("slot", "node"))
    with resident(packed, num_tasks) as cached_blocks:
        yield _Blocks(cached_blocks, node_slots)
