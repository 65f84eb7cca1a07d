"""A block-partitioned weighted graph for iterative algorithms that scan every edge.

Nodes are hash-partitioned into blocks, each holding all outgoing arcs of its nodes. Arcs are
shuffled only once. Each later pass sends a node's values only to the blocks that contain one of
its neighbours, once per block.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from jobsift.operators.grouping import (
    hash_to_block,
    factorize_ids,
    chunk_by_size,
    stable_argsort,
    sum_weights_by_pair,
)
from jobsift.operators.parcels import (
    MESSAGE_SCHEMA,
    CachedBlocks,
    binary_to_numpy,
    unpack_messages,
    resident,
    scatter_messages,
    pack_messages,
)
from jobsift.session import max_parallelism
from jobsift.sources.scratch import IterationStager
from jobsift.sources.shipping import ship_library

# Min and max arcs per block: enough to amortize task overhead, few enough to fit in task memory.
BLOCK_SIZES = (100_000, 3_000_000)
# Sized to fit in the CPU cache.
_EDGES_PER_BATCH = 100_000
_ARCS_PER_CHUNK = 50_000
_PACKED_BLOCK_SCHEMA = (
    "block int, nodes array<bigint>, degrees array<bigint>, first_slot int, "
    "sizes binary, slots binary, weights binary, readers binary, routes binary"
)


class BlockArcs(NamedTuple):
    """A block's nodes and their arcs. A slot is an index into the values sent to the block."""

    nodes: np.ndarray
    degrees: np.ndarray
    own_slots: slice
    sizes: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def links(
        self, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sum each node's arc weights by target slot label, in chunks that never split a node.

        Yields the labels, the block-local node indices, and the total weight of each pair.
        """
        offsets = np.append(0, self.sizes.cumsum())
        for chunk in chunk_by_size(self.sizes, _ARCS_PER_CHUNK):
            arc_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            sources = np.arange(chunk.start, chunk.stop).repeat(self.sizes[chunk])
            yield sum_weights_by_pair(
                labels.take(self.slots[arc_slice]), sources, self.weights[arc_slice]
            )


@dataclass(frozen=True)
class Adjacency:
    """A partitioned graph. ``nodes`` has ``block, node, degree`` for every node with an edge."""

    nodes: DataFrame
    blocks: CachedBlocks

    def visit(
        self, values: DataFrame, func: Callable[..., pa.Table], output_schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block and return ``block`` plus the columns it produces.

        ``values`` has ``block, node`` and bigint value columns for every node. ``func`` receives
        the block's ``BlockArcs``, followed by one array per value column, indexed by slot.
        """
        value_columns = values.columns[2:]

        def send_values(rows: pa.Table, block: pa.Table) -> pa.Table:
            local_values = np.column_stack(
                rows.sort_by("node").select(value_columns).columns
            )
            outgoing_values = local_values[binary_to_numpy(block["routes"], "<i4")]
            return pack_messages(
                rows["block"][0].as_py(),
                binary_to_numpy(block["readers"], "<i4"),
                outgoing_values,
            )

        def process_block(messages: pa.Table, block: pa.Table) -> pa.Table:
            result = func(
                _unpack_arcs(block),
                *unpack_messages(messages, "<i8").reshape(-1, len(value_columns)).T,
            )
            return result.add_column(
                0, "block", pa.repeat(messages["block"][0], len(result))
            )

        messages = self.blocks.meet(
            values, ["readers", "routes"], send_values, MESSAGE_SCHEMA
        )
        arc_columns = ["nodes", "degrees", "first_slot", "sizes", "slots", "weights"]
        return self.blocks.meet(
            messages, arc_columns, process_block, f"block int, {output_schema}"
        )


@contextmanager
def adjacency(edges: DataFrame) -> Iterator[Adjacency]:
    """Build and cache a graph from undirected edges with two bigint ids and a bigint weight."""
    spark = edges.sparkSession
    stager = IterationStager()
    ship_library(spark)
    edges = edges.toDF("a", "b", "weight")
    edges = stager.stage(
        edges.select(*(col(name).cast("bigint") for name in edges.columns))
    )
    num_arcs, (min_block_size, max_block_size) = 2 * edges.count(), BLOCK_SIZES
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = max(
        min(
            num_cores * math.ceil(num_arcs / max_block_size / num_cores),
            num_arcs // min_block_size,
        ),
        1,
    )
    num_partitions = min(max_parallelism(spark), num_blocks)

    def scatter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= _EDGES_PER_BATCH:
                yield from _scatter_symmetric_arcs(buffer, num_blocks)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from _scatter_symmetric_arcs(buffer, num_blocks)

    grouped = (
        edges.mapInArrow(scatter_edges, MESSAGE_SCHEMA)
        .repartitionById(num_partitions, "block")
        .groupBy("block")
    )
    packed = stager.advance(
        grouped.applyInArrow(
            lambda messages: _pack_block(messages, num_blocks), _PACKED_BLOCK_SCHEMA
        )
    )
    nodes = packed.select("block", inline(arrays_zip("nodes", "degrees")))
    with resident(packed, num_partitions) as cached_blocks:
        yield Adjacency(nodes.toDF("block", "node", "degree"), cached_blocks)


def _scatter_symmetric_arcs(
    edges: list[pa.RecordBatch], num_blocks: int
) -> list[pa.RecordBatch]:
    forward_arcs = np.column_stack(pa.Table.from_batches(edges).columns)
    arcs = np.concatenate([forward_arcs, forward_arcs[:, [1, 0, 2]]])
    return scatter_messages(hash_to_block(num_blocks, arcs[:, 0]), arcs)


def _pack_block(messages: pa.Table, num_blocks: int) -> pa.Table:
    """Pack a block's arcs and routing table into one row.

    Slots are ordered by block and node, so sender and receiver can each derive the order from
    their own arcs.
    """
    block_id = messages["block"][0].as_py()
    source_ids, target_ids, weights = (
        binary_to_numpy(messages["content"], "<i8").reshape(-1, 3).T
    )
    nodes, sources = factorize_ids(source_ids)
    order = stable_argsort(sources)
    sources, weights, arc_counts = sources[order], weights[order], np.bincount(sources)

    # A block also reads the values of all its own nodes.
    referenced_nodes, targets = factorize_ids(
        np.concatenate([target_ids[order], nodes])
    )
    targets = targets[: len(order)]
    owner_blocks = hash_to_block(num_blocks, referenced_nodes)
    slots = stable_argsort(stable_argsort(owner_blocks)).astype("<i4")[targets]
    readers, routes, _ = sum_weights_by_pair(owner_blocks[targets], sources, weights)
    is_before = readers < block_id
    is_after = readers > block_id
    readers = np.concatenate(
        [readers[is_before], np.full(len(nodes), block_id), readers[is_after]]
    )
    routes = np.concatenate(
        [routes[is_before], np.arange(len(nodes)), routes[is_after]]
    )
    return pa.table(
        {
            "block": messages["block"][:1],
            "nodes": [nodes],
            "degrees": [np.add.reduceat(weights, arc_counts.cumsum() - arc_counts)],
            "first_slot": pa.array([(owner_blocks < block_id).sum()], pa.int32()),
            "sizes": [arc_counts.astype("<i4").tobytes()],
            "slots": [pa.compress(slots, "zstd", asbytes=True)],
            "weights": [pa.compress(weights, "zstd", asbytes=True)],
            "readers": [readers.astype("<i4").tobytes()],
            "routes": [routes.astype("<i4").tobytes()],
        }
    )


def _unpack_arcs(block: pa.Table) -> BlockArcs:
    def decompress_column(name: str, byte_width: int) -> np.ndarray:
        content = pa.decompress(
            block[name][0].as_buffer(), byte_width * int(arc_counts.sum()), "zstd"
        )
        return np.frombuffer(content, f"<i{byte_width}")

    nodes, degrees = (block[name][0].values.to_numpy() for name in ("nodes", "degrees"))
    arc_counts = binary_to_numpy(block["sizes"], "<i4")
    first_slot = block["first_slot"][0].as_py()
    own_slots = slice(first_slot, first_slot + len(nodes))
    return BlockArcs(
        nodes,
        degrees,
        own_slots,
        arc_counts,
        decompress_column("slots", 4),
        decompress_column("weights", 8),
    )
