"""Community detection on a weighted graph by modularity optimization.

The algorithm alternates two phases, each parallel across all nodes. In the merge phase, every
community joins the neighbouring community with the highest modularity gain, as in affinity
clustering (Bateni et al., 2017). In the local moving phase, individual nodes move to a community
that improves modularity, as in the Louvain method (Blondel et al., 2008). The result is
deterministic.
"""

from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, pmod, stack, struct, when

from jobsift.operators.adjacency import Adjacency, BlockArcs, adjacency
from jobsift.operators.components import connected_components
from jobsift.operators.grouping import factorize_ids, sum_weights_by_pair
from jobsift.operators.joins import lookup_join
from jobsift.sources.scratch import checkpoint_dataframe, stage_to_parquet

# One in this many nodes is inactive per iteration, so neighbours do not swap communities forever.
_INACTIVE_NODE_MODULUS = 4


def detect_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.01
) -> DataFrame:
    """Return ``node, community, bond`` for undirected edges with two ids and a bigint weight.

    ``bond`` is a node's edge weight to its community minus the weight expected under the null
    model; its sum is proportional to modularity. A higher ``resolution`` gives more, smaller
    communities. Iteration continues while the relative modularity gain exceeds ``tolerance``.
    """
    with adjacency(edges) as graph:
        members = stage_to_parquet(graph.nodes.withColumn("community", col("node")))
        (total_degree,) = members.agg(F.sum("degree")).first()

        # The expected weight between two node sets is the product of their volumes times this.
        null_model_scale = resolution / (total_degree or 1)
        best = _settle(graph, members, null_model_scale, tolerance)
        while not (
            merge_targets := checkpoint_dataframe(
                _find_best_merge_targets(graph, best.members, null_model_scale)
            )
        ).isEmpty():
            merged = stage_to_parquet(_merge(best.members, merge_targets))
            previous, candidate = best, _settle(
                graph, merged, null_model_scale, tolerance
            )
            best = max(previous, candidate, key=attrgetter("quality"))
            if not candidate.beats(previous, tolerance):
                break
    return best.members.select("node", "community", "bond")


class _Partition(NamedTuple):
    members: DataFrame
    quality: float

    def beats(self, other: "_Partition", tolerance: float) -> bool:
        return self.quality > other.quality + tolerance * abs(other.quality)


def _settle(
    graph: Adjacency, members: DataFrame, null_model_scale: float, tolerance: float
) -> _Partition:
    """Run local moving until convergence. Each pass scores a partition and proposes the next."""
    best = None
    for iteration in count():
        scored = stage_to_parquet(
            _move_nodes(graph, members, null_model_scale, iteration)
        )
        candidate = _Partition(
            scored.drop("proposal"), scored.agg(F.sum("bond")).first()[0] or 0
        )
        if best and not candidate.beats(best, tolerance):
            return max(best, candidate, key=attrgetter("quality"))
        best = candidate
        members = scored.select(
            "block", "node", "degree", col("proposal").alias("community")
        )


def _add_community_volumes(members: DataFrame) -> DataFrame:
    volumes = members.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("size")
    )
    with_volumes = lookup_join(
        members, volumes, ["community"], spread_by="node", uses="size"
    )
    return with_volumes.select("block", "node", "community", "volume")


def _encode_community_labels(
    communities: np.ndarray, volumes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a dense label for each slot, and the community id and volume for each label."""
    community_ids, labels = factorize_ids(communities)
    volume_by_label = np.empty(len(community_ids), np.int64)
    volume_by_label[labels] = volumes
    return labels, community_ids, volume_by_label


def _find_best_merge_targets(
    graph: Adjacency, members: DataFrame, null_model_scale: float
) -> DataFrame:
    def aggregate_community_edges(
        arcs: BlockArcs, communities: np.ndarray, volumes: np.ndarray
    ) -> pa.Table:
        labels, community_ids, volumes = _encode_community_labels(communities, volumes)
        node_labels = labels[arcs.own_slots]
        partial_sums = []
        for targets, sources, weights in arcs.links(labels):
            is_forward = node_labels[sources] < targets
            partial_sums.append(
                sum_weights_by_pair(
                    node_labels[sources[is_forward]],
                    targets[is_forward],
                    weights[is_forward],
                )
            )
        a, b, weights = sum_weights_by_pair(
            *map(np.concatenate, zip(*partial_sums, strict=True))
        )
        endpoints = {
            "a": community_ids[a],
            "b": community_ids[b],
            "a_volume": volumes[a],
            "b_volume": volumes[b],
        }
        return pa.table({**endpoints, "weight": weights})

    output_schema = (
        "a bigint, b bigint, a_volume bigint, b_volume bigint, weight bigint"
    )
    forward_columns = ("a", "b", "a_volume", "b_volume")
    reverse_columns = ("b", "a", "b_volume", "a_volume")
    both_directions = stack(lit(2), *forward_columns, *reverse_columns)
    gain = col("weight") - null_model_scale * col("volume") * col("target_volume")
    return (
        graph.visit(
            _add_community_volumes(members), aggregate_community_edges, output_schema
        )
        .groupBy(*forward_columns)
        .agg(F.sum("weight").alias("weight"))
        .select(
            both_directions.alias("community", "target", "volume", "target_volume"),
            "weight",
        )
        .filter(gain > 0)
        .groupBy("community")
        .agg(max_by("target", struct(gain, "target")))
    )


def _merge(members: DataFrame, merge_targets: DataFrame) -> DataFrame:
    components = connected_components(merge_targets).toDF("community", "merged")
    joined = lookup_join(
        members, components, ["community"], spread_by="node", how="left"
    )
    return joined.withColumn("community", coalesce("merged", "community")).drop(
        "merged"
    )


def _move_nodes(
    graph: Adjacency, members: DataFrame, null_model_scale: float, iteration: int
) -> DataFrame:
    """Propose each node's best community. Ties go to its current one, then to the highest id."""

    def score_moves(
        arcs: BlockArcs, communities: np.ndarray, volumes: np.ndarray
    ) -> pa.Table:
        labels, community_ids, volumes = _encode_community_labels(communities, volumes)
        node_labels = labels[arcs.own_slots]
        scaled_degrees = null_model_scale * arcs.degrees
        current_gains = -scaled_degrees * (volumes[node_labels] - arcs.degrees)
        best_gains = np.full(len(node_labels), -np.inf)
        best_labels = np.zeros_like(node_labels)
        for targets, sources, weights in arcs.links(labels):
            is_internal = targets == node_labels[sources]
            current_gains[sources[is_internal]] += weights[is_internal]
            gains = weights - scaled_degrees[sources] * volumes.take(targets)
            gains[is_internal] = -np.inf
            np.maximum.at(best_gains, sources, gains)
            is_best = gains == best_gains[sources]
            np.maximum.at(best_labels, sources[is_best], targets[is_best])
        return pa.table(
            {
                "node": arcs.nodes,
                "degree": arcs.degrees,
                "community": community_ids[node_labels],
                "proposal": community_ids[
                    np.where(best_gains > current_gains, best_labels, node_labels)
                ],
                "bond": np.floor(current_gains).astype(np.int64),
            }
        )

    output_schema = (
        "node bigint, degree bigint, community bigint, proposal bigint, bond bigint"
    )
    is_inactive = pmod(F.hash("node", lit(iteration)), lit(_INACTIVE_NODE_MODULUS)) == 0
    proposal = when(is_inactive, col("community")).otherwise(col("proposal"))
    return graph.visit(
        _add_community_volumes(members), score_moves, output_schema
    ).withColumn("proposal", proposal)
