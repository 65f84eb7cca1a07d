"""P-stable LSH (Datar et al., 2004) with query-directed multiprobe (Lv et al., 2007).

Each hash table quantises several Gaussian projections into fixed-width slots, and a vector's slots
determine its bucket. A neighbour outside the query's bucket most likely crossed a slot boundary
near the query, so perturbed buckets are probed in order of their summed squared distances to those
boundaries.
"""

from dataclasses import dataclass
from functools import cache, cached_property
from heapq import heappop, heappush

import numpy as np

# Number of candidate perturbations, preselected by expected cost, for each one a query probes.
_SHORTLIST_FACTOR = 2


@dataclass(frozen=True)
class StableHashFamily:
    """``tables`` LSH tables, each with ``hashes`` projections and about ``probes`` query probes."""

    dimensions: int
    tables: int
    hashes: int
    width: float
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Ids are distinct across tables."""
        return self._names(np.floor(self._positions(vectors)))

    def probe_sequence(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ids to probe for each vector across all tables, lowest cost first."""
        projections = self._positions(vectors)
        slots = np.floor(projections)
        distances = np.concatenate(
            [projections - slots, slots + 1 - projections], axis=-1
        )
        nearest_first = distances.argsort(axis=-1)
        strides = self._randomness[2]
        deltas = np.broadcast_to(
            np.concatenate([-strides, strides], axis=-1), distances.shape
        )

        perturbations = _build_perturbation_sets(
            self.hashes, _SHORTLIST_FACTOR * self.probes
        ).T
        costs = np.take_along_axis(distances, nearest_first, -1) ** 2 @ perturbations
        offsets = np.take_along_axis(deltas, nearest_first, -1) @ perturbations
        bucket_ids = (self._names(slots)[:, :, None] + offsets).reshape(
            len(vectors), -1
        )
        order = costs.reshape(len(vectors), -1).argsort(axis=1)
        return np.take_along_axis(bucket_ids, order[:, : self.tables * self.probes], 1)

    @cached_property
    def _randomness(self) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        directions = rng.standard_normal((self.dimensions, self.tables * self.hashes))
        strides = rng.integers(-(2**63), 2**63, shape) | 1
        return (
            directions,
            rng.random(shape),
            strides,
            rng.integers(2**63, size=self.tables),
        )

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        directions, shifts, _, _ = self._randomness
        return (vectors @ directions).reshape(-1, *shifts.shape) / self.width + shifts

    def _names(self, slots: np.ndarray) -> np.ndarray:
        """Map slots to bucket ids linearly, modulo 2^64, so crossing a boundary is an addition."""
        _, _, strides, table_offsets = self._randomness
        return (slots.astype(np.int64) * strides).sum(axis=-1) + table_offsets


@cache
def _build_perturbation_sets(hashes: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbation sets with the lowest expected cost, as rows of 0 and 1.

    Boundaries are indexed nearest first, so indices j and 2 * hashes - 1 - j are the two ends of
    one slot. Each set is generated from one cheaper set by a shift or expand on its last boundary.
    """
    rank = np.arange(1, hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_costs = [*near_costs, *(1 - rank / (hashes + 1) + near_costs)[::-1]]
    selected, heap = [()], [(expected_costs[0], (0,))]
    while heap and len(selected) < count:
        cost, crossed = heappop(heap)
        if not any(2 * hashes - 1 - boundary in crossed for boundary in crossed):
            selected.append(crossed)
        if (next_idx := crossed[-1] + 1) < 2 * hashes:
            expanded_cost = cost + expected_costs[next_idx]
            heappush(
                heap,
                (
                    expanded_cost - expected_costs[crossed[-1]],
                    (*crossed[:-1], next_idx),
                ),
            )
            heappush(heap, (expanded_cost, (*crossed, next_idx)))
    return np.array(
        [np.isin(range(2 * hashes), crossed) for crossed in selected], np.int64
    )
