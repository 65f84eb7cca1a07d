"""Exact cosine reranking of a block of candidate vectors against a block of queries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from jobsift.llm.hashing import find_equal_runs

NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"

_PAIRS_PER_BATCH = 1 << 20
_MAX_PENDING_PAIRS = 1 << 16
_RESCORE_BATCH_ELEMENTS = 1 << 20
# Well above the rounding error between a matrix product and the exact score.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Block:
    """A batch of double-precision vectors with their L2 norms and unit vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "Block":
        """Build a block from ``vec_id`` and ``embedding`` columns, zero-padding shorter vectors."""
        embeddings = pa.table(rows)["embedding"].combine_chunks()
        vectors = np.zeros((len(embeddings), dimensions))
        has_value = (
            np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
        )
        vectors[has_value] = embeddings.flatten().to_numpy()
        # Scaling by a power of two preserves cosine similarity and keeps squares from overflowing.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        return cls(rows["vec_id"].to_numpy(), vectors, norms, vectors / norms[:, None])


class TopKCandidates:
    """Track the top ``k`` candidates per query by cosine similarity. Ties go to the smaller id."""

    def __init__(self, queries: Block, candidates: Block, k: int) -> None:
        self._queries = queries
        self._members = candidates
        self._k = k
        self._floors = np.full(len(queries.ids), -np.inf)
        self._pairs = np.empty(0, np.int64)
        self._scores = np.empty(0)
        self._pending, self._pending_pairs = [], 0

    def compare(self, query_idx: np.ndarray, cand_idx: np.ndarray) -> None:
        """Score candidates against queries, both given as block indices. Pairs may be repeated."""
        units = self._members.units[cand_idx].T
        step = max(1, _PAIRS_PER_BATCH // len(cand_idx))
        for start in range(0, len(query_idx), step):
            batch_idx = query_idx[start : start + step]
            cosines = self._queries.units[batch_idx] @ units
            cutoffs = self._floors[batch_idx]
            if len(cand_idx) > 4 * self._k:
                # Keep the top k + 1, since the query itself may be among the candidates.
                cutoffs = np.maximum(
                    cutoffs, np.partition(cosines, -self._k - 1)[:, -self._k - 1]
                )
            rows, columns = np.nonzero(
                cosines >= cutoffs[:, None] - _ROUNDING_TOLERANCE
            )
            self._pending.append(
                batch_idx[rows] * len(self._members.ids) + cand_idx[columns]
            )
            self._pending_pairs += len(rows)
            if self._pending_pairs >= max(_MAX_PENDING_PAIRS, len(self._pairs)):
                self._settle()

    def best(self) -> pa.Table:
        """Return ``query_id``, ``vec_id`` and ``score`` for each query's top ``k`` candidates."""
        self._settle()
        query_idx, cand_idx = self._positions(self._pairs)
        ids = {
            "query_id": self._queries.ids[query_idx],
            "vec_id": self._members.ids[cand_idx],
        }
        return pa.table({**ids, "score": self._scores})

    def _settle(self) -> None:
        pairs = np.sort(np.concatenate([self._pairs, *self._pending]))
        pairs = pairs[find_equal_runs(pairs)[0]]
        query_idx, cand_idx = self._positions(pairs)
        not_self = self._queries.ids[query_idx] != self._members.ids[cand_idx]
        pairs = pairs[not_self]
        query_idx = query_idx[not_self]
        cand_idx = cand_idx[not_self]
        scores = self._cosines(query_idx, cand_idx)

        order = np.lexsort((self._members.ids[cand_idx], -scores, query_idx))
        starts, counts = find_equal_runs(query_idx[order])
        ranks = np.arange(len(order)) - starts.repeat(counts)
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._floors[query_idx[kth]] = scores[kth]
        self._pairs, self._scores = pairs[top_k], scores[top_k]
        self._pending, self._pending_pairs = [], 0

    def _cosines(self, query_idx: np.ndarray, cand_idx: np.ndarray) -> np.ndarray:
        """Compute cosine similarity per pair, so a pair's score is bit-identical in every block."""
        left, right = self._queries, self._members
        num_batches = (
            1 + len(query_idx) * left.vectors.shape[1] // _RESCORE_BATCH_ELEMENTS
        )
        dot_products = [
            (left.vectors[query_idx[batch]] * right.vectors[cand_idx[batch]]).sum(
                axis=1
            )
            for batch in np.array_split(np.arange(len(query_idx)), num_batches)
        ]
        return np.concatenate(dot_products) / (
            left.norms[query_idx] * right.norms[cand_idx]
        )

    def _positions(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(pairs, len(self._members.ids))
