"""T-occurrence search over one shard of an inverted index, using DivideSkip (Li, Lu and Lu, 2008).

A document matches a query if it appears in enough of the query's posting lists, with each list
counted by its weight. The lists are split into long and short ones. The short lists are merged
with a heap that skips documents unable to reach the threshold, and only the remaining candidates
are looked up in the long lists, by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

# The cost of a binary search probe relative to a heap operation, as measured in the paper.
_PROBE_COST = 0.0085


class WeightedSet(NamedTuple):
    """A document's set size, with the keys (``names``) and weights of its shared posting lists."""

    doc_id: int
    size: int
    names: np.ndarray
    weights: np.ndarray


def merge_skip(
    posting_lists: Sequence[Sequence[int]], weights: Sequence[int], min_weight: int
) -> Iterator[tuple[int, int]]:
    """Merge sorted lists, yielding each document and total weight that reaches ``min_weight``."""
    heap = [
        (postings[0], index, 0)
        for index, postings in enumerate(posting_lists)
        if postings
    ]
    heapify(heap)
    while heap:
        doc, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == doc:
            popped.append(heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= min_weight:
            yield doc, weight
            skip_to = doc + 1
        else:
            # Documents before the new heap top are only in the popped lists, so they cannot qualify.
            while heap and weight + weights[heap[0][1]] < min_weight:
                popped.append(heappop(heap))
                weight += weights[popped[-1][1]]
            if not heap:
                return
            skip_to = heap[0][0]
        for _, index, position in popped:
            position = bisect_left(posting_lists[index], skip_to, position)
            if position < len(posting_lists[index]):
                heappush(heap, (posting_lists[index][position], index, position))


class IndexShard:
    """An inverted index over a bounded number of documents."""

    def __init__(self, documents: Sequence[WeightedSet], threshold: Fraction) -> None:
        self._overlap_share = threshold / (1 + threshold)
        self._doc_ids = np.array([doc.doc_id for doc in documents])
        self._sizes = np.array([doc.size for doc in documents])
        self._shared = np.array([doc.weights.sum() for doc in documents])
        self._groups = np.arange(len(documents))

        names = np.concatenate([doc.names for doc in documents])
        doc_indices = self._groups.repeat([len(doc.names) for doc in documents])
        self._names, list_ids = np.unique(names, return_inverse=True)
        self._postings = np.sort(self._posting(list_ids, doc_indices))
        self._members = self._postings % len(documents)
        self._bounds = np.concatenate([[0], np.bincount(list_ids).cumsum()])

    def link(self, query: WeightedSet) -> list[int]:
        """Return one similar document id per component not yet linked to the query, and merge them.

        The edges returned so far give the same connected components as all similar pairs would.
        """
        query_group = self._groups[self._doc_ids == query.doc_id]
        matches = self.search(
            query, self._groups != (query_group[0] if len(query_group) else -1)
        )
        if not len(matches):
            return []
        groups, first_indices = np.unique(self._groups[matches], return_index=True)
        self._groups[np.isin(self._groups, [*groups, *query_group])] = groups[0]
        return self._doc_ids[matches[first_indices]].tolist()

    def search(self, query: WeightedSet, doc_mask: np.ndarray) -> np.ndarray:
        """Return the indices of documents in ``doc_mask`` that meet the similarity threshold."""
        positions = np.searchsorted(self._names, query.names)
        is_indexed = self._names.take(positions, mode="clip") == query.names
        list_ids = positions[is_indexed]
        weights = query.weights[is_indexed]
        overlap_ratio = self._overlap_share
        required_overlaps = -(
            -(query.size + self._sizes)
            * overlap_ratio.numerator
            // overlap_ratio.denominator
        )
        doc_mask = doc_mask & (
            required_overlaps <= np.minimum(self._shared, weights.sum())
        )
        if not doc_mask.any():
            return np.empty(0, np.int64)

        min_overlap = int(required_overlaps[doc_mask].min())
        long_indices, short_indices = self._divide(list_ids, weights, min_overlap)
        merged = merge_skip(
            [
                self._wanted_on(list_id, doc_mask)
                for list_id in list_ids[short_indices].tolist()
            ],
            weights[short_indices].tolist(),
            min_overlap - int(weights[long_indices].sum()),
        )
        candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T
        probes = self._posting(list_ids[long_indices], candidates[:, None])
        is_hit = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        return candidates[
            overlaps + is_hit @ weights[long_indices] >= required_overlaps[candidates]
        ]

    def _divide(
        self, list_ids: np.ndarray, weights: np.ndarray, min_overlap: int
    ) -> list[np.ndarray]:
        """Split lists into long and short, keeping the long lists' weight below ``min_overlap``."""
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        longest_first = np.argsort(-lengths)
        max_long_weight = min(
            min_overlap - 1, min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)
        )
        num_long = np.searchsorted(
            weights[longest_first].cumsum(), max_long_weight, side="right"
        )
        return np.split(longest_first, [num_long])

    def _wanted_on(self, list_id: int, doc_mask: np.ndarray) -> list[int]:
        doc_indices = self._members[self._bounds[list_id] : self._bounds[list_id + 1]]
        return doc_indices[doc_mask[doc_indices]].tolist()

    def _posting(self, list_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        return list_ids * len(self._doc_ids) + doc_indices
