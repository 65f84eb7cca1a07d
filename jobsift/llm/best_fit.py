"""Best-fit decreasing vector bin packing for the document pieces of one bounded-size group.

A bin has three capacities: tokens, documents, and attention cost, which for a piece is the square
of its length. Pieces are placed longest first, each into the best-fitting bin among those with
enough remaining capacity in all three dimensions.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np


@dataclass(frozen=True)
class BestFitPacker:
    """Pack pieces into sequences (bins), given capacity limits and a bin selection rule.

    ``documents`` and ``attention`` default to the maximum that ``tokens`` tokens can require, so
    they affect bin selection but never force a new sequence. With capacities normalised to 1,
    ``residual_norm`` selects the bin whose residual has the smallest weighted squared norm, and
    ``dot_product`` the bin whose residual has the smallest weighted dot product with the piece.
    Ties go to the earliest opened bin.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    rule: Literal["residual_norm", "dot_product"] = "dot_product"
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    def __post_init__(self) -> None:
        if self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown rule {self.rule!r}")
        if self.capacity.min() < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def capacity(self) -> np.ndarray:
        """The token, document and attention capacities of an empty bin."""
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty bin."""
        return min(self.tokens, int(np.sqrt(self.capacity[2])))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's bin and offset. Equal-length pieces are placed in input order."""
        if (
            len(lengths)
            and not 0 <= lengths.min() <= lengths.max() <= self.longest_piece
        ):
            raise ValueError(f"a piece must have 0 to {self.longest_piece} tokens")
        capacity = self.capacity[:, None]
        weights = np.array(self.weights) / np.square(self.capacity.astype(float))
        residuals = np.repeat(capacity, len(lengths), axis=1)
        bins, offsets = np.zeros((2, len(lengths)), np.int64)
        num_bins = 0
        for piece in np.argsort(-lengths, kind="stable").tolist():
            length = int(lengths[piece])
            demand = np.array([length, 1, length * length])
            candidate_bins = np.flatnonzero(residuals[0, :num_bins] >= length)
            remaining = residuals[:, candidate_bins] - demand[:, None]
            fits = (remaining >= 0).all(axis=0)
            if fits.any():
                if self.rule == "dot_product":
                    slack = (weights * demand) @ remaining
                else:
                    slack = weights @ np.square(remaining, dtype=float)
                best_bin = candidate_bins[np.where(fits, slack, np.inf).argmin()]
            else:
                best_bin, num_bins = num_bins, num_bins + 1
            bins[piece], offsets[piece] = best_bin, self.tokens - residuals[0, best_bin]
            residuals[:, best_bin] -= demand
        return bins, offsets
