"""Hashing and grouping utilities for NumPy arrays."""

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively to pseudorandom unsigned 64-bit integers."""
    mixed = values.astype(np.uint64) + _SECOND
    mixed = (mixed ^ (mixed >> 30)) * _FIRST
    mixed = (mixed ^ (mixed >> 27)) * _SECOND
    return mixed ^ (mixed >> 31)


def find_equal_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values) + 1, bool)
    is_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    bounds = np.flatnonzero(is_start)
    return bounds[:-1], bounds[1:] - bounds[:-1]
