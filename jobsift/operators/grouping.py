"""NumPy helpers for grouping data within a task, before and after a Spark shuffle."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_to_block(num_blocks: int, *id_columns: np.ndarray) -> np.ndarray:
    """Hash-partition rows into ``num_blocks`` blocks by one or more 64-bit ID columns."""
    hashes = np.uint64(0)
    for column in id_columns:
        hashes = (
            hashes ^ hashes >> np.uint64(32) ^ column.view(np.uint64)
        ) * _GOLDEN_RATIO
    return ((hashes >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32)).astype(
        np.int32
    )


def factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique IDs and each input ID's index into them."""
    encoded = pa.array(ids).dictionary_encode()
    unique_ids, codes = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_ids, codes.astype(np.int32).take(encoded.indices.to_numpy())


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 31-bit integers.

    Packing each value with its index and sorting the packed keys is much faster than ``argsort``.
    """
    keys = values.astype(np.int64)
    keys <<= 32
    keys |= np.arange(len(keys))
    keys.sort()
    keys &= 0xFFFFFFFF
    return keys


def sum_weights_by_pair(
    left_codes: np.ndarray, right_codes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct code pairs in sorted order, with the total weight of each."""
    if (right_codes[1:] < right_codes[:-1]).any():
        order = stable_argsort(right_codes)
        order = order[stable_argsort(left_codes[order])]
    else:
        order = stable_argsort(left_codes)
    left_codes = left_codes[order]
    right_codes = right_codes[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (left_codes[1:] != left_codes[:-1]) | (
        right_codes[1:] != right_codes[:-1]
    )
    starts = np.flatnonzero(is_group_start)
    return (
        left_codes[starts],
        right_codes[starts],
        np.add.reduceat(weights[order], starts),
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into chunks that total less than ``target_size``, excluding their last row."""
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // target_size, prepend=-1)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))
