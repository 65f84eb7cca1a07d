"""Shared utilities for operators that run Python code inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from jobsift.sources.shipping import ship_library

_SLICE_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless it is already set.

    Spark's default suits short rows. With documents, the JVM and Python copies of a batch use
    hundreds of megabytes of off-heap memory per core.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def bounded_slices(values: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Slice a string array into chunks that exceed ``max_bytes`` by less than their last string."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_texts(
    text: Column | str, transform: Callable[[list[str]], pa.Array], return_type: str
) -> Column:
    """Apply ``transform`` to whole texts in chunks of a few megabytes, treating null as ''."""
    prepare_workers(SparkSession.active())

    @arrow_udf(return_type)
    def transform_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in bounded_slices(texts):
                yield transform(as_strings(texts[chunk]))

    return transform_texts(text)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, replacing nulls with '' and invalid UTF-8 with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in encoded]


def to_list_array(rows: Iterable[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array. Requires at least one array."""
    rows = list(rows)
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


class BoundedCache(dict):
    """A size-bounded memoisation cache for short keys. ``cache[key]`` computes the value on a miss.

    When full, it evicts the newer half, because frequent words tend to be among the first seen.
    """

    def __init__(
        self, compute: Callable, capacity: int = 340_000, longest_key: int = 48
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_key = longest_key

    def __missing__(self, key: Sized):
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                for _ in range(len(self) // 2):
                    self.popitem()
            self[key] = value
        return value

    def each(self, keys: Iterable) -> Iterator:
        """Return an iterator over the values for ``keys``, in order."""
        return map(self.__getitem__, keys)
