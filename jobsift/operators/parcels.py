"""Message passing between graph blocks, with one packed array per sender and receiver pair.

Each iteration shuffles only the values that change. The graph stays cached on the executors.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from jobsift.operators.grouping import stable_argsort

MESSAGE_SCHEMA = "block int, sender int, content binary"


def pack_messages(sender: int, receivers: np.ndarray, values: np.ndarray) -> pa.Table:
    """Pack values into one ``MESSAGE_SCHEMA`` row per receiver. ``receivers`` must be sorted."""
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    return pa.table(
        {
            "block": pa.array(receivers[starts], pa.int32()),
            "sender": np.full(len(starts), sender, np.int32),
            "content": [payload.tobytes() for payload in np.split(values, starts[1:])],
        }
    )


def scatter_messages(receivers: np.ndarray, values: np.ndarray) -> list[pa.RecordBatch]:
    """Like ``pack_messages``, but accepts unsorted receivers and does not identify the sender."""
    order = stable_argsort(receivers)
    return pack_messages(0, receivers[order], values.take(order, axis=0)).to_batches()


def unpack_messages(messages: pa.Table, dtype: DTypeLike) -> np.ndarray:
    """Deserialize all message payloads into one array, ordered by sender."""
    return binary_to_numpy(messages.sort_by("sender")["content"], dtype)


def binary_to_numpy(payloads: pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Deserialize a binary column into one flat array, in row order."""
    return np.frombuffer(b"".join(payloads.to_pylist()), dtype)


@dataclass(frozen=True)
class CachedBlocks:
    """A cached DataFrame with one row per ``resident_block``."""

    rows: DataFrame
    tasks: int

    def meet(
        self,
        messages: DataFrame,
        columns: list[str],
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``messages`` by ``block`` with the cached ``columns`` and apply ``func``."""
        grouped_messages = messages.repartitionById(self.tasks, "block").groupBy(
            "block"
        )
        blocks = self.rows.select("resident_block", *columns).groupBy("resident_block")
        return grouped_messages.cogroup(blocks).applyInArrow(func, schema)


@contextmanager
def resident(blocks: DataFrame, tasks: int) -> Iterator[CachedBlocks]:
    """Partition rows by ``block`` and cache them for the context, so they are shuffled only once."""
    cached_df = (
        blocks.withColumnRenamed("block", "resident_block")
        .repartitionById(tasks, "resident_block")
        .sortWithinPartitions("resident_block")
        .persist()
    )
    try:
        # The planner only sees a cache's partitioning once it has been materialized.
        cached_df.count()
        yield CachedBlocks(cached_df, tasks)
    finally:
        cached_df.unpersist()
