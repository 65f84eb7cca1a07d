"""Select top rows, globally or per group, without shuffling an entire group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

SortOrder = Sequence[Column | str]

_SALT_BUCKETS = 256


def max_row_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the maximum ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, order_by, max_by)


def min_row_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the minimum ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, order_by, min_by)


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    For ``k`` up to the window group limit threshold, Spark limits each group per task before the
    shuffle. Above it, groups are salted and limited per salt bucket first.
    """
    group_limit_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k > int(group_limit_threshold):
        salt = pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))
        df = _rank_and_limit(df, [*partition_by, salt], order_by, k).drop("rank")
    return _rank_and_limit(df, partition_by, order_by, k)


def _rank_and_limit(
    df: DataFrame, partition_by: SortOrder, order_by: SortOrder, k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_fn: Callable[[Column, str], Column],
) -> DataFrame:
    # Partial aggregation reduces even a hot key to one row per task before the shuffle.
    value_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(value_struct, order_by).alias("picked"))
        .select(*keys, "picked.*")
    )
