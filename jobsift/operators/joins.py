"""Joins on skewed keys, such as common words or popular URLs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from jobsift.session import can_broadcast, max_parallelism

HOT_KEY_ROWS = 10_000
_MAX_HOT_KEYS = 1_000
_SALTS_PER_TASK = 8
_MAX_SALTS = 4_096
_SAMPLE_FRACTION = 0.01


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    uses: str | None = None,
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join to a lookup table with few rows per key.

    ``lookup_df`` is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``;
    materialize it with ``stage_to_parquet`` so its size is known. Otherwise, rows with hot keys are
    salted by their ``spread_by`` column, and the matching lookup rows are replicated for each salt.

    ``uses`` names a column of ``lookup_df`` with the approximate row count per key in ``df``. If
    omitted, an extra pass samples ``df``. The counts only affect load balancing, never the result.
    """
    on = list(on)
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)

    dtypes = dict(df.dtypes)
    key_hash = "xxhash64({})".format(
        ", ".join(f"try_cast(`{name}` AS {dtypes[name]})" for name in on)
    )
    hot_keys = _find_hot_keys(
        lookup_df.selectExpr(key_hash, uses)
        if uses
        else _estimate_key_counts(df.selectExpr(key_hash))
    )
    if not hot_keys:
        return df.join(lookup_df, on, how)

    is_hot = expr(f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_keys)})")
    salts_per_hot_key = min(
        _SALTS_PER_TASK * max_parallelism(df.sparkSession), _MAX_SALTS
    )
    num_salts = when(is_hot, salts_per_hot_key).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _estimate_key_counts(keys: DataFrame) -> DataFrame:
    return (
        keys.toDF("key")
        .sample(_SAMPLE_FRACTION, 0)
        .groupBy("key")
        .agg(count("*") / _SAMPLE_FRACTION)
    )


def _find_hot_keys(key_counts: DataFrame) -> list[int]:
    hot_keys = key_counts.toDF("key", "uses").filter(col("uses") >= HOT_KEY_ROWS)
    return [
        row.key for row in hot_keys.orderBy(desc("uses")).limit(_MAX_HOT_KEYS).collect()
    ]
