"""Spark session setup, tuned default configuration, and parallelism and size helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, shuffle block sizes are averaged above 2,000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The default, INT96, has no Parquet statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Table reads pass each directory as a path; a parallel listing job only helps with many paths.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Loops and streams plan many small queries, so skip call-site capture and reuse generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("jobsift").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep their own copy."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def max_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target shuffle partition size for adaptive query execution, in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is measured for files but inflated for joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()
