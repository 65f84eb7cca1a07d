"""Loaders for datasets: directories with one Parquet table, ``<name>.parquet``, per input."""

from pyspark.sql import DataFrame, SparkSession

from jobsift import schemas

TABLE_SCHEMAS = {
    "posts": schemas.POSTS,
    "statuses": schemas.STATUSES,
    "status_lines": schemas.STATUS_LINES,
    "listings": schemas.FLAT_LISTINGS,
    "annotations": schemas.ANNOTATIONS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "gazetteer": schemas.GAZETTEER,
    "hashtag_lexicon": schemas.HASHTAG_LEXICON,
    "documents": schemas.DOCUMENTS,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``load``, with at least one partition per core for CPU-bound jobs.

    Only a table with fewer input splits than the cluster has cores is repartitioned. Larger
    tables are returned unchanged, so this never shuffles more than one split per core.
    """
    df = load(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
