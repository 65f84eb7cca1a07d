"""Input loaders and setup helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators.enrichment import enrich_listings
from jobsift.operators.statuses import flatten_statuses
from jobsift.plans.ingest import import_posts
from jobsift.sources.dataset import load
from jobsift.sources.scratch import new_scratch_path
from jobsift.sources.stores import post_store
from jobsift.sources.table import Table

RUN_TIME = "2018-04-29 00:00:00"


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's statuses and flatten them into post rows."""
    return flatten_statuses(load(spark, data_dir, "statuses"))


def load_enriched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's listings and enrich them with its annotations."""
    return enrich_listings(
        load(spark, data_dir, "listings"), load(spark, data_dir, "annotations")
    )


def create_seeded_post_store(spark: SparkSession, data_dir: str) -> Table:
    """Create a post store seeded with the dataset's posts."""
    store = post_store(spark, new_scratch_path(spark, "posts"))
    import_posts(load(spark, data_dir, "posts"), store)
    return store
