"""Backfill the latest hiring posts for each slice, where a slice is one (city, day) pair."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    floor,
    lit,
)

from jobsift.functions.lists import literal_array
from jobsift.functions.times import to_utc_date
from jobsift.operators.ranking import max_row_per_key, top_k_per_group
from jobsift.operators.selection import filter_date_range, filter_hiring_posts_by_city
from jobsift.vocabulary import HIRING_TAGS

_SLICE_COLUMNS = ["search_city", "day"]


@dataclass(frozen=True)
class BackfillConfig:
    """The cities, UTC date range ``[since, until)`` and per-slice post limit of a backfill."""

    cities: tuple[str, ...]
    since: date
    until: date
    limit: int = 100
    tags: tuple[str, ...] = HIRING_TAGS

    def __post_init__(self) -> None:
        if not self.cities or len(set(self.cities)) < len(self.cities):
            raise ValueError("a backfill needs at least one city, and each only once")
        if self.days < 1 or self.limit < 1:
            raise ValueError("a backfill needs at least one day and one post per slice")

    @property
    def days(self) -> int:
        """The number of days in the range, which is also the number of slices per city."""
        return (self.until - self.since).days


def assign_slices(deliveries: DataFrame, config: BackfillConfig) -> DataFrame:
    """Return one row per delivery and matching slice, adding ``search_city`` and ``day``."""
    in_range = filter_date_range(deliveries, config.since, config.until)
    by_city = filter_hiring_posts_by_city(in_range, config.cities, config.tags)
    return by_city.withColumn("day", to_utc_date("created_at"))


def get_latest_per_slice(sliced: DataFrame, limit: int) -> DataFrame:
    """Return each slice's newest posts with ``rank``, deduplicated to their last version in it."""
    latest_versions = max_row_per_key(sliced, [*_SLICE_COLUMNS, "tid"], "ingest_seq")
    return top_k_per_group(
        latest_versions, _SLICE_COLUMNS, [desc("created_at"), desc("tid")], limit
    )


def build_slice_report(
    sliced: DataFrame, selected: DataFrame, config: BackfillConfig
) -> DataFrame:
    """Count rows, distinct ids, selected ids and cumulative selected ids per slice, even if empty.

    Slices are ordered by the configured city order, then by day. An id selected in several slices
    counts once towards ``seen``.
    """
    cities = literal_array(config.cities)
    since = lit(config.since)
    num_days = config.days
    city_index = array_position(cities, col("search_city")) - 1
    slice_index = (city_index * num_days + datediff("day", since)).alias("slice_no")
    fetched_counts = sliced.groupBy(slice_index).agg(
        count("*").alias("fetched"), count_distinct("tid").alias("distinct_ids")
    )
    selected_ids = selected.select(slice_index, "tid")
    is_first = col("slice_no") == F.min("slice_no").over(Window.partitionBy("tid"))
    selected_counts = (
        selected_ids.withColumn("is_first", is_first)
        .groupBy("slice_no")
        .agg(count("*").alias("kept"), count_if("is_first").alias("new"))
    )

    # From here on there is one row per slice, so the row count is bounded by the config.
    all_slices = sliced.sparkSession.range(
        len(config.cities) * num_days, numPartitions=1
    ).toDF("slice_no")
    counts = (
        all_slices.join(fetched_counts, "slice_no", "left")
        .join(selected_counts, "slice_no", "left")
        .fillna(0)
    )
    return counts.select(
        cities[floor(col("slice_no") / num_days)].alias("search_city"),
        date_add(since, (col("slice_no") % num_days).cast("int")).alias("day"),
        "fetched",
        "distinct_ids",
        "kept",
        F.sum("new").over(Window.orderBy("slice_no")).alias("seen"),
    )
