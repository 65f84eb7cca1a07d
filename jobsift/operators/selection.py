"""Filter posts by city, hiring tag, time and id."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_overlap, col, explode, lower, when

from jobsift.functions.lists import literal_array, lowercase_elements
from jobsift.functions.times import as_utc, get_lookback_start
from jobsift.vocabulary import HIRING_TAGS, PERIOD_HOURS, POLL_CITY, SEARCH_CITIES


def filter_hiring_posts(
    posts: DataFrame, city: str = POLL_CITY, tags: Sequence[str] = HIRING_TAGS
) -> DataFrame:
    """Return posts whose text contains the city and whose hashtags include a tag, ignoring case."""
    return posts.filter(_names(lower("text"), city) & _has_tag(tags))


def filter_hiring_posts_by_city(
    posts: DataFrame,
    cities: Sequence[str] = SEARCH_CITIES,
    tags: Sequence[str] = HIRING_TAGS,
) -> DataFrame:
    """Filter hiring posts for many cities in one scan, returning a row per post and ``search_city``."""
    tagged = posts.filter(_has_tag(tags)).withColumn("lower_text", lower("text"))
    city_matches = (
        when(_names(col("lower_text"), city), city) for city in dict.fromkeys(cities)
    )
    exploded = tagged.select(
        explode(array(*city_matches)).alias("search_city"), *posts.columns
    )
    return exploded.filter(col("search_city").isNotNull())


def filter_recent(
    posts: DataFrame, run_time: str | datetime, hours: float = PERIOD_HOURS
) -> DataFrame:
    """Return posts whose creation time, in whole seconds, is after ``run_time`` minus ``hours``.

    Posts created after the run are kept; posts with a null ``created_at`` are dropped.
    """
    return posts.filter(col("created_at") >= get_lookback_start(run_time, hours))


def filter_date_range(posts: DataFrame, since: date, until: date) -> DataFrame:
    """Return posts created between the UTC dates ``since`` (inclusive) and ``until`` (exclusive)."""
    created_at = col("created_at")
    return posts.filter((created_at >= as_utc(since)) & (created_at < as_utc(until)))


def filter_since_id(posts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return posts with an id above the highest stored id, or all posts if nothing is stored.

    The high-water mark is collected eagerly and used as a literal to allow predicate pushdown.
    """
    (high_water_mark,) = stored.agg(F.max("tid")).first()
    return (
        posts if high_water_mark is None else posts.filter(col("tid") > high_water_mark)
    )


def latest_post(posts: DataFrame) -> DataFrame:
    """Return the post with the highest id. Only the id column is scanned in full."""
    return posts.filter(col("tid") == posts.agg(F.max("tid")).scalar())


def _names(lower_text: Column, city: str) -> Column:
    return lower_text.contains(city.lower())


def _has_tag(tags: Sequence[str]) -> Column:
    lower_tags = literal_array(tag.lower() for tag in tags if tag)
    return arrays_overlap(lowercase_elements("hashtags"), lower_tags)
