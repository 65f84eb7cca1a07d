"""Parse and flatten statuses from the search service, nested or as JSON lines, into posts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    forall,
    format_string,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from jobsift import schemas
from jobsift.functions.times import parse_post_time, to_utc_date
from jobsift.operators.ranking import max_row_per_key

BLANK = "blank"
NO_ID = "no_id"
MALFORMED = "malformed"

# Strings are declared as variants, since the JSON reader would coerce any value to a string.
_LINE_SCHEMA = """
    values array<struct<
        id: bigint, ingest_seq: variant, fetched_at: variant, text: variant, created_at: variant,
        user: struct<screen_name: variant>,
        place: struct<country: variant, name: variant>,
        entities: struct<
            urls: array<struct<expanded_url: variant>>, hashtags: array<struct<text: variant>>>>>,
    unreadable string
"""
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def flatten_statuses(statuses: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Flatten each status into a post, keeping ``ingest_seq``, ``fetched_at`` and ``extra_columns``.

    A null place gives ``''`` for country and city, while a place that lacks a field gives null.
    """

    def place_field(name: str) -> Column:
        return when(col("place").isNull(), "").otherwise(col("place")[name])

    return statuses.select(
        "ingest_seq",
        "fetched_at",
        col("id").alias("tid"),
        "text",
        col("user.screen_name").alias("user_name"),
        parse_post_time(col("created_at")).alias("created_at"),
        col("entities.urls.expanded_url").alias("urls"),
        col("entities.hashtags.text").alias("hashtags"),
        place_field("country").alias("country"),
        place_field("name").alias("city"),
        *extra_columns,
    )


def parse_lines(lines: DataFrame, use_source_metadata: bool = False) -> DataFrame:
    """Parse raw JSON lines, adding the status columns and a rejection ``reason`` for invalid lines.

    A valid line is exactly one JSON object with a 64-bit ``id`` and correctly typed fields.
    ``ingest_seq`` comes from ``line_id``, and ``fetched_at`` from ``landed_at``, or the current time
    if that column is absent. With ``use_source_metadata``, a line's own ``ingest_seq`` and
    ``fetched_at`` fields take precedence where present.
    """
    # The JSON reader ignores anything after the first value. To detect trailing content, wrap the
    # line in an array followed by a sentinel it cannot predict, and check that the sentinel is second.
    sentinel = xxhash64("raw_line")
    wrapped = format_string('{"values":[%s,{"id":%s}]}', "raw_line", sentinel)
    # The generator blocks filter pushdown, which would otherwise re-parse each line many times.
    parsed = lines.select(
        "*", inline(array(from_json(wrapped, _LINE_SCHEMA, _STRICT_JSON_OPTIONS)))
    )

    status = get("values", 0)
    is_well_formed = (
        col("unreadable").isNull()
        & (get("values", 1)["id"] == sentinel)
        & status.isNotNull()
        & _has_valid_string_fields(status)
    )
    reason = (
        when(~col("raw_line").rlike(r"\S"), BLANK)
        .when(~is_well_formed.eqNullSafe(True), MALFORMED)
        .when(status["id"].isNull(), NO_ID)
    )
    ingest_seq = col("line_id")
    fetched_at = (
        col("landed_at") if "landed_at" in lines.columns else current_timestamp()
    )
    if use_source_metadata:
        ingest_seq = coalesce(status["ingest_seq"].try_cast("bigint"), ingest_seq)
        fetched_at = coalesce(status["fetched_at"].try_cast("timestamp"), fetched_at)
    fields = status.dropFields("ingest_seq", "fetched_at")
    typed = parsed.select(
        *lines.columns,
        reason.alias("reason"),
        ingest_seq.alias("ingest_seq"),
        fetched_at.alias("fetched_at"),
        fields.cast(f"struct<{schemas.STATUS}>").alias("status"),
    )
    return typed.select("*", "status.*").drop("status")


def landing_file_report(lines: DataFrame) -> DataFrame:
    """Count valid lines, rejected lines by reason, invalid timestamps and distinct ids per file."""
    is_valid = col("reason").isNull()
    rejected_counts = [
        count_if(col("reason") == reason).alias(reason)
        for reason in (BLANK, NO_ID, MALFORMED)
    ]
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("lines"),
            count_if(is_valid).alias("good"),
            *rejected_counts,
            count_if(is_valid & parse_post_time(col("created_at")).isNull()).alias(
                "bad_time"
            ),
            count_distinct(when(is_valid, col("id"))).alias("distinct_ids"),
        )
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union fetched batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def latest_per_id(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by post id, keeping the version with the highest ``ingest_seq``."""
    return max_row_per_key(deliveries, ["tid"], "ingest_seq")


def unseen_posts(deliveries: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest version of each post not in ``existing``, with its delivery count."""
    new_posts = latest_per_id(deliveries).join(existing, "tid", "left_anti")
    counts = deliveries.groupBy("tid").agg(
        count_distinct("ingest_seq").alias("deliveries")
    )
    return new_posts.join(counts, "tid")


def ingest_totals(deliveries: DataFrame) -> DataFrame:
    """Count batches, rows and distinct ids per UTC fetch date and overall (period ``all``)."""
    aggregates = (
        count_distinct("fetched_at").alias("batches"),
        count("*").alias("fetched"),
        count_distinct("tid").alias("distinct_ids"),
    )
    daily = deliveries.groupBy(
        to_utc_date("fetched_at").cast("string").alias("period")
    ).agg(*aggregates)
    return daily.unionByName(deliveries.agg(lit("all").alias("period"), *aggregates))


def _has_valid_string_fields(status: Column) -> Column:
    """Check that every text field of a parsed status is a JSON string, null or missing."""
    place = status["place"]
    entities = status["entities"]
    scalars = (status["text"], status["created_at"], status["user"]["screen_name"])
    fields = concat(
        array(*scalars, place["country"], place["name"]),
        coalesce(entities["urls"]["expanded_url"], array()),
        coalesce(entities["hashtags"]["text"], array()),
    )
    non_null_fields = array_compact(fields)
    return forall(
        non_null_fields, lambda value: schema_of_variant(value).isin("STRING", "VOID")
    )
