"""Resolve reposts to their parent and original posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    sha2,
    substring,
    when,
)

from jobsift.operators.joins import lookup_join
from jobsift.operators.ordering import DistributedWindow
from jobsift.sources.scratch import IterationStager, stage_to_parquet

_REPOST_PATTERN = r"(?s)\ART @([A-Za-z0-9_]+): (.*)"
_ELLIPSIS = "…"


def trace_reposts(posts: DataFrame) -> DataFrame:
    """Return ``tid, parent_tid, origin_tid, origin_author, hops`` for each repost.

    The parent is the named author's latest earlier post whose text equals the quote, or starts with
    it if the quote is truncated with an ellipsis. The origin is the root of the parent chain.
    A repost without a parent has 0 hops and null parent and origin columns.
    """
    quote = regexp_extract("text", _REPOST_PATTERN, 2)
    is_truncated = quote.endswith(_ELLIPSIS)
    quoted_text = substring(quote, lit(1), length(quote) - is_truncated.cast("int"))
    author = regexp_extract("text", _REPOST_PATTERN, 1)
    reposts = stage_to_parquet(
        posts.filter(
            col("text").startswith("RT @") & col("text").rlike(_REPOST_PATTERN)
        ).select(
            "tid",
            author.alias("user_name"),
            when(is_truncated, length(quoted_text)).alias("cut_at"),
            _join_key(author, is_truncated, quoted_text),
        )
    )
    origins = _resolve_origins(_find_parent_posts(posts, reposts))
    return reposts.select("tid").join(origins, "tid", "left").fillna({"hops": 0})


def _join_key(author: Column, is_truncated: Column, text: Column) -> Column:
    return sha2(concat_ws(" ", author, is_truncated.cast("string"), text), 256).alias(
        "key"
    )


def _find_parent_posts(posts: DataFrame, reposts: DataFrame) -> DataFrame:
    """Find each repost's parent with a window, avoiding a many-to-many join on duplicate texts."""
    prefix_lengths = stage_to_parquet(reposts.select("user_name", "cut_at").distinct())
    author_posts = lookup_join(
        posts.filter(col("text").isNotNull()),
        prefix_lengths,
        ["user_name"],
        spread_by="tid",
    )
    text = coalesce(substring("text", lit(1), col("cut_at")), "text")
    is_truncated = col("cut_at").isNotNull()
    candidates = author_posts.select(
        "tid", _join_key(col("user_name"), is_truncated, text)
    )
    repost_keys = stage_to_parquet(reposts.select("key").distinct())
    candidates = lookup_join(
        candidates, repost_keys, ["key"], spread_by="tid", how="left_semi"
    ).distinct()

    # A repost row has a null offer and sorts before its own candidate row, so it cannot match itself.
    window = DistributedWindow(["key"], ["tid", "offer"])
    combined = candidates.withColumn("offer", col("tid")).unionByName(
        reposts, allowMissingColumns=True
    )
    timeline = window.running(window.split(combined), maxima={"parent_tid": "offer"})
    return timeline.filter("offer IS NULL AND parent_tid IS NOT NULL").selectExpr(
        "tid",
        "parent_tid",
        "parent_tid AS origin_tid",
        "user_name AS origin_author",
        "1 AS hops",
    )


def _resolve_origins(links: DataFrame) -> DataFrame:
    """Find the root of each chain by pointer jumping, in O(log n) iterations for n hops."""
    stager = IterationStager()
    while True:
        links = stager.advance(links)
        next_links = links.selectExpr(
            "tid AS origin_tid",
            "origin_tid AS next_tid",
            "origin_author AS author",
            "hops AS more",
        )
        current_origins = links.select("origin_tid").distinct()
        next_links = stager.stage(
            next_links.join(current_origins, "origin_tid", "left_semi")
        )
        if next_links.isEmpty():
            return links
        links = lookup_join(
            links, next_links, ["origin_tid"], spread_by="tid", how="left"
        ).selectExpr(
            "tid",
            "parent_tid",
            "coalesce(next_tid, origin_tid) AS origin_tid",
            "coalesce(author, origin_author) AS origin_author",
            "hops + coalesce(more, 0) AS hops",
        )
