"""Entity resolution for employer spellings and accounts, without pairwise name comparison.

A name's *normalized form* is its token sequence. Names with the same form share one graph node.
Edges come from two aggregations, and each connected component is one employer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
)

from jobsift.functions.text import tokens
from jobsift.operators.components import connected_components
from jobsift.operators.enrichment import attach_replies
from jobsift.operators.joins import lookup_join
from jobsift.operators.ordering import add_global_position
from jobsift.sources.scratch import stage_to_parquet


def company_aliases(
    listings: DataFrame, replies: DataFrame, min_posts: int = 3
) -> DataFrame:
    """Return ``name, company, company_posts`` for every account and every spelling in a reply.

    Names with identical tokens are grouped together. A single-token spelling is linked to the
    longer spellings containing that token if they all share one normalized form. An account is
    linked to the form it uses in at least ``min_posts``, and more than half, of its posts that name
    a company. A group's canonical name is its spelling with the most posts, and ``company_posts``
    counts the posts whose enriched listing names the group.
    """
    mentions = stage_to_parquet(
        attach_replies(listings, replies)
        .selectExpr(
            "tid",
            "nullif(company_name, '') account",
            "nullif(reply_company, '') spelling",
        )
        .distinct()
    )
    names = stage_to_parquet(_names(mentions))
    nodes = stage_to_parquet(
        add_global_position(names.select("key").distinct(), ["key"])
    ).toDF("node", "key")
    edges = _match_short_names(names).union(_match_account_names(mentions, min_posts))
    edges = lookup_join(edges, nodes, ["key"], spread_by="other")
    edges = lookup_join(
        edges, nodes.toDF("other_node", "other"), ["other"], spread_by="key"
    )
    groups = nodes.join(
        connected_components(edges.select("node", "other_node")), "node", "left"
    )
    groups = stage_to_parquet(
        groups.select("key", coalesce("component", "node").alias("group"))
    )
    members = stage_to_parquet(lookup_join(names, groups, ["key"], spread_by="name"))

    post_names = mentions.select(
        "tid", coalesce("spelling", "account").alias("name")
    ).dropna()
    post_counts = (
        lookup_join(post_names, members, ["name"], spread_by="tid")
        .groupBy("group")
        .agg(count_distinct("tid").alias("company_posts"))
    )
    canonical_name = min_by("name", struct(-col("posts"), "name")).alias("company")
    companies = stage_to_parquet(
        members.groupBy("group").agg(canonical_name).join(post_counts, "group", "left")
    )
    resolved = lookup_join(members, companies, ["group"], spread_by="name")
    return resolved.select("name", "company", "company_posts").fillna(0)


def _normalize_name(column: str) -> Column:
    return array_join(tokens(column), " ")


def _name_key(column: str) -> Column:
    """Return the normalized name as the join key, or the raw name if it has no tokens."""
    return coalesce(nullif(_normalize_name(column), lit("")), column).alias("key")


def _names(mentions: DataFrame) -> DataFrame:
    """Return each ``name`` with its ``key`` and the number of ``posts`` using it as the spelling."""
    all_names = mentions.selectExpr("spelling AS name", "tid").union(
        mentions.selectExpr("account", "NULL")
    )
    name_counts = (
        all_names.dropna(subset="name")
        .groupBy("name")
        .agg(count_distinct("tid").alias("posts"))
    )
    return name_counts.select("*", _name_key("name"))


def _match_short_names(names: DataFrame) -> DataFrame:
    spellings = (
        names.filter("posts > 0")
        .select("key", tokens("name").alias("tokens"))
        .distinct()
    )
    token_forms = spellings.filter("size(tokens) > 1").selectExpr(
        "explode(tokens) AS key", "key AS form"
    )
    candidates = token_forms.groupBy("key").agg(
        F.min("form").alias("other"), F.max("form").alias("last")
    )
    single_token_names = spellings.filter("size(tokens) = 1")
    return (
        candidates.filter("other = last")
        .join(single_token_names, "key", "left_semi")
        .select("key", "other")
    )


def _match_account_names(mentions: DataFrame, min_posts: int) -> DataFrame:
    form_counts = (
        mentions.dropna()
        .groupBy("account", _normalize_name("spelling").alias("form"))
        .count()
    )
    top_forms = form_counts.groupBy("account").agg(
        max_by("form", "count").alias("other"),
        ((F.max("count") >= min_posts) & (2 * F.max("count") > F.sum("count"))).alias(
            "is_clear"
        ),
    )
    return top_forms.filter("is_clear AND other <> ''").select(
        _name_key("account"), "other"
    )
