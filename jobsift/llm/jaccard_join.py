"""Near-duplicate document clustering using an exact Jaccard self-join on word shingles.

1. ``shingle_index`` reduces each document to the posting lists it shares with other documents.
2. Documents with identical shingle sets are collapsed to one canonical document.
3. The index is partitioned into small shards that tend to colocate similar documents.
4. Documents are routed to shards as queries, and ``divide_skip`` finds their matches there.

Prefix filtering limits the shards a query probes: two similar sets must share a posting list in
their prefixes (the rarest few lists of each). In the first pass, each document probes its own
shard, and one representative per prefix list probes every shard containing that list. In the second
pass, a document probes a list's shards only if it is outside that list's largest connected
component. The cost of a large near-duplicate cluster is therefore linear in its size, and no
connectivity is lost.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from jobsift.llm.divide_skip import IndexShard, WeightedSet
from jobsift.llm.shingle_index import build_shared_posting_lists
from jobsift.operators.components import connected_components
from jobsift.operators.joins import lookup_join
from jobsift.operators.ranking import max_row_per_key
from jobsift.session import max_parallelism
from jobsift.sources.scratch import stage_to_parquet

SHARD_DOCUMENTS = 128
SHARD_POSTINGS = 500_000

_LINKS_PER_BATCH = 10_000


def find_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the minimum id in its cluster) per ``doc_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of distinct
    ``width``-word shingles; a shorter text is a single shingle. Two documents are connected if
    their Jaccard similarity is at least ``threshold``. Null or blank text has an empty set and
    matches nothing. Rows with a null id are ignored, and duplicate ids keep the maximum text.
    """
    return _groups(_deduplicate_by_id(docs.select("doc_id", "text")), width, threshold)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from ``find_duplicate_groups``."""
    docs = _deduplicate_by_id(docs)
    groups = _groups(docs, width, threshold)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return docs.join(stage_to_parquet(duplicate_ids), "doc_id", "left_anti").select(
        docs.columns
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``, shuffling the text only if duplicate ids exist."""
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").agg(count("*").alias("n")).filter("n > 1").isEmpty():
        return docs
    rows = docs.select(
        "doc_id", struct("text").alias("order"), struct("*").alias("row")
    )
    return max_row_per_key(rows, ["doc_id"], "order").select("row.*")


def _groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sets = stage_to_parquet(
        _add_canonical_ids(build_shared_posting_lists(texts, width), threshold_ratio)
    )
    searchable = sets.filter(col("lists").isNotNull()).select("doc_id", "size", "lists")
    components = (
        _ShardedIndex(searchable, threshold_ratio)
        .components()
        .toDF("original", "component")
    )
    return lookup_join(
        sets, components, ["original"], spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "original").alias("component_id"),
    )


def _add_canonical_ids(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``original``, the minimum id among documents with an identical shingle set.

    ``lists`` is set to null for non-canonical documents and those that cannot meet the threshold.
    """
    rarest = get("lists", 0)
    is_all_shared = rarest.rest == col("size")
    sets = stage_to_parquet(
        sets.select(
            "doc_id",
            "size",
            when(_may_reach_threshold(rarest.rest, threshold), col("lists")).alias(
                "lists"
            ),
            when(is_all_shared, rarest["name"]).otherwise(col("doc_id")).alias("mark"),
            when(is_all_shared, xxhash64("lists")).otherwise(0).alias("digest"),
        )
    )
    dedup_keys = ["mark", "digest"]
    set_counts = sets.groupBy(dedup_keys).agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    canonical_id = coalesce("first", "doc_id")
    return lookup_join(
        sets,
        stage_to_parquet(set_counts.filter("n > 1")),
        dedup_keys,
        "doc_id",
        "left",
        "n",
    ).select(
        "doc_id",
        "size",
        canonical_id.alias("original"),
        when(canonical_id == col("doc_id"), col("lists")).alias("lists"),
    )


def _may_reach_threshold(overlap: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= col("size") * threshold.numerator


class _ShardedIndex:
    """A sharded index of distinct sets, with a directory mapping each prefix list to its shards."""

    def __init__(self, sets: DataFrame, threshold: Fraction) -> None:
        self._threshold = threshold
        self._sets = stage_to_parquet(_assign_shards(sets))
        leader_order = struct((col("reach") / col("size")).alias("slack"), "doc_id")
        self._directory = stage_to_parquet(
            self._prefixes(self._sets)
            .groupBy("name", "shard")
            .agg(
                F.min("size").alias("least_size"),
                F.max("reach").alias("most_reach"),
                F.max(leader_order).alias("leader"),
                count("*").alias("n"),
            )
        )

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for each document connected to a smaller id."""
        leaders = self._directory.groupBy("name").agg(
            F.max("leader").doc_id.alias("doc_id"), F.sum("n").alias("n")
        )
        shards = self._directory.select("name", "shard")
        leader_probes = lookup_join(
            shards,
            stage_to_parquet(leaders.filter("n > 1")),
            ["name"],
            spread_by="shard",
            uses="n",
        )
        probes = leader_probes.select("doc_id", "shard").union(
            self._sets.select("doc_id", "shard")
        )
        components = connected_components(self._search(probes))
        extra_edges = self._search(self._remaining_visits(components))
        return (
            components
            if extra_edges.isEmpty()
            else connected_components(components.union(extra_edges))
        )

    def _remaining_visits(self, components: DataFrame) -> DataFrame:
        """Return second-pass probes for documents outside a posting list's largest component.

        This is sufficient: of any two unconnected documents on a list, at least one is outside it.
        """
        sets = self._sets.withColumnRenamed("doc_id", "node").drop("shard")
        postings = self._prefixes(sets.join(components, "node", "left"))
        postings = stage_to_parquet(
            postings.withColumn("component", coalesce("component", "node"))
        )
        component_stats = postings.groupBy("name", "component").agg(
            count("*").alias("n"), F.min("size").alias("size")
        )
        list_stats = component_stats.groupBy("name").agg(
            F.max(struct("n", "component")).component.alias("largest"),
            F.min("size").alias("least_size"),
            F.sum("n").alias("n"),
        )
        member_size_ok = col("least_size") <= col("reach")
        unconnected = lookup_join(
            postings, stage_to_parquet(list_stats), ["name"], spread_by="node", uses="n"
        )
        unconnected = unconnected.filter(
            (col("component") != col("largest")) & member_size_ok
        )
        unconnected = stage_to_parquet(
            unconnected.select("name", "node", "size", "reach")
        )
        probes = lookup_join(unconnected, self._directory, ["name"], spread_by="node")
        query_size_ok = col("size") <= col("most_reach")
        return probes.filter(member_size_ok & query_size_ok).select("node", "shard")

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Explode each set into its prefix: the lists that could be its first overlap with a match.

        ``reach`` is the maximum size of a matching set whose first overlap is that list.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        prefix = F.filter(
            "lists", lambda entry: _may_reach_threshold(entry.rest, self._threshold)
        )
        max_match_size = expr(
            f"rest * {numerator + denominator} DIV {numerator} - size"
        )
        return (
            sets.select("*", inline(prefix))
            .withColumn("reach", max_match_size)
            .drop("lists")
        )

    def _search(self, probes: DataFrame) -> DataFrame:
        """Run each (document, shard) probe and return the matching pairs as edges."""
        probes = stage_to_parquet(probes.toDF("doc_id", "shard").distinct())
        queries = lookup_join(
            probes, self._sets.drop("shard"), ["doc_id"], spread_by="shard"
        )
        members = self._sets.join(
            probes.select("shard").distinct(), "shard", "left_semi"
        )
        rows = members.withColumn("is_query", lit(False)).unionByName(
            queries.withColumn("is_query", lit(True))
        )
        threshold = self._threshold

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for edges in batched(
                _find_similar_pairs(batches, threshold), _LINKS_PER_BATCH
            ):
                yield pa.record_batch([*map(list, zip(*edges))], ["query", "member"])

        by_shard = rows.repartition(max_parallelism(rows.sparkSession), "shard")
        ordered = by_shard.sortWithinPartitions("shard", "is_query", "doc_id")
        return stage_to_parquet(
            ordered.mapInArrow(search_partition, "query bigint, member bigint")
        )


def _assign_shards(sets: DataFrame) -> DataFrame:
    """Shard by the minimum list name in each set's middle half, which near duplicates often share.

    Oversized shards are split by salting with a hash of ``doc_id``.
    """
    shared_count = get("lists", 0).rest
    middle_half = F.filter(
        "lists",
        lambda entry: (4 * entry.rest >= shared_count)
        & (4 * (entry.rest - entry.weight) < 3 * shared_count),
    )
    sets = sets.withColumn("anchor", array_min(middle_half["name"]))
    load_factor = greatest(
        count("*") / SHARD_DOCUMENTS, F.sum(F.size("lists")) / SHARD_POSTINGS
    )
    anchor_stats = sets.groupBy("anchor").agg(
        ceil(load_factor).alias("parts"), count("*").alias("n")
    )
    sets = lookup_join(
        sets,
        stage_to_parquet(anchor_stats.filter("parts > 1")),
        ["anchor"],
        "doc_id",
        "left",
        "n",
    )
    salt = pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
    return sets.select(
        "doc_id", "size", "lists", xxhash64("anchor", salt).alias("shard")
    )


def _find_similar_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield matching (query, member) ids, streaming queries against one in-memory shard at a time."""
    for _, rows in groupby(_iter_weighted_sets(batches), key=itemgetter(0)):
        members, shard = [], None
        for _, is_query, weighted_set in rows:
            if not is_query:
                members.append(weighted_set)
                continue
            shard = shard or IndexShard(members, threshold)
            yield from (
                (weighted_set.doc_id, member) for member in shard.link(weighted_set)
            )


def _iter_weighted_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, WeightedSet]]:
    for batch in batches:
        lists = batch["lists"].values
        offsets = batch["lists"].offsets.to_pylist()
        names = lists.field("name").to_numpy()
        weights = lists.field("weight").to_numpy()
        columns = (
            batch[name].to_pylist() for name in ("shard", "is_query", "doc_id", "size")
        )
        for shard, is_query, doc_id, size, start, end in zip(
            *columns, offsets, offsets[1:]
        ):
            yield shard, is_query, WeightedSet(
                doc_id, size, names[start:end], weights[start:end]
            )
