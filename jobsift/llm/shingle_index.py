"""Build an inverted index of word shingles and regroup its posting lists by document.

Most shingles occur once and cannot contribute to any overlap, so their posting lists are dropped.
Lists with identical documents, such as those from one copied passage, are merged into a single
weighted list. This reduces each document to a few weighted lists, from which every overlap can
still be computed exactly. Shingles are identified by 63-bit hashes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from jobsift.llm.hashing import find_equal_runs, mix64
from jobsift.llm.tasks import bounded_slices, prepare_workers
from jobsift.session import max_parallelism

TEXT_BYTES_PER_BUCKET = 8 << 20
FAN_OUT = (256, 1024)
HOT_LIST_LENGTH = 50_000

_HOT_SHINGLE_SIGHTINGS = 50
_MOST_HOT_SHINGLES = 1_000_000
_BUCKETS_PER_TASK = 64
# Keys below this are not shingles: each document also emits its shingle count as a key.
_FIRST_SHINGLE = np.uint64(1 << 63)
_PARCELS = "bucket bigint, source bigint, keys binary, doc_gaps binary"


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Hash the distinct ``width``-word shingles. A text with fewer words forms a single shingle."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(width, len(words))):
        shingles = mix64(shingles[:-1]) + word_hashes[offset:]
    shingles = np.sort(shingles | _FIRST_SHINGLE)
    return shingles[find_equal_runs(shingles)[0]]


def build_shared_posting_lists(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``doc_id``, shingle set ``size`` and shared posting ``lists``.

    ``docs`` must have unique ids. Each list has a ``name`` (its id), a ``weight`` (the number of
    shingles it represents) and a ``rest`` (the total weight of this list and all later ones). Lists
    are sorted shortest first, in the same global order for every document.
    """
    entries = _build_posting_entries(docs, width)
    merged = entries.groupBy("doc_id", "length", "name").agg(
        F.sum("weight").alias("weight")
    )
    longest_first = Window.partitionBy("doc_id").orderBy(desc("length"), desc("name"))
    suffix_weight = F.sum("weight").over(
        longest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_posting_list = col("length") > 0
    posting_lists = collect_list(
        when(is_posting_list, struct("rest", "name", "weight"))
    )
    return (
        merged.withColumn("rest", suffix_weight)
        .groupBy("doc_id")
        .agg(
            F.max(when(~is_posting_list, col("weight"))).alias("size"),
            sort_array(posting_lists, asc=False).alias("lists"),
        )
    )


def _build_posting_entries(docs: DataFrame, width: int) -> DataFrame:
    """Hash-partition shingles into buckets of bounded size and build each bucket's posting lists.

    Postings are shuffled in packed blocks. To keep the blocks large, each shuffle has a limited
    fan-out. A corpus that needs more buckets goes through further shuffles, each of which merges
    sources by the same factor as it splits buckets. A posting's routing depends only on its task
    and key, so it is deterministic across task retries.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.select("doc_id", coalesce("text", lit("")).cast("binary").alias("text"))
    rows, total_bytes = docs.agg(count("*"), F.sum(octet_length("text") + 8)).first()
    min_buckets, max_fan_out = FAN_OUT
    buckets = max(min_buckets, math.ceil((total_bytes or 0) / TEXT_BYTES_PER_BUCKET))
    num_shuffles = math.ceil(math.log(buckets, max_fan_out))
    fan_out = math.ceil(buckets ** (1 / num_shuffles))
    num_tasks = max(max_parallelism(spark), buckets // _BUCKETS_PER_TASK)
    hot_keys = spark.sparkContext.broadcast(_find_hot_shingles(docs, rows, width))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskContext.get().partitionId() % fan_out ** (num_shuffles - 1)
        for keys, doc_ids in _postings(batches, width):
            yield from _pack_postings(
                keys, doc_ids, fan_out, source, hot_keys.value
            ).to_batches()

    def split_buckets(blocks: DataFrame, num_buckets: int) -> DataFrame:
        def repack(group: pa.Table) -> pa.Table:
            return _pack_postings(
                *_unpack_postings(group),
                num_buckets,
                group["source"][0].as_py() // fan_out,
                hot_keys.value,
            )

        groups = blocks.repartition(num_tasks, "bucket", "source").groupBy(
            "bucket", "source"
        )
        return groups.applyInArrow(repack, _PARCELS)

    blocks = docs.mapInArrow(emit_postings, _PARCELS)
    for shuffle_round in range(2, num_shuffles + 1):
        blocks = split_buckets(blocks, fan_out**shuffle_round)
    return (
        blocks.repartition(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda group: _postings_to_entries(
                *_unpack_postings(group), hot_keys.value
            ),
            "doc_id bigint, length bigint, name bigint, weight bigint",
        )
    )


def _find_hot_shingles(docs: DataFrame, rows: int, width: int) -> np.ndarray:
    """Find shingles that would skew a bucket. Sampling affects load balance, never the result."""
    if rows < HOT_LIST_LENGTH:
        return np.empty(0, np.uint64)

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _ in _postings(batches, width):
            yield pa.record_batch({"key": keys[keys >= _FIRST_SHINGLE].view(np.int64)})

    fraction = min(1.0, _HOT_SHINGLE_SIGHTINGS / HOT_LIST_LENGTH)
    counts = (
        docs.sample(fraction, 0)
        .mapInArrow(emit_keys, "key bigint")
        .groupBy("key")
        .count()
    )
    hot_counts = counts.filter(col("count") >= fraction * HOT_LIST_LENGTH).orderBy(
        desc("count")
    )
    return (
        hot_counts.limit(_MOST_HOT_SHINGLES).toArrow()["key"].to_numpy().view(np.uint64)
    )


def _postings(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in batches:
        for chunk in bounded_slices(batch["text"], TEXT_BYTES_PER_BUCKET):
            shingle_sets = [
                hash_shingles(text, width) for text in batch["text"][chunk].to_pylist()
            ]
            sizes = np.array([*map(len, shingle_sets)])
            doc_ids = batch["doc_id"][chunk].to_numpy()
            keys = np.concatenate([*shingle_sets, sizes.astype(np.uint64)])
            yield keys, np.concatenate([doc_ids.repeat(sizes), doc_ids])


def _pack_postings(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    buckets: int,
    source: int,
    hot_keys: np.ndarray,
) -> pa.Table:
    """Pack one block per bucket. Set sizes and hot shingles are bucketed by document, not key."""
    by_document = (keys < _FIRST_SHINGLE) | np.isin(keys, hot_keys)
    bucket_ids = keys % buckets
    bucket_ids[by_document] = mix64(doc_ids[by_document]) % buckets
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    block_indices = np.split(order, find_equal_runs(bucket_ids[order])[0][1:])
    doc_gaps = (np.diff(doc_ids[indices], prepend=0) for indices in block_indices)
    return pa.table(
        {
            "bucket": [int(bucket_ids[indices[0]]) for indices in block_indices],
            "source": [source] * len(block_indices),
            "keys": [keys[indices].tobytes() for indices in block_indices],
            "doc_gaps": [pa.compress(gaps, "zstd", asbytes=True) for gaps in doc_gaps],
        }
    )


def _unpack_postings(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = blocks["keys"].to_pylist()
    doc_gaps = blocks["doc_gaps"].to_pylist()
    doc_ids = [
        np.frombuffer(
            pa.decompress(gap_bytes, len(key_bytes), "zstd"), np.int64
        ).cumsum()
        for key_bytes, gap_bytes in zip(keys, doc_gaps)
    ]
    return np.frombuffer(b"".join(keys), np.uint64), np.concatenate(doc_ids)


def _postings_to_entries(
    keys: np.ndarray, doc_ids: np.ndarray, hot_keys: np.ndarray
) -> pa.Table:
    """Return one entry per posting of a shared shingle, plus one of length 0 per set size.

    A posting list is identified by a hash of its documents. A hot list is split across buckets, so
    it is identified by its shingle instead and treated as longer than any other list.
    """
    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    starts, counts = find_equal_runs(keys)
    list_ids = np.add.reduceat(mix64(doc_ids), starts).repeat(counts)
    lengths = counts.repeat(counts)
    is_hot = np.isin(keys, hot_keys)
    is_size = keys < _FIRST_SHINGLE
    list_ids[is_hot], lengths[is_hot] = keys[is_hot], np.iinfo(np.int64).max
    list_ids[is_size], lengths[is_size] = 0, 0
    keep_mask = lengths != 1
    return pa.table(
        {
            "doc_id": doc_ids[keep_mask],
            "length": lengths[keep_mask],
            "name": list_ids[keep_mask].view(np.int64),
            "weight": np.where(is_size[keep_mask], keys[keep_mask], 1).view(np.int64),
        }
    )
