"""Bounded, stratified sampling of labelled texts for training a classifier."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from jobsift.llm.tasks import as_strings
from jobsift.sources.scratch import stage_to_parquet


@dataclass(frozen=True)
class SampleLimits:
    """Maximum documents and UTF-8 bytes to train on. Both are split equally across labels."""

    documents: int = 2_000
    text_bytes: int = 16 << 20


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> list[tuple]:
    """Collect a sample of ``(text, label)`` pairs from ``docs`` and ``labels`` joined on ``doc_id``.

    Texts are deduplicated, never truncated, and selected and ordered by hash, so neither
    partitioning nor duplicates affect the sample. Null text is treated as empty. Null labels are
    dropped, as is any text that exceeds its label's remaining byte quota. Only the sampled texts
    are shuffled or collected.
    """
    text = coalesce("text", lit(""))
    texts = docs.select("doc_id", text.alias("text"), xxhash64(text).alias("text_hash"))
    text_sizes = texts.select("doc_id", "text_hash", octet_length("text").alias("size"))
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    candidates = stage_to_parquet(
        text_sizes.join(valid_labels, "doc_id").drop("doc_id").distinct()
    )
    sampled_rows = _sample_by_label(candidates, limits)
    hash_literals = ", ".join(f"{row.text_hash}L" for row in sampled_rows) or "NULL"
    sampled_texts = (
        texts.filter(f"text_hash IN ({hash_literals})")
        .drop("doc_id")
        .distinct()
        .toArrow()
    )
    text_by_hash = dict(
        zip(sampled_texts["text_hash"].to_pylist(), as_strings(sampled_texts["text"]))
    )
    return [(text_by_hash[row.text_hash], row.label) for row in sampled_rows]


def _sample_by_label(candidates: DataFrame, limits: SampleLimits) -> list[Row]:
    """Select the smallest hashes per label, using a filter so no task receives an entire label."""
    label_counts = stage_to_parquet(candidates.groupBy("label").count())
    num_labels = label_counts.count()
    if num_labels > limits.documents:
        raise ValueError(
            f"{limits.documents} documents cannot cover {num_labels} labels"
        )
    if not num_labels:
        return []

    doc_quota = limits.documents // num_labels
    byte_quota = limits.text_bytes // num_labels
    rank_cutoff = 2 * doc_quota + 20
    expected_rank = (col("text_hash") / 2.0**64 + 0.5) * col("count")
    oversampled = candidates.join(broadcast(label_counts), "label").filter(
        expected_rank <= rank_cutoff
    )
    sampled_rows = []
    doc_counts = Counter()
    byte_counts = Counter()
    for row in oversampled.orderBy(expected_rank, "label").take(
        2 * rank_cutoff * num_labels
    ):
        if (
            doc_counts[row.label] < doc_quota
            and byte_counts[row.label] + row.size <= byte_quota
        ):
            doc_counts[row.label] += 1
            byte_counts[row.label] += row.size
            sampled_rows.append(row)
    # Sort by the low bits of the hash to interleave the labels pseudo-randomly.
    return sorted(
        sampled_rows, key=lambda row: (row.text_hash % 2**32, row.text_hash, row.label)
    )
