"""Jobs that import text, and that maintain and export word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    split,
)

from jobsift.operators.statuses import latest_per_id
from jobsift.operators.trends import word_count_deltas, word_counts
from jobsift.scope import ROOT_SCOPE, Scope
from jobsift.sources.export import TextExport
from jobsift.sources.stores import scope_filter
from jobsift.sources.table import Batch, CountTable, Table

_COMMENT_PREFIX = "#"


def import_lines(path: str, records: Table, scope: Scope = ROOT_SCOPE) -> None:
    """Store each line of the text files as a record with a unique key, preserving duplicates.

    Re-importing a path replaces the records previously imported from it.
    """
    source = lit(path)
    lines = records.spark.read.text(path).select(
        scope.record_key("lines", source, monotonically_increasing_id()).alias(
            "record_id"
        ),
        source.alias("source"),
        col("value").alias("text"),
    )
    source_filter = scope_filter(scope) & (col("source") == source)
    records.replace(scope.stamp(lines), source_filter, regroup=False)


def export_word_counts(
    records: DataFrame, export: TextExport, scope: Scope = ROOT_SCOPE, shards: int = 0
) -> None:
    """Count the words in a scope's posts or records, and overwrite the export with the counts.

    Each line is a tab-separated word and count. If ``shards`` is positive, exactly that many files
    are written. Each starts with a header comment so that even an empty shard produces a file.
    """
    if shards < 0:
        raise ValueError("the number of shards cannot be negative")
    counts = word_counts(records.filter(scope.contains_row()))
    lines = counts.withColumn("value", concat_ws("\t", "word", "count"))
    if shards:
        headers = records.sparkSession.range(shards).select(
            col("id").cast("int").alias("shard"),
            format_string(
                f"{_COMMENT_PREFIX} shard %d of {shards}", col("id") + 1
            ).alias("value"),
        )
        lines = (
            lines.withColumn("shard", pmod(F.hash("word"), lit(shards)))
            .unionByName(headers, allowMissingColumns=True)
            .repartitionById(shards, "shard")
            .sortWithinPartitions("word")
        )
    export.replace(lines)


def read_export(export: TextExport) -> DataFrame:
    """Parse an export into ``word, count`` rows."""
    fields = split("value", "\t")
    lines = export.read().filter(~col("value").startswith(_COMMENT_PREFIX))
    return lines.select(
        fields[0].alias("word"), fields[1].cast("bigint").alias("count")
    )


def update_word_counts(
    counts: CountTable, counted_posts: DataFrame, deliveries: DataFrame, batch: Batch
) -> None:
    """Incrementally update the word counts of ``counted_posts`` with new or replaced posts.

    Only the delivered and replaced texts are tokenized. ``batch`` identifies the update and makes
    it idempotent, so a retry does not double-count.
    """
    added = latest_per_id(deliveries.select("tid", "ingest_seq", "text"))
    replaced = counted_posts.join(added, "tid", "left_semi")
    counts.add_counts(word_count_deltas(added, replaced), batch)
