"""Jobs that ingest posts into the post store."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from jobsift.functions.times import format_utc_timestamp
from jobsift.operators import selection
from jobsift.operators.backfill import (
    BackfillConfig,
    assign_slices,
    get_latest_per_slice,
    build_slice_report,
)
from jobsift.operators.ranking import max_row_per_key
from jobsift.operators.statuses import (
    flatten_statuses,
    latest_per_id,
    parse_lines,
    union_batches,
)
from jobsift.scope import ROOT_SCOPE, Scope
from jobsift.session import estimate_size_bytes
from jobsift.sources.scratch import checkpoint_dataframe
from jobsift.sources.stores import lookup_by_post_ids
from jobsift.sources.table import Table
from jobsift.vocabulary import HIRING_TAGS, POLL_CITY

_BATCH_KEY_COLUMNS = ["source", "batch"]
_FROM_TABLE = "statuses"
_FROM_FILE = "status_lines"


class PollReport(NamedTuple):
    """Counts of a poll's accepted deliveries, including duplicates, and their distinct post ids."""

    accepted: int
    distinct_ids: int


def import_posts(posts: DataFrame, store: Table) -> None:
    """Insert existing posts, preserving their scopes and skipping ids already in the store."""

    def insert_missing(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return stored.unionByName(incoming.join(stored, "tid", "left_anti"))

    unsequenced_posts = posts.withColumn("ingest_seq", lit(None).cast("bigint"))
    store.merge(
        unsequenced_posts.select(*store.schema.names), insert_missing, moving=True
    )


def to_stored_posts(deliveries: DataFrame, scope: Scope = ROOT_SCOPE) -> DataFrame:
    """Add the remaining post store columns to flattened deliveries."""
    return scope.stamp(deliveries.withColumnRenamed("fetched_at", "stored_at"))


def upsert_posts(
    deliveries: DataFrame, store: Table, scope: Scope = ROOT_SCOPE
) -> None:
    """Upsert flattened deliveries, keeping the whole row with the highest ``ingest_seq`` per id.

    Stored rows are included in the comparison, so the merge is idempotent and batches can arrive in
    any order. The superseded version is removed even if it is stored under another day or scope.
    """

    def keep_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        if not estimate_size_bytes(stored):
            return incoming
        # Use one window for both sides; a join per side would scan the stored files twice.
        existing = stored.withColumn("is_new", lit(False))
        combined = existing.unionByName(incoming.withColumn("is_new", lit(True)))
        is_new = col("is_new")
        seq = col("ingest_seq")
        post_window = Window.partitionBy("tid")
        stored_seq = F.max(when(~is_new, seq)).over(post_window)
        incoming_seq = F.max(when(is_new, seq)).over(post_window)
        keep_stored = ~bool_or(is_new).over(post_window) | (seq >= incoming_seq)
        keep_incoming = ~(stored_seq >= seq).eqNullSafe(True)
        should_keep = col("tid").isNull() | when(is_new, keep_incoming).otherwise(
            keep_stored
        )
        return (
            combined.withColumn("stays", should_keep)
            .filter("stays")
            .select(*stored.columns)
        )

    latest = to_stored_posts(latest_per_id(deliveries), scope).select(
        *store.schema.names
    )
    store.merge(latest, keep_latest, moving=True)


def parse_and_quarantine_lines(
    lines: DataFrame, quarantine: Table, own_numbers: bool = False
) -> DataFrame:
    """Parse raw lines once, quarantine those with a rejection ``reason``, and return all rows."""
    is_invalid = col("reason").isNotNull()
    raw_line_if_invalid = when(is_invalid, col("raw_line"))
    parsed = checkpoint_dataframe(
        parse_lines(lines, own_numbers).withColumn("raw_line", raw_line_if_invalid)
    )
    if not parsed.filter(is_invalid).isEmpty():
        quarantine.upsert(parsed.filter(is_invalid))
    return parsed


def load_lines(
    lines: DataFrame, store: Table, quarantine: Table, scope: Scope = ROOT_SCOPE
) -> None:
    """Load raw JSON lines, quarantining those that are not valid posts instead of failing."""
    valid_statuses = parse_and_quarantine_lines(lines, quarantine).filter(
        col("reason").isNull()
    )
    upsert_posts(flatten_statuses(valid_statuses), store, scope)


def ingest_batches(
    statuses: Sequence[DataFrame],
    lines: Sequence[DataFrame],
    store: Table,
    quarantine: Table,
    scope: Scope = ROOT_SCOPE,
) -> DataFrame:
    """Upsert delivery tables and raw lines in a single merge, and return row counts per batch.

    A post's last valid line takes precedence over all of its rows in the tables. A batch is one
    poll in the tables or one file. The result gives the rows ``fetched`` per batch, broken down
    into ``quarantined``, ``superseded`` (by another delivery), ``inserted`` and ``replaced``
    (matched a stored post).
    """
    if not statuses and not lines:
        raise ValueError("there is nothing to ingest")
    sources = []
    if statuses:
        batch_labels = lit(_FROM_TABLE), format_utc_timestamp("fetched_at"), lit(True)
        sources.append(
            _flatten_with_batch_labels(union_batches(*statuses), *batch_labels)
        )
    if lines:
        batch_labels = lit(_FROM_FILE), col("file_name"), col("reason").isNull()
        sources.append(
            _flatten_with_batch_labels(
                parse_and_quarantine_lines(union_batches(*lines), quarantine),
                *batch_labels,
            )
        )
    fetched = union_batches(*sources)

    precedence = struct(col("source") == _FROM_FILE, "ingest_seq")
    candidates = fetched.filter("is_good").withColumn("precedence", precedence)
    deduplicated = checkpoint_dataframe(
        max_row_per_key(candidates, ["tid"], "precedence")
    )
    existing_ids = lookup_by_post_ids(store, deduplicated).select(
        "tid", lit(True).alias("was_stored")
    )
    upsert_posts(deduplicated, store, scope)

    fetch_counts = fetched.groupBy(_BATCH_KEY_COLUMNS).agg(
        count("*").alias("fetched"), count_if("is_good").alias("good")
    )
    upsert_counts = deduplicated.join(existing_ids, "tid", "left").groupBy(
        _BATCH_KEY_COLUMNS
    )
    upsert_counts = upsert_counts.agg(
        count("*").alias("won"), count("was_stored").alias("replaced")
    )
    return (
        fetch_counts.join(upsert_counts, _BATCH_KEY_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            *_BATCH_KEY_COLUMNS,
            "fetched",
            "fetched - good AS quarantined",
            "good - won AS superseded",
            "won - replaced AS inserted",
            "replaced",
        )
    )


def poll(
    statuses: DataFrame,
    store: Table,
    city: str = POLL_CITY,
    tags: Sequence[str] = HIRING_TAGS,
    scope: Scope = ROOT_SCOPE,
) -> PollReport:
    """Append the city's hiring posts with ids above the high-water mark (the highest stored id).

    The posts are committed atomically, so an interrupted run cannot advance the high-water mark
    past posts that it has not stored.
    """
    new_deliveries = selection.filter_since_id(
        flatten_statuses(statuses), store.read(store.last_range())
    )
    accepted = checkpoint_dataframe(
        selection.filter_hiring_posts(new_deliveries, city, tags)
    )
    report = PollReport(*accepted.agg(count("*"), count_distinct("tid")).first())
    if report.accepted:
        # Ids above the high-water mark cannot match a stored row, so an append is sufficient.
        store.append(to_stored_posts(latest_per_id(accepted), scope))
    return report


def backfill(
    statuses: DataFrame, store: Table, config: BackfillConfig, scope: Scope = ROOT_SCOPE
) -> DataFrame:
    """Upsert the latest hiring posts for each city and day, and return a per-slice report."""
    sliced = checkpoint_dataframe(assign_slices(flatten_statuses(statuses), config))
    latest = checkpoint_dataframe(get_latest_per_slice(sliced, config.limit))
    upsert_posts(latest.drop("search_city", "day", "rank"), store, scope)
    return build_slice_report(sliced, latest, config)


def _flatten_with_batch_labels(
    statuses: DataFrame, source: Column, batch: Column, is_valid: Column
) -> DataFrame:
    labels = source.alias("source"), batch.alias("batch"), is_valid.alias("is_good")
    return flatten_statuses(statuses, *labels)
