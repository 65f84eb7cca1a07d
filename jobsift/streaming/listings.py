"""Streaming jobs that keep listings up to date as posts and entity replies arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct, when
from pyspark.sql.streaming import StreamingQuery

from jobsift.functions.times import add_hours
from jobsift.operators import enrichment
from jobsift.operators.extraction import extract_by_period, extract_job_adverts
from jobsift.operators.joins import lookup_join
from jobsift.operators.ranking import max_row_per_key, top_k_per_group
from jobsift.operators.tagging import Tagger
from jobsift.plans.listings import replace_listings_for_posts
from jobsift.scope import ROOT_SCOPE, Scope
from jobsift.sources.scratch import checkpoint_dataframe, stage_to_parquet
from jobsift.sources.stores import lookup_by_post_ids
from jobsift.sources.table import Batch, Table
from jobsift.streaming.runner import StreamRun
from jobsift.vocabulary import ENRICH_LOOKBACK_HOURS, FULL_VOCABULARY, Vocabulary

_BOARD_KEY_COLUMNS = ["job", "location"]


def start_listings(
    posts: DataFrame,
    tagger: Tagger,
    final: Table,
    run: StreamRun,
    vocabulary: Vocabulary = FULL_VOCABULARY,
    scope: Scope = ROOT_SCOPE,
) -> StreamingQuery:
    """Extract, tag and enrich listings from a stream of posts.

    A listing is assigned to the run for its post's creation period, however late the post arrives.
    A redelivered post replaces its listing; within a batch, the latest ``stored_at`` is kept.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_df = checkpoint_dataframe(
            max_row_per_key(batch_df, ["tid"], "stored_at")
        )
        _reprocess_changed_posts(
            latest_df, latest_df, tagger, final, vocabulary, scope, batch
        )

    return run.start(posts, write_batch)


def follow_listings(
    store: Table,
    tagger: Tagger,
    final: Table,
    run: StreamRun,
    vocabulary: Vocabulary = FULL_VOCABULARY,
    scope: Scope = ROOT_SCOPE,
) -> StreamingQuery:
    """Maintain one enriched listing in ``final`` for each timestamped post in a post store.

    Replacing a post deletes its old listing, even if the post moves to another run or its
    timestamp becomes null.
    """

    def write_batch(changes_df: DataFrame, batch: Batch) -> None:
        changes_df = checkpoint_dataframe(changes_df)
        _reprocess_changed_posts(
            changes_df,
            changes_df.filter("sign > 0"),
            tagger,
            final,
            vocabulary,
            scope,
            batch,
        )

    return run.follow(store, final, write_batch)


def start_reply_join(
    listings: DataFrame,
    replies: DataFrame,
    final: Table,
    received: Table,
    run: StreamRun,
    wait_hours: float = ENRICH_LOOKBACK_HOURS,
) -> StreamingQuery:
    """Enrich each listing with the reply annotated within ``wait_hours`` after its run.

    Listings are written immediately, with or without a reply, and replies are kept in ``received``.
    New listings are joined to stored replies, and new replies to stored listings. There is no
    watermark, so either stream can be arbitrarily late. The latest reply in the window is used.
    """
    listings_df = listings.selectExpr(
        "listing_id",
        "tid",
        "run_ts",
        "company_name AS extracted_company",
        "location AS extracted_location",
    )
    replies_df = replies.select(
        "tid", "annotated_at", *enrichment.reply_summary_columns()
    )
    is_reply = col("reply_failed").isNotNull()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = checkpoint_dataframe(batch_df)
        received.append(batch_df.filter(is_reply), batch)
        replied_ids_df = stage_to_parquet(batch_df.filter(is_reply).select("tid"))
        existing_df = final.read(final.near(replied_ids_df)).select(listings_df.columns)
        affected_df = lookup_join(
            existing_df,
            replied_ids_df,
            ["tid"],
            spread_by="listing_id",
            how="left_semi",
        )
        pending_df = checkpoint_dataframe(
            affected_df.unionByName(
                batch_df.filter(~is_reply).select(listings_df.columns)
            )
        )
        matched_replies_df = stage_to_parquet(
            lookup_by_post_ids(received, pending_df.select("tid").distinct())
        )
        final.upsert(_enrich_with_replies(pending_df, matched_replies_df, wait_hours))

    return run.start(
        listings_df.unionByName(replies_df, allowMissingColumns=True), write_batch
    )


def start_job_board(
    posts: DataFrame,
    board: Table,
    run: StreamRun,
    k: int = 10,
    vocabulary: Vocabulary = FULL_VOCABULARY,
) -> StreamingQuery:
    """Maintain the ``k`` latest adverts for each job and location, ranked by ``created_at``."""

    def get_latest_adverts(adverts_df: DataFrame) -> DataFrame:
        return top_k_per_group(
            adverts_df, _BOARD_KEY_COLUMNS, [desc("created_at"), desc("tid")], k
        )

    def rerank(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return get_latest_adverts(target_df.unionByName(source_df).drop("rank"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        board.merge(
            get_latest_adverts(batch_df), rerank, on=_BOARD_KEY_COLUMNS, batch=batch
        )

    return run.start(
        extract_job_adverts(posts, vocabulary).select(
            *_BOARD_KEY_COLUMNS, "tid", "created_at"
        ),
        write_batch,
    )


def _reprocess_changed_posts(
    changed_posts_df: DataFrame,
    current_posts_df: DataFrame,
    tagger: Tagger,
    final: Table,
    vocabulary: Vocabulary,
    scope: Scope,
    batch: Batch,
) -> None:
    listings_df = extract_by_period(current_posts_df, vocabulary, scope)
    enriched_df = enrichment.enrich_listings(
        listings_df, stage_to_parquet(tagger.annotate(listings_df))
    )
    replace_listings_for_posts(final, changed_posts_df, enriched_df, scope, batch)


def _enrich_with_replies(
    listings: DataFrame, replies: DataFrame, wait_hours: float
) -> DataFrame:
    is_in_window = col("annotated_at").between(
        col("run_ts"), add_hours("run_ts", wait_hours)
    )
    candidates_df = lookup_join(
        listings, replies, ["tid"], spread_by="listing_id", how="left"
    ).withColumns(
        {
            "answered": is_in_window.eqNullSafe(True),
            "company_name": col("extracted_company"),
            "location": col("extracted_location"),
            **{
                name: when(is_in_window, col(name)) for name in enrichment.REPLY_COLUMNS
            },
        }
    )
    ranked_df = candidates_df.withColumn("merit", struct("answered", "annotated_at"))
    return enrichment.apply_replies(max_row_per_key(ranked_df, ["listing_id"], "merit"))
