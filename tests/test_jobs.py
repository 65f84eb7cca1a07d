"""Tests for batch job reruns, failure recovery and incremental updates, using synthetic posts."""

import pytest
from pyspark.sql.functions import col, count, count_distinct

from jobsift import schemas
from jobsift.operators.extraction import extract_by_period
from jobsift.operators.statuses import flatten_statuses, latest_per_id
from jobsift.operators.tagging import GazetteerTagger
from jobsift.operators.trends import word_counts as count_words
from jobsift.plans import listings as jobs
from jobsift.plans import word_counts
from jobsift.plans.ingest import import_posts
from jobsift.plans.job_board import publish_job_board
from jobsift.plans.trends import publish_trends
from jobsift.scope import ROOT_SCOPE, Scope
from jobsift.session import session_settings
from jobsift.sources import stores
from jobsift.sources.export import TextExport
from jobsift.sources.table import Batch
from tests.helpers import (
    assert_same_rows,
    collect_column,
    listed_folders,
    stop_before_commit,
    to_sorted_tuples,
    run_with_stage_metrics,
)
from tests.made_up import (
    parse_utc,
    frame,
    post,
    create_posts_df,
    make_status,
    create_statuses_df,
)

RUN_TS = "2018-04-29 00:00:00"
EARLIER_RUN_TS = "2018-04-28 23:00:00.25"


@pytest.fixture
def table(spark, tmp_path):
    return stores.listing_store(spark, f"{tmp_path}/listings")


def create_daily_posts(spark, text):
    return create_posts_df(
        spark, *(post(day, text, f"2018-04-{day} 12:00") for day in range(20, 24))
    )


def test_rerun_overwrites_only_its_own_listings(spark, table):
    posts_df = create_posts_df(spark, post(1), post(2))
    first_run_df = jobs.run_scheduled_extraction(posts_df, table, RUN_TS)
    jobs.run_scheduled_extraction(posts_df, table, EARLIER_RUN_TS)
    jobs.run_scheduled_extraction(posts_df, table, RUN_TS, scope=Scope("trial"))
    rerun_df = jobs.run_scheduled_extraction(
        create_posts_df(spark, post(1)), table, RUN_TS
    )
    assert (
        collect_column(rerun_df, "listing_id")
        == collect_column(first_run_df, "listing_id")[:1]
    )
    assert table.read().count() == 5


def test_invalid_run_timestamp_raises_without_writing(spark, table):
    with pytest.raises(ValueError):
        jobs.run_scheduled_extraction(
            create_posts_df(spark, post(1)), table, "29 April"
        )
    assert not table.exists()


def test_basic_extraction_counters_match_written_rows(spark, tmp_path):
    table = stores.basic_listing_store(spark, f"{tmp_path}/basic")
    posts_df = create_posts_df(
        spark, post(1, ""), post(2, "sales"), post(3, "", ancestor=None)
    )
    for _ in range(2):
        counters = jobs.run_basic_extraction(posts_df, table)
        assert counters == {"posts": 2, "empty_tweets": 1, "no_job": 0, "no_url": 1}
    jobs.run_basic_extraction(posts_df, table, Scope(ancestor=None))
    assert collect_column(table.read(), "ancestor") == ["root", "root", None]
    empty_df = stores.post_store(spark, f"{tmp_path}/no-posts").read()
    assert jobs.run_basic_extraction(empty_df, table)["posts"] == 0


def test_interrupted_rebuild_keeps_committed_runs(spark, table, tmp_path):
    with stop_before_commit(tmp_path / "listings", after=1):
        jobs.rebuild(
            create_daily_posts(spark, "before"), table, "outage", runs_per_step=2
        )
    jobs.rebuild(create_daily_posts(spark, "after"), table, "outage", runs_per_step=2)
    assert collect_column(table.read(), "text") == [
        "before",
        "before",
        "after",
        "after",
    ]

    second_run_ts = collect_column(table.read(), "run_ts")[1]
    jobs.rebuild_runs(
        create_daily_posts(spark, "one run"), table, second_run_ts, second_run_ts
    )
    assert collect_column(table.read(), "text") == [
        "before",
        "one run",
        "after",
        "after",
    ]

    jobs.rebuild(create_daily_posts(spark, "anew"), table, "new vocabulary")
    assert collect_column(table.read(), "text") == ["anew"] * 4


@pytest.mark.parametrize("runs_per_step", [1, 32])
def test_rebuild_preserves_unrelated_runs(spark, table, runs_per_step):
    for run_ts in ("2018-04-22 08:00:00", "2018-04-20 15:59:59"):
        jobs.run_scheduled_extraction(
            create_posts_df(spark, post(9, "other")), table, run_ts
        )
    boundary_posts_df = create_posts_df(
        spark, post(1, "first", "2018-04-20 12:00"), post(2, "last", "2018-04-25")
    )
    jobs.rebuild(boundary_posts_df, table, "gaps", runs_per_step=runs_per_step)
    assert collect_column(table.read(), "text") == ["first", "last", "other", "other"]


def test_rebuild_runs_prunes_day_partitions(spark, table, tmp_path):
    store = stores.post_store(spark, f"{tmp_path}/posts")
    import_posts(create_daily_posts(spark, "stored"), store)
    with listed_folders() as listed_partitions:
        jobs.rebuild_runs(store, table, "2018-04-21 12:00:00", "2018-04-21 12:00:00")
    assert listed_partitions("day") == {"2018-04-20", "2018-04-21"}
    assert collect_column(table.read(), "tid") == [21]


def test_rebuild_handles_sentinel_dates(spark, table):
    timestamps = ["0001-01-01", "2018-04-20", "9999-12-31 23:59:59"]
    posts_df = create_posts_df(
        spark, *(post(n, created_at=ts) for n, ts in enumerate(timestamps))
    )
    for name, runs_per_step in (("first", 32), ("second", 32), ("day by day", 1)):
        jobs.rebuild(posts_df, table, name, runs_per_step=runs_per_step)
        assert to_sorted_tuples(table.read().select("tid")) == [(0,), (1,), (2,)]


def test_incremental_refresh_matches_full_rebuild(spark, table):
    unchanged_post = post(0)
    jobs.rebuild(
        create_posts_df(spark, unchanged_post, *map(post, range(1, 5))),
        table,
        "initial",
    )
    updates = [post(1), post(2, "Sales"), post(3, created_at="2018-04-01"), post(5)]
    updates.append(post(4, created_at=None))
    changes_df = jobs.refresh(create_posts_df(spark, *updates), table).select(
        "tid", "change"
    )
    assert to_sorted_tuples(changes_df) == [
        (2, "update"),
        (3, "update"),
        (4, "delete"),
        (5, "insert"),
    ]
    assert jobs.refresh(create_posts_df(spark, *updates), table).isEmpty()
    assert_same_rows(
        table.read(),
        extract_by_period(create_posts_df(spark, unchanged_post, *updates)),
    )


def test_rebuild_does_not_shuffle_listing_keys(spark, table):
    posts_df = create_posts_df(spark, *map(post, range(2_000)))
    _, stages = run_with_stage_metrics(
        spark, lambda: jobs.rebuild(posts_df, table, "initial")
    )
    key_bytes = sum(map(len, collect_column(table.read(), "listing_id")))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < key_bytes
    assert_same_rows(table.read(), extract_by_period(posts_df))


def test_refresh_avoids_redundant_shuffles(cluster_like, table):
    existing_posts = list(map(post, range(1_000)))
    new_posts = list(map(post, range(1_000, 1_100)))
    jobs.rebuild(create_posts_df(cluster_like, *existing_posts), table, "initial")
    updates_df = create_posts_df(cluster_like, post(0, "Sales"), *new_posts)
    latest_df = latest_per_id(updates_df.withColumn("ingest_seq", col("tid")))
    _, stages = run_with_stage_metrics(
        cluster_like, lambda: jobs.refresh(latest_df, table)
    )
    # Existing rows shuffle to be compared and rewritten; new rows twice as IDs, then as posts and listings.
    expected_shuffle_records = 2 * len(existing_posts) + 4 * len(new_posts)
    assert sum(
        stage.shuffleWriteRecords() for stage in stages
    ) < expected_shuffle_records + len(new_posts)
    all_posts_df = create_posts_df(cluster_like, *existing_posts[1:]).union(updates_df)
    assert_same_rows(table.read(), extract_by_period(all_posts_df))


@pytest.mark.parametrize("task_bytes", ["4k", "64m"])
def test_replace_listings_preserves_null_ids_unmatched_duplicates_and_other_scopes(
    spark, table, task_bytes
):
    def make_row(tid, listing_id="old", namespace=""):
        scope = {"namespace": namespace, "ancestor": "root"}
        return {
            "listing_id": listing_id,
            "tid": tid,
            "run_ts": parse_utc(RUN_TS),
        } | scope

    retained_rows = [
        make_row(None),
        make_row(2),
        make_row(2),
        make_row(1, namespace="trial"),
        make_row(1, namespace=None),
    ]
    table.append(
        frame(
            spark,
            schemas.LISTINGS,
            [*retained_rows, make_row(1), make_row(1), make_row(3)],
        )
    )
    ids_df = frame(spark, "tid bigint", zip([1, 1, 3, 4, None]))
    new_rows = [make_row(1, "new"), make_row(4, "new")]
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes}
    ):
        for _ in range(2):
            jobs.replace_listings_for_posts(
                table, ids_df, frame(spark, schemas.LISTINGS, new_rows), ROOT_SCOPE
            )
            assert_same_rows(
                table.read(), frame(spark, schemas.LISTINGS, retained_rows + new_rows)
            )


def test_repair_legacy_listings_is_idempotent(spark, tmp_path):
    duplicate_rows = [
        {
            "listing_id": listing_id,
            "tid": 1,
            "run_ts": parse_utc(RUN_TS),
            "job_list": job_list,
        }
        for listing_id, job_list in (("b", "Chef"), ("B", "Sales, , Sales"))
    ]
    table = stores.repaired_listing_store(spark, f"{tmp_path}/repaired")
    for _ in range(2):
        jobs.repair_legacy_listings(
            frame(spark, schemas.FLAT_LISTINGS, duplicate_rows), table
        )
        repaired_df = table.read().select("old_id", "copies", "job_terms", "job_urls")
        assert to_sorted_tuples(repaired_df) == [("B", 2, ["Sales", "", "Sales"], [])]


def test_enrich_after_refresh_matches_full_rebuild(spark, table, tmp_path):
    enriched_table = stores.listing_store(spark, f"{tmp_path}/f")
    replies_df = frame(spark, schemas.REPLIES, [])
    jobs.rebuild(create_posts_df(spark, post(1), post(2)), table, "initial")
    for scope in (ROOT_SCOPE, Scope("trial")):
        jobs.enrich(table.read(), replies_df, enriched_table, scope)
    updates_df = create_posts_df(
        spark, post(1, created_at="2018-04-01"), post(2, created_at=None)
    )
    jobs.refresh(updates_df, table)
    assert jobs.enrich(table.read(), replies_df, enriched_table)["listings"] == 1
    assert_same_rows(
        enriched_table.read(stores.scope_filter(ROOT_SCOPE)),
        extract_by_period(updates_df),
    )
    assert enriched_table.read().count() == 3


def test_enrich_recent_preserves_older_rows(spark, table):
    listings_df = extract_by_period(
        create_posts_df(spark, post(1, created_at="2018-04-20"), post(2), post(3))
    )

    def create_replies_df(company):
        rows = [
            (tid, [(company, "ORGANIZATION")], "quota" if tid == 3 else None)
            for tid in (1, 2, 3)
        ]
        return frame(spark, schemas.REPLIES, rows)

    report = jobs.enrich(listings_df, create_replies_df("Old"), table)
    assert (report["listings"], report["failed"], report["company_changed"]) == (
        3,
        1,
        2,
    )
    for _ in range(2):
        jobs.enrich_recent(
            listings_df, create_replies_df("New"), table, now="2018-04-29 04:00:00"
        )
        assert collect_column(table.read(), "company_name") == ["Old", "New", ""]


@pytest.mark.parametrize("stage", ["posts", "listings", "final"])
def test_pipeline_resumes_after_interruption_at_any_stage(
    spark, table, tmp_path, stage
):
    enriched_table = stores.listing_store(spark, f"{tmp_path}/final")
    tables = stores.post_store(spark, f"{tmp_path}/posts"), table, enriched_table
    tagger = GazetteerTagger(
        frame(spark, schemas.GAZETTEER, [("Acme", "ORGANIZATION")])
    )
    publish_job_board(
        create_statuses_df(spark, *(make_status(n, n) for n in (1, 2, 3))),
        tagger,
        *tables,
    )

    updates_df = create_statuses_df(
        spark,
        make_status(4, 2, "ACME San Francisco", 27),
        make_status(5, 3, created_at=None),
    )
    with stop_before_commit(tmp_path / stage):
        publish_job_board(updates_df, tagger, *tables)
    publish_job_board(updates_df, tagger, *tables)
    assert to_sorted_tuples(enriched_table.read().select("tid", "company_name")) == [
        (1, "poster"),
        (2, "Acme"),
    ]


def test_republishing_trends_overwrites_only_that_run(spark, tmp_path):
    tables = stores.trend_tables(spark, str(tmp_path))
    initial_df = create_posts_df(spark, post(1, "green tea", urls=["A"]))
    for posts_df, run_ts in (
        (initial_df, EARLIER_RUN_TS),
        (initial_df, RUN_TS),
        (create_posts_df(spark, post(1, "cocoa")), RUN_TS),
    ):
        publish_trends(posts_df, tables, run_ts, k=1)
    assert to_sorted_tuples(tables.words.read()) == [
        ("cocoa", 1.0, parse_utc(RUN_TS)),
        ("green", 1.0, parse_utc(EARLIER_RUN_TS)),
    ]
    assert to_sorted_tuples(tables.urls.read()) == [("a", 1, parse_utc(EARLIER_RUN_TS))]
    assert to_sorted_tuples(tables.pairs.read()) == [
        ("green", "tea", 1, 0.0, parse_utc(EARLIER_RUN_TS))
    ]


def test_readers_see_only_latest_export_with_requested_shard_count(spark, tmp_path):
    export = TextExport(spark, str(tmp_path))
    posts_df = create_posts_df(
        spark, post(1, "null ' NULL"), post(2, "null"), post(3, "tea", ancestor="other")
    )
    for shards in (5, 1, 0):
        word_counts.export_word_counts(posts_df, export, shards=shards)
        assert to_sorted_tuples(word_counts.read_export(export)) == [
            ("'", 1),
            ("null", 2),
        ]
        raw_df = spark.read.text(str(tmp_path)).select("value")
        assert to_sorted_tuples(raw_df.filter("value NOT LIKE '#%'")) == [
            ("'\t1",),
            ("null\t2",),
        ]
        assert len(raw_df.inputFiles()) == max(shards, 1)


def test_import_lines_keeps_duplicate_lines_and_is_idempotent(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes(b"tea\r\ntea\rgreen tea\n\n")
    lines_table = stores.line_store(spark, f"{tmp_path}/records")
    for _ in range(2):
        word_counts.import_lines(f"{tmp_path}/lines.txt", lines_table)
    lines_df = lines_table.read(stores.scope_filter(ROOT_SCOPE))
    assert to_sorted_tuples(lines_df.agg(count("*"), count_distinct("record_id"))) == [
        (4, 4)
    ]
    assert to_sorted_tuples(count_words(lines_df)) == [("green", 1), ("tea", 3)]


def test_update_word_counts_retracts_replaced_text_exactly_once(spark, tmp_path):
    existing_df = create_posts_df(spark, post(1, "green tea"), post(2, "tea"))
    counts_table = stores.word_count_store(spark, str(tmp_path))
    counts_table.overwrite(count_words(existing_df))
    updates_df = flatten_statuses(
        create_statuses_df(
            spark, make_status(1, 1, None), make_status(2, 3, "tea cake")
        )
    )
    for _ in range(2):
        word_counts.update_word_counts(
            counts_table, existing_df, updates_df, Batch("polls", 1)
        )
        assert to_sorted_tuples(counts_table.read()) == [("cake", 1), ("tea", 2)]
