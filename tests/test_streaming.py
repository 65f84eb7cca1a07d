"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import json
from datetime import datetime
from functools import partial

import pytest

from jobsift import schemas
from jobsift.operators.audits import add_poll_progress
from jobsift.operators.selection import filter_hiring_posts
from jobsift.operators.statuses import flatten_statuses
from jobsift.operators.tagging import GazetteerTagger
from jobsift.plans.ingest import load_lines, upsert_posts
from jobsift.queries import streams
from jobsift.queries.catalog import QUERIES, get_reference_sql
from jobsift.sources import landing, stores
from jobsift.sources.dataset import load
from jobsift.streaming import counters, ingest, listings
from jobsift.streaming.replay import LineReplayFeed, replay
from jobsift.streaming.runner import StreamRun
from tests.helpers import (
    assert_same_rows,
    collect_column,
    run_sql,
    stop_before_commit,
    to_sorted_tuples,
)
from tests.made_up import parse_utc, frame, post, make_status, create_statuses_df


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, path, schema):
        path.mkdir()
        self.stream = landing.stream_parquet(spark, str(path), schema)
        self._frame = partial(frame, spark, schema)
        self._path = str(path)

    def land(self, *rows):
        self._frame(rows).write.parquet(self._path, mode="append")


class BatchReplayRun(StreamRun):
    """Write every micro-batch twice to simulate a crash just before the checkpoint commit."""

    def start(self, stream_df, write_batch, mode="append"):
        def write_twice(batch_df, batch):
            checkpointed_df = batch_df.checkpoint()
            write_batch(checkpointed_df, batch)
            write_batch(checkpointed_df, batch)

        return super().start(stream_df, write_twice, mode)


@pytest.fixture
def run(tmp_path):
    return StreamRun(f"{tmp_path}/checkpoint")


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_results_are_unaffected_by_batch_boundaries_and_replays(
    spark, odd_data, monkeypatch, name
):
    monkeypatch.setattr(streams, "replay", partial(replay, parts=3))
    monkeypatch.setattr("jobsift.streaming.replay.StreamRun", BatchReplayRun)
    assert_same_rows(
        QUERIES[name](spark, odd_data), run_sql(get_reference_sql(name), odd_data)
    )


def test_interval_triggered_ingest_keeps_latest_delivery_and_quarantines_invalid_lines(
    spark, tmp_path
):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    deliveries = [
        make_status(9, 1, "new in San Francisco"),
        make_status(2, 1),
        make_status(1, 0),
    ]
    for index, delivery in enumerate(deliveries):
        (landing_dir / f"{index}.jsonl").write_text(
            json.dumps(delivery, default=datetime.isoformat)
        )
    (landing_dir / "3.jsonl").write_text('{"id": 5, "cut\n{"removed": 5}\n')
    store = stores.post_store(spark, f"{tmp_path}/posts")
    quarantine = stores.quarantine_store(spark, f"{tmp_path}/quarantine")

    lines_df = landing.stream_lines(spark, str(landing_dir), max_files=1)
    run = StreamRun(f"{tmp_path}/checkpoint", every="100 milliseconds")
    query = ingest.start_ingest(lines_df, store, quarantine, run)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(store.read(), "ingest_seq") == [1, 9]
    assert collect_column(quarantine.read(), "reason", "line_id") == [
        "malformed",
        "no_id",
    ]


def test_streaming_ingest_matches_batch_load_without_sequence_numbers(
    spark, small_data, tmp_path
):
    lines_df = load(spark, small_data, "status_lines")
    batch_store, stream_store = (
        stores.post_store(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    batch_quarantine, stream_quarantine = (
        stores.quarantine_store(spark, f"{tmp_path}/{name}") for name in "cd"
    )
    load_lines(lines_df, batch_store, batch_quarantine)
    start_query = partial(
        ingest.start_ingest, store=stream_store, quarantine=stream_quarantine
    )
    replay(start_query, LineReplayFeed(lines_df, "line_id"))
    expected_df = filter_hiring_posts(batch_store.read()).select(*schemas.POST_COLUMNS)
    assert_same_rows(
        stream_store.read().dropna(subset="stored_at").select(expected_df.columns),
        expected_df,
    )
    assert_same_rows(
        *(
            table.read().select("raw_line", "reason")
            for table in (batch_quarantine, stream_quarantine)
        )
    )
    assert not expected_df.isEmpty()


def test_change_feed_consumers_retract_replaced_posts_regardless_of_lag(
    spark, run, tmp_path
):
    post_store = stores.post_store(spark, f"{tmp_path}/posts")
    listing_store = stores.listing_store(spark, f"{tmp_path}/final")
    trend_store = stores.period_trend_store(spark, f"{tmp_path}/counts")
    tagger = GazetteerTagger(
        frame(spark, schemas.GAZETTEER, [("Acme", "ORGANIZATION")])
    )

    def upsert_statuses(*rows):
        upsert_posts(flatten_statuses(create_statuses_df(spark, *rows)), post_store)

    def run_consumers():
        listings.follow_listings(
            post_store, tagger, listing_store, run
        ).awaitTermination()
        counters.follow_period_trends(
            post_store, trend_store, StreamRun(f"{tmp_path}/b")
        ).awaitTermination()

    run_consumers()
    upsert_statuses(
        make_status(1, 1, "tea"), make_status(2, 2, "tea"), make_status(3, 3, "tea")
    )
    run_consumers()
    upsert_statuses(make_status(4, 1, "passing", day=25))
    with stop_before_commit(tmp_path / "counts"):
        run_consumers()
    upsert_statuses(make_status(5, 1, "acme", day=27))
    upsert_statuses(
        make_status(6, 2, "undated", created_at=None), make_status(0, 3, "outdated")
    )
    run_consumers()
    earlier_ts = parse_utc("2018-04-24 00:00")
    later_ts = parse_utc("2018-04-28 04:00")
    listings_df = listing_store.read().select("tid", "company_name", "run_ts")
    assert to_sorted_tuples(listings_df) == [
        (1, "Acme", later_ts),
        (3, "poster", earlier_ts),
    ]
    assert to_sorted_tuples(trend_store.read()) == [
        (earlier_ts, "word", "tea", 1),
        (later_ts, "word", "acme", 1),
    ]


def test_redelivered_post_does_not_duplicate_listing(spark, run, tmp_path):
    source = FileStreamSource(spark, tmp_path / "landed", schemas.POSTS)
    listing_store = stores.listing_store(spark, f"{tmp_path}/final")
    tagger = GazetteerTagger(frame(spark, schemas.GAZETTEER, []))
    for day in (20, 25):
        source.land(
            post(1, "old", f"2018-04-{day}"),
            post(1, f"new {day}", f"2018-04-{day} 01:00"),
        )
        listings.start_listings(
            source.stream, tagger, listing_store, run
        ).awaitTermination()
        assert collect_column(listing_store.read(), "text") == [f"new {day}"]


def test_poll_counts_recover_from_failure_between_table_commits(spark, run, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "landed", "fetched_at timestamp, id bigint"
    )
    poll_store = stores.poll_count_store(spark, f"{tmp_path}/polls")
    seen_id_store = stores.seen_id_store(spark, f"{tmp_path}/seen")
    start_query = partial(
        ingest.start_poll_counts, source.stream, poll_store, seen_id_store, run
    )
    earlier_ts = parse_utc("2018-04-22 10:00")
    later_ts = parse_utc("2018-04-22 10:17")

    source.land((earlier_ts, 5), (earlier_ts, 5))
    with stop_before_commit(tmp_path / "seen"):
        start_query().awaitTermination()
    source.land((earlier_ts, 9), (later_ts, 5), (later_ts, 7))
    start_query().awaitTermination()
    assert to_sorted_tuples(add_poll_progress(poll_store.read())) == [
        (earlier_ts, 3, 2, 2, 9),
        (later_ts, 2, 1, 3, 9),
    ]


def test_future_dated_post_does_not_make_other_posts_late(spark, run, tmp_path):
    source = FileStreamSource(spark, tmp_path / "landed", schemas.POSTS)
    trend_store = stores.period_trend_store(spark, f"{tmp_path}/counts")
    rows = [
        post(1, "future", "2030-01-01", stored_at=parse_utc("2018-04-28")),
        post(2, "punctual", stored_at=parse_utc("2018-04-29 01:00")),
        post(3, "late", stored_at=parse_utc("2018-04-29 01:00:00.000001")),
    ]
    for row in rows:
        source.land(row)
        counters.start_period_trends(source.stream, trend_store, run).awaitTermination()
    assert collect_column(trend_store.read(), "item", "item") == ["future", "punctual"]


@pytest.mark.parametrize("replies_first", [True, False])
def test_reply_join_tolerates_either_stream_lagging_by_days(
    spark, run, tmp_path, replies_first
):
    listing_source = FileStreamSource(
        spark, tmp_path / "listings", schemas.FLAT_LISTINGS
    )
    reply_source = FileStreamSource(spark, tmp_path / "replies", schemas.ANNOTATIONS)
    enriched_store = stores.stream_enriched_listing_store(spark, f"{tmp_path}/final")
    reply_store = stores.received_reply_store(spark, f"{tmp_path}/received")
    start_query = partial(
        listings.start_reply_join,
        listing_source.stream,
        reply_source.stream,
        enriched_store,
        reply_store,
        run,
    )
    event_times = [
        ("1969-12-31", "1969-12-31 01:00"),
        ("2018-04-01", "2018-04-01 00:00"),
        ("2018-04-01", "2018-04-01 04:00"),
        ("2018-04-01", "2018-04-01 04:00:00.000001"),
        ("2018-04-09", "2018-04-08 23:59"),
    ]
    listing_rows = [
        {"listing_id": str(n), "tid": n, "run_ts": parse_utc(t)}
        for n, (t, _) in enumerate(event_times)
    ]
    reply_rows = [
        (n, [("Reno", "LOCATION")], None, parse_utc(t))
        for n, (_, t) in enumerate(event_times)
    ]
    join_sides = [(listing_source, listing_rows), (reply_source, reply_rows)]
    (leading, early_rows), (lagging, late_rows) = (
        join_sides[::-1] if replies_first else join_sides
    )
    for source, rows in [
        (leading, early_rows),
        (leading, early_rows[-1:]),
        (lagging, late_rows[-1:]),
        (lagging, late_rows),
    ]:
        source.land(*rows)
        start_query().awaitTermination()
    assert collect_column(enriched_store.read(), "answered") == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert collect_column(enriched_store.read(), "location") == [
        "Reno",
        "Reno",
        "Reno",
        "",
        "",
    ]
