"""Tests for parsing statuses and upserting them into the post store, using synthetic data."""

import os
from datetime import date
from itertools import permutations

import pytest

from jobsift import schemas
from jobsift.operators.backfill import BackfillConfig
from jobsift.operators.statuses import (
    flatten_statuses,
    ingest_totals,
    parse_lines,
    union_batches,
)
from jobsift.plans import ingest
from jobsift.scope import Scope
from jobsift.sources import landing, stores
from tests.helpers import (
    assert_same_rows,
    collect_column,
    listed_folders,
    stop_before_commit,
    to_sorted_tuples,
    run_with_stage_metrics,
)
from tests.made_up import (
    BIG_ID,
    parse_utc,
    frame,
    post,
    create_posts_df,
    make_status,
    create_statuses_df,
)


@pytest.fixture
def store(spark, tmp_path):
    return stores.post_store(spark, f"{tmp_path}/posts")


def test_created_at_is_parsed_with_strict_format(spark):
    expected_timestamps = {
        "Sun Apr 25 22:38:00 +0000 2018": parse_utc("2018-04-25 22:38"),
        "Wed Feb 29 00:00:00 +0000 2018": None,
        "Wed Apr 25 24:00:00 +0000 2018": None,
        "Wed Apr 25 22:38:60 +0000 2018": None,
        "Wed apr 25 22:38:00 +0000 2018": None,
        "Wed Apr 5 22:38:00 +0000 2018": None,
        "Wed Apr 25 22:38:00 +0200 2018": None,
    }
    statuses_df = create_statuses_df(
        spark,
        *(make_status(n, n, created_at=ts) for n, ts in enumerate(expected_timestamps)),
    )
    assert collect_column(flatten_statuses(statuses_df), "created_at") == list(
        expected_timestamps.values()
    )


def test_flatten_distinguishes_missing_place_from_missing_place_fields(spark):
    statuses_df = create_statuses_df(
        spark, make_status(1, 1), make_status(2, BIG_ID, place={"name": "Oakland"})
    )
    flattened_df = flatten_statuses(statuses_df).select("tid", "country", "city")
    assert to_sorted_tuples(flattened_df) == [(1, "", ""), (BIG_ID, None, "Oakland")]


def test_parse_lines_requires_single_json_object_matching_schema(spark):
    expected_reasons = {
        ' {"more": [1], "\\u0069d": -9223372036854775808, "text": null} ': None,
        '{"id": 1, "entities": {"urls": [null, {}]}}': None,
        "\t ": "blank",
        "{}": "no_id",
        '{"user": 5}': "malformed",
        '{"id": 1},{"id": 2}': "malformed",
        '{"id": 1},{"id": 2}]}': "malformed",
        "{'id': 1}": "malformed",
        '{"id": 1, "shares": NaN}': "malformed",
        '{"id": 1e3}': "malformed",
        '{"id": 1, "place": {"name": {}}}': "malformed",
        '{"id": 1, "entities": {"hashtags": [{"text": true}]}}': "malformed",
    }
    lines_df = frame(
        spark,
        schemas.STATUS_LINES,
        [(n, "f", line) for n, line in enumerate(expected_reasons)],
    )
    assert collect_column(parse_lines(lines_df), "reason", "line_id") == list(
        expected_reasons.values()
    )


def test_load_lines_prefers_latest_file_and_is_idempotent(spark, store, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "z.jsonl").write_text(
        '{"id": 1, "text": "first"}\noops\n{"id": 2, "text": "a"}\n'
    )
    (landing_dir / "a.jsonl").write_text(
        '{"id": 1, "text": "second"}\n{"id": 1, "text": "third"}\n'
    )
    os.utime(landing_dir / "z.jsonl", (1, 1))
    quarantine = stores.quarantine_store(spark, f"{tmp_path}/quarantine")
    for _ in range(2):
        ingest.load_lines(
            landing.read_lines(spark, str(landing_dir)), store, quarantine
        )
        assert collect_column(store.read(), "text") == ["third", "a"]
        malformed_row = (
            1_000_000_001,
            f"file:{landing_dir}/z.jsonl",
            "oops",
            "malformed",
        )
        assert to_sorted_tuples(quarantine.read()) == [malformed_row]


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old")])
def test_load_lines_prefers_latest_directory_regardless_of_load_order(
    spark, store, tmp_path, order
):
    quarantine = stores.quarantine_store(spark, f"{tmp_path}/quarantine")
    file_specs = {
        "old": (parse_utc("2018-05-01"), 50),
        "new": (parse_utc("2018-05-01 00:00:01"), 1),
    }
    for name in order:
        (modified_at, line_count), path = (
            file_specs[name],
            tmp_path / name / "poll.jsonl",
        )
        path.parent.mkdir()
        path.write_text(f'{{"id": 1, "text": "{name}"}}\r\n' * line_count)
        os.utime(path, (0, modified_at.timestamp()))
        ingest.load_lines(
            landing.read_lines(spark, str(path.parent)), store, quarantine
        )
    assert to_sorted_tuples(store.read().select("text", "stored_at")) == [
        ("new", file_specs["new"][0])
    ]


def test_ingest_report_reconciles_row_counts_per_batch(spark, store, tmp_path):
    quarantine = stores.quarantine_store(spark, f"{tmp_path}/quarantine")
    ingest.import_posts(create_posts_df(spark, post(1, "stored")), store)
    status_dfs = [
        create_statuses_df(spark, *[make_status(1, 1, "polled")] * 2),
        create_statuses_df(spark, make_status(17, 2)),
    ]
    raw_lines = ['{"id": 2, "text": "early"}', "", '{"id": 2, "text": "landed"}']
    lines_df = frame(
        spark,
        schemas.STATUS_LINES,
        [(n, "f", line) for n, line in enumerate(raw_lines)],
    )
    with stop_before_commit(tmp_path / "posts"):
        ingest.ingest_batches(status_dfs, [lines_df], store, quarantine)
    assert to_sorted_tuples(
        ingest.ingest_batches(status_dfs, [lines_df], store, quarantine)
    ) == [
        ("status_lines", "f", 3, 1, 1, 1, 0),
        ("statuses", "2018-04-29 00:01:00.000000", 2, 0, 1, 0, 1),
        ("statuses", "2018-04-29 00:17:00.000000", 1, 0, 1, 0, 0),
    ]
    assert collect_column(store.read(), "text") == ["polled", "landed"]
    assert to_sorted_tuples(quarantine.read()) == [(1, "f", "", "blank")]


def test_small_batch_prunes_partitions_by_id(spark, store):
    ids_per_day = 1 << 46
    historical_posts = (
        post(day * ids_per_day, created_at=f"2018-04-{day}") for day in range(10, 22)
    )
    ingest.import_posts(create_posts_df(spark, *historical_posts), store)
    with listed_folders() as listed_partitions:
        assert (
            ingest.poll(
                create_statuses_df(spark, make_status(1, 23 * ids_per_day)), store
            ).accepted
            == 1
        )
    assert listed_partitions("day") == {"2018-04-21"}

    updates_df = create_statuses_df(
        spark,
        make_status(2, 10 * ids_per_day, day=10),
        make_status(3, 23 * ids_per_day + 1),
    )
    with listed_folders() as listed_partitions:
        ingest.upsert_posts(flatten_statuses(updates_df), store)
    assert listed_partitions("day") == {"2018-04-10", "2018-04-23"}
    assert collect_column(store.read(), "ingest_seq") == [2, *[None] * 11, 1, 3]


def test_upsert_is_independent_of_batch_order(spark, tmp_path):
    batches = (
        [make_status(1, 1, "old", day=22), make_status(4, 2, None, created_at=None)],
        [
            make_status(2, 1, "new", day=24),
            make_status(3, 2, "old"),
            make_status(2, 1, "new", day=24),
        ],
    )
    for index, order in enumerate(permutations(batches)):
        store = stores.post_store(spark, f"{tmp_path}/{index}")
        ingest.import_posts(
            create_posts_df(spark, post(1, namespace="trial"), post(3, "kept")), store
        )
        for batch in (*order, order[0]):
            ingest.upsert_posts(
                flatten_statuses(create_statuses_df(spark, *batch)), store
            )
        assert to_sorted_tuples(
            store.read().select("tid", "text", "created_at", "ingest_seq")
        ) == [
            (1, "new", parse_utc("2018-04-24 10:00"), 2),
            (2, None, None, 4),
            (3, "kept", parse_utc("2018-04-28 12:00"), None),
        ]


def test_upsert_scans_existing_rows_once_to_match_and_once_to_rewrite(spark, store):
    ingest.import_posts(create_posts_df(spark, *map(post, range(100))), store)
    updates_df = flatten_statuses(
        create_statuses_df(spark, make_status(1, 0), make_status(2, 99))
    )
    _, stages = run_with_stage_metrics(
        spark, lambda: ingest.upsert_posts(updates_df, store)
    )
    assert sum(stage.inputRecords() for stage in stages) == 2 * 100
    assert collect_column(store.read(), "ingest_seq") == [1, *[None] * 98, 2]


def test_upsert_handles_ties_nulls_and_duplicate_ids(spark, store):
    retained = [(None, 9), (None, None), (1, 5), (3, 7), (6, None), (6, None)]
    superseded = [(2, 5), (3, 1), (4, None), (4, None), (5, None)]
    applied = [(None, 1), (2, None), (4, 1), (5, None), (7, 1)]
    ignored = [(1, 5), (3, 5)]
    existing_posts = [
        post(tid, None, ingest_seq=seq) for tid, seq in retained + superseded
    ]
    store.append(frame(spark, schemas.STORED_POSTS, existing_posts))
    updates = (make_status(0, tid, ingest_seq=seq) for tid, seq in applied + ignored)
    ingest.upsert_posts(
        flatten_statuses(create_statuses_df(spark, *updates)), store, Scope("new")
    )
    expected = [(*row, "") for row in retained] + [(*row, "new") for row in applied]
    actual_df = store.read().select("tid", "ingest_seq", "namespace")
    assert_same_rows(actual_df, frame(spark, actual_df.schema.toDDL(), expected))


def test_poll_recovers_from_interruption_and_is_idempotent(spark, store, tmp_path):
    ingest.import_posts(create_posts_df(spark, post(BIG_ID)), store)
    statuses_df = create_statuses_df(
        spark,
        make_status(1, BIG_ID - 1),
        make_status(2, BIG_ID + 1),
        make_status(3, BIG_ID + 1, tags=("NowHiring",)),
        make_status(4, BIG_ID + 1, tags=("tea",)),
        make_status(5, BIG_ID + 2, "#hiring in SanFrancisco"),
    )
    with stop_before_commit(tmp_path / "posts"):
        ingest.poll(statuses_df, store)
    assert collect_column(store.read(), "tid") == [BIG_ID]
    assert ingest.poll(statuses_df, store) == (2, 1)
    assert ingest.poll(statuses_df, store) == (0, 0)
    assert collect_column(store.read(), "ingest_seq") == [None, 3]


def test_empty_store_has_no_high_water_mark(spark, store):
    statuses_df = create_statuses_df(
        spark, make_status(1, -5, "Cook in RENO", tags=("Kitchen",))
    )
    assert ingest.poll(statuses_df, store, city="Reno", tags=["KITCHEN"]) == (1, 1)


def test_backfill_keeps_latest_posts_and_reports_every_slice(spark, store):
    config = BackfillConfig(
        ("Reno", "Elko"), date(2018, 4, 23), date(2018, 4, 25), limit=2
    )
    texts = {1: "reno", 2: "Reno", 3: "Reno or Elko"}
    statuses_df = create_statuses_df(
        spark, *(make_status(n, n, text) for n, text in [*texts.items(), (2, "Reno")])
    )
    for _ in range(2):
        assert to_sorted_tuples(ingest.backfill(statuses_df, store, config)) == [
            ("Elko", date(2018, 4, 23), 1, 1, 1, 2),
            ("Elko", date(2018, 4, 24), 0, 0, 0, 2),
            ("Reno", date(2018, 4, 23), 4, 3, 2, 2),
            ("Reno", date(2018, 4, 24), 0, 0, 0, 2),
        ]
        assert collect_column(store.read(), "tid") == [2, 3]
    with pytest.raises(ValueError):
        BackfillConfig(("Reno",), date(2018, 4, 23), date(2018, 4, 23))


def test_scopes_round_trip_and_remain_isolated(spark, store):
    scope_keys = [
        ("", "root"),
        ("", "Root"),
        ("", None),
        ("", ""),
        ("a/b", "c"),
        ("a", "b/c"),
    ]
    scope_keys.append(("%=é " * 100, ".."))
    posts_df = create_posts_df(
        spark,
        *(post(n, namespace=a, ancestor=b) for n, (a, b) in enumerate(scope_keys)),
    )
    ingest.import_posts(posts_df, store)
    ingest.import_posts(posts_df, store)
    assert_same_rows(store.read().drop("ingest_seq"), posts_df)
    for tid, scope_key in enumerate(scope_keys):
        assert collect_column(stores.scan_posts(store, Scope(*scope_key)), "tid") == [
            tid
        ]


def test_files_are_sorted_by_id(spark, store):
    ingest.import_posts(create_posts_df(spark, *map(post, (5, 1, 9, 3))), store)
    (path,) = store.read().inputFiles()
    assert [row.tid for row in spark.read.parquet(path).collect()] == [1, 3, 5, 9]


def test_ingest_totals_include_duplicates_across_batches(spark):
    batch_df = flatten_statuses(
        create_statuses_df(spark, make_status(1, 7), make_status(2, 7))
    )
    totals_df = ingest_totals(union_batches(batch_df, batch_df))
    assert to_sorted_tuples(totals_df) == [("2018-04-29", 2, 4, 1), ("all", 2, 4, 1)]
