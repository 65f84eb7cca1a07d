"""Test reports, audits and small streams against hand-computed results on synthetic rows."""

import math
from datetime import date

import pytest

from tests.made_up import BIG_ID, parse_utc, make_listing, post, make_reply, make_status


def test_latest_post_handles_ids_beyond_double_precision(run_query):
    (latest_post,) = run_query(
        "latest_post", posts=[post(BIG_ID, "last"), post(BIG_ID - 1)]
    )
    assert latest_post[:2] == (BIG_ID, "last")


def test_new_posts_keep_last_delivery_and_stream_dedup_keeps_first(run_query):
    rows = [
        make_status(1, 1),
        make_status(2, 2, "first"),
        *[make_status(3, 2, "last")] * 2,
    ]
    (new_post,) = run_query("unseen_posts", statuses=rows, posts=[post(1)])
    assert (*new_post[:2], new_post[-1]) == (2, "last", 2)
    assert [row[-1] for row in run_query("stream_dedup", statuses=rows)] == [1, 2]


def test_landing_file_report_counts_lines_by_category(run_query):
    dated_line = '{"id": 1, "created_at": "Mon Apr 23 10:00:00 +0000 2018"}'
    lines = [
        (n, "f", line)
        for n, line in enumerate([dated_line, '{"id": 1}', " ", "{}", "{", "[]"])
    ]
    assert run_query("landing_file_report", status_lines=lines) == [
        ("f", 6, 2, 1, 1, 2, 1, 1)
    ]


def test_enrichment_report_counts_changes(run_query):
    rows = [make_listing(str(n), n, company="Acme", location=None) for n in range(4)]
    replies = [
        make_reply(0, "Nova"),
        make_reply(1, "Reno", kind="LOCATION"),
        make_reply(2, "Nova", error=""),
    ]
    result = run_query("enrichment_report", listings=rows, annotations=replies)
    assert result == [(parse_utc("2018-04-01"), 4, 1, 1, 1, 1)]


def test_gazetteer_agreement_and_candidates_from_service_annotations(run_query):
    texts = ["acme, Acme and Nova-Labs", "Acme at nova labs", "Acme Nova Labs"]
    tables = {
        "posts": [post(n, text) for n, text in enumerate(texts)],
        "annotations": [
            make_reply(0, "ACME", "Nova Labs"),
            make_reply(1, "Zed", "Labs"),
            make_reply(2, error=""),
        ],
        "gazetteer": [("Acme", "ORGANIZATION"), ("Zed", "OTHER")],
    }
    assert run_query("tagger_agreement", **tables) == [
        ("LOCATION", 0, 0, 0, None, None),
        ("ORGANIZATION", 2, 4, 1, 0.5, 0.25),
    ]
    assert run_query("gazetteer_candidates", **tables) == [
        ("labs", "ORGANIZATION", 1, 2, 1, 0.5),
        ("nova labs", "ORGANIZATION", 1, 2, 1, 0.5),
        ("zed", "ORGANIZATION", 1, 0, 0, None),
    ]


def test_top_words_per_job_are_ranked_by_tf_idf(run_query):
    rows = [
        post(n, text) for n, text in enumerate(["chef menu team", "team", "team", None])
    ]
    assert run_query("top_words_per_job", posts=rows) == [
        ("chef", 1, "chef", 1, pytest.approx(math.log(4))),
        ("chef", 2, "menu", 1, pytest.approx(math.log(4))),
        ("chef", 3, "team", 1, pytest.approx(math.log(4 / 3))),
    ]


def test_top_urls_per_day_counts_occurrences_and_distinct_authors(run_query):
    rows = [
        post(
            1, created_at="2018-04-10 23:59:59.9", urls=["B", "b", "a"], user_name="ann"
        ),
        post(2, created_at="2018-04-11", urls=["a"]),
        post(3, created_at=None, urls=["a"]),
    ]
    assert run_query("top_urls_per_day", posts=rows) == [
        (date(2018, 4, 10), 1, "b", 2, 1),
        (date(2018, 4, 10), 2, "a", 1, 1),
        (date(2018, 4, 11), 1, "a", 1, 0),
    ]


def test_rising_words_are_ranked_by_growth_over_previous_period(run_query):
    previous_period_post = post(1, "tea flat", "2018-04-28 04:00:00.9")
    rows = [previous_period_post, post(2, "tea new flat"), post(3, "tea new")]
    assert run_query("rising_words", posts=rows) == [
        (parse_utc("2018-04-29"), 1, "new", 2, 0, 3.0),
        (parse_utc("2018-04-29"), 2, "tea", 2, 1, 1.5),
    ]


def test_frequent_pairs_require_half_percent_support(run_query):
    texts = ["green tea", "tea green", "rare pair", *[None] * 397]
    result = run_query(
        "approx_frequent_pairs", posts=[post(*row) for row in enumerate(texts)]
    )
    assert result == [("green", "tea", 2)]


def test_hashtag_lexicon_matches_and_candidates(run_query):
    tables = {
        "posts": [
            post(1, "x", hashtags=["JOBS", "jobs", "Tea"]),
            post(2, hashtags=["tea", "ete"]),
        ],
        "hashtag_lexicon": [(" #Jobs ",), ("#Été",), ("#",)],
    }
    assert run_query("match_hashtag_lexicon", **tables) == [(1, "x", ["jobs"])]
    assert run_query("lexicon_candidates", **tables) == [("tea", 2, 1, 0.5)]


def test_late_post_audit_flags_only_first_deliveries_below_prior_high_water_mark(
    run_query,
):
    first_poll = [
        make_status(1, 9),
        make_status(2, 3, fetched_at=parse_utc("2018-04-29 00:01")),
    ]
    rows = [*first_poll, make_status(3, 3), make_status(4, 5)]
    assert run_query("late_post_audit", statuses=rows) == [
        (5, parse_utc("2018-04-29 00:04"), 9)
    ]


def test_reverting_to_earlier_values_creates_new_version(run_query):
    rows = [make_status(seq, 7, text) for seq, text in enumerate(["a", "a", None, "a"])]
    fetch_times = [row["fetched_at"] for row in rows]
    result = run_query("redelivery_history", statuses=rows * 2)
    assert [(*row[1:3], *row[-3:]) for row in result] == [
        (1, "a", 2, fetch_times[0], fetch_times[2]),
        (2, None, 1, fetch_times[2], fetch_times[3]),
        (3, "a", 1, fetch_times[3], None),
    ]


def test_job_board_keeps_ten_latest_posts_regardless_of_arrival_order(run_query):
    days = range(10, 22)
    rows = [
        post(n, "Chef", f"2018-04-{n}", stored_at=parse_utc(f"2018-05-{40 - n}"))
        for n in days
    ]
    result = run_query("stream_job_board", posts=rows)
    assert [row[:4] for row in result] == [
        ("chef", "sanfrancisco", r, 22 - r) for r in range(1, 11)
    ]


def test_quality_counters_group_by_arrival_hour(run_query):
    arrivals = [(None, "10:00"), (" ", "10:59:59.9"), ("sales http://x", "11:00")]
    rows = [
        post(n, text, stored_at=parse_utc(f"2018-04-10 {t}"))
        for n, (text, t) in enumerate(arrivals)
    ]
    assert run_query("stream_quality_counters", posts=rows) == [
        (parse_utc("2018-04-10 10:00"), 2, 1, 1, 1),
        (parse_utc("2018-04-10 11:00"), 1, 0, 0, 0),
    ]
