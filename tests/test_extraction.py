"""Tests for extraction and enrichment rules, using synthetic rows and hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from jobsift import schemas
from jobsift.functions.text import words
from jobsift.functions.times import as_utc
from jobsift.operators import audits, enrichment, extraction, selection
from jobsift.scope import Scope
from jobsift.vocabulary import BASIC_VOCABULARY, FULL_VOCABULARY, Vocabulary
from tests.helpers import collect_column, to_sorted_tuples
from tests.made_up import parse_utc, frame, post, create_posts_df


def test_extracts_job_terms_and_location(spark):
    cases = [
        (
            "SALES Director, sales in oakland or Fremont",
            "",
            "SALES, Director, sales",
            "oakland",
        ),
        ("Chef in Oakland", " Seattle ", "Chef", " Seattle "),
        ("Join Presales immediately", None, "sales, media", "San Francisco"),
        ("Vice President in Berkeley", "", "", "San Francisco"),
        (
            "Vice President/DevOps in Berkley",
            "\t ",
            "Vice President/, DevOps",
            "Berkley",
        ),
        ("Dev  Ops in PaloAlto or MountainView", "", "", "MountainView"),
        ("ſales in San Jose or Palo \n Alto", "", "", "Palo \n Alto"),
        (" ", "", "", "San Francisco"),
        ("", "", "", ""),
        (None, None, "", None),
    ]
    posts_df = create_posts_df(
        spark, *(post(n, case[0], city=case[1]) for n, case in enumerate(cases))
    )
    listings_df = extraction.extract_by_period(posts_df)
    assert collect_column(listings_df, "job_list") == [case[2] for case in cases]
    assert collect_column(listings_df, "location") == [case[3] for case in cases]


def test_urls_are_lowercased_and_kept_when_text_is_null(spark):
    posts_df = create_posts_df(
        spark, post(1, None, urls=["HTTP://A.example/É", None]), post(2, urls=None)
    )
    listings_df = extraction.extract_by_period(posts_df)
    assert collect_column(listings_df, "job_urls") == [["http://a.example/é", ""], []]
    assert collect_column(listings_df, "job_url") == ["http://a.example/é, ", ""]
    assert collect_column(listings_df, "company_name") == ["", ""]


def test_custom_vocabulary(spark):
    vocabulary = Vocabulary(
        jobs=(r"(?:night )?nurse", r"m?aid"), cities=("reno",), default_location="?"
    )
    posts_df = create_posts_df(
        spark, post(1, "Night Nurse or aid in RENO"), post(2, "Chef")
    )
    listings_df = extraction.extract_by_period(posts_df, vocabulary).select(
        "job_list", "location"
    )
    assert to_sorted_tuples(listings_df) == [("", "?"), ("Night Nurse, aid", "RENO")]
    with pytest.raises(ValueError):
        Vocabulary(jobs=("",), cities=("reno",), default_location="?")


def test_flags_terms_adjacent_to_letters_or_other_terms(spark):
    matches_df = extraction.job_term_matches(
        create_posts_df(spark, post(1, "chefSales émedia2 Dev Opsx"))
    )
    assert to_sorted_tuples(matches_df.select("match_no", "job", "inside_word")) == [
        (1, "chef", True),
        (2, "sales", True),
        (3, "media", False),
        (4, "devops", True),
    ]


def test_non_ascii_characters_are_word_delimiters(spark):
    delimiters = [
        chr(code) for code in range(0x80, 0x20000) if not 0xD800 <= code < 0xE000
    ]
    posts_df = create_posts_df(spark, post(1, "It's".join(["", *delimiters, ""])))
    counts_df = posts_df.select(explode(words("text"))).groupBy("col").count()
    assert to_sorted_tuples(counts_df) == [("it's", len(delimiters) + 1)]


def test_basic_listings_use_only_post_text(spark):
    posts_df = create_posts_df(
        spark,
        post(1, "Chef, SALES sanJOSÉ http HTTPs://a b", city="Reno"),
        post(2, None),
    )
    listings_df = extraction.extract_basic_listings(posts_df)
    assert collect_column(listings_df, "job_terms") == [["SALES"], []]
    assert collect_column(listings_df, "location") == ["sanJOSÉ", "San Jose"]
    assert collect_column(listings_df, "job_url") == ["HTTPs://a", ""]


def test_quality_counters_exclude_empty_posts_from_other_counts(spark):
    texts = [None, "", " ", "chef http", "sales httpx"]
    posts_df = create_posts_df(spark, *(post(n, text) for n, text in enumerate(texts)))
    counters_df = extraction.compute_quality_counters(
        posts_df, {"basic": BASIC_VOCABULARY, "full": FULL_VOCABULARY}
    )
    assert to_sorted_tuples(counters_df) == [
        ("basic", 5, 2, 2, 2),
        ("full", 5, 2, 1, 2),
    ]


@pytest.mark.parametrize("run_time", ["2018-04-24 06:00:00", "2018-04-24 06:00:00.5"])
def test_lookback_filter_truncates_post_timestamps_to_seconds(spark, run_time):
    timestamps = [
        "2018-04-23 10:00:00",
        "2018-04-23 10:00:00.9",
        "2018-04-23 10:00:01",
        "2019-01-01",
    ]
    posts_df = create_posts_df(
        spark, *(post(n, created_at=ts) for n, ts in enumerate([*timestamps, None]))
    )
    assert collect_column(selection.filter_recent(posts_df, run_time), "tid") == [2, 3]


def test_period_end_is_inclusive_at_second_precision(spark):
    timestamps = [
        "2018-04-29 00:00:00.9",
        "2018-04-29 00:00:01",
        "1969-12-31 23:59:59.5",
    ]
    posts_df = create_posts_df(
        spark, *(post(n, created_at=ts) for n, ts in enumerate(timestamps))
    )
    run_times = collect_column(extraction.extract_by_period(posts_df), "run_ts")
    assert run_times == [
        parse_utc("2018-04-29"),
        parse_utc("2018-04-29 20:00"),
        parse_utc("1970-01-01"),
    ]


def test_run_times_are_parsed_strictly():
    assert (
        as_utc("2018-04-29 00:00:00")
        == as_utc(date(2018, 4, 29))
        == parse_utc("2018-04-29")
    )
    for invalid_time in (
        "",
        "yesterday",
        "2018-02-30 00:00:00",
        "2018-04-29 00:00:00.",
    ):
        with pytest.raises(ValueError, match="is not a time"):
            as_utc(invalid_time)


def test_listing_ids_are_unique_across_scopes_posts_and_runs(spark):
    posts_df = create_posts_df(spark, post(1), post(2))
    listing_ids = {
        listing_id
        for scope in (Scope("a", "b"), Scope("a/b", ""), Scope("a/b", None))
        for run_ts in (parse_utc("2018-04-29"), parse_utc("2018-04-29 00:00:00.000001"))
        for listing_id in collect_column(
            extraction.extract_listings(posts_df, lit(run_ts), scope=scope),
            "listing_id",
        )
    }
    assert len(listing_ids) == 12


def test_enrichment_uses_last_entity_of_successful_reply(spark):
    org, loc = "ORGANIZATION", "LOCATION"
    cases = [
        (
            [("Acme", org), ("Reno", loc), ("Zeta", org)],
            None,
            "Oakland",
            ("Zeta", "Oakland"),
        ),
        ([("Reno", loc), ("Cupertino", loc)], None, None, ("poster", "Cupertino")),
        ([("Reno", loc)], None, "", ("poster", "")),
        (
            [("Acme", org), (None, org), ("Zeta", "organization")],
            None,
            None,
            ("poster", ""),
        ),
        ([("Acme", org), ("Reno", loc)], "", None, ("poster", "")),
        (None, None, None, ("poster", "")),
    ]
    listing_rows = [
        {"tid": n, "company_name": "poster", "location": c[2]}
        for n, c in enumerate(cases)
    ]
    replies_df = frame(
        spark, schemas.REPLIES, [(n, *case[:2]) for n, case in enumerate(cases)]
    )
    enriched_df = enrichment.enrich_listings(
        frame(spark, schemas.FLAT_LISTINGS, listing_rows), replies_df
    )
    actual = zip(
        collect_column(enriched_df, "company_name"),
        collect_column(enriched_df, "location"),
    )
    assert list(actual) == [case[3] for case in cases]


def test_schedule_audit_flags_missed_late_arrivals_and_reprocessed_posts(spark):
    posts_df = create_posts_df(
        spark,
        post(1, created_at="2018-04-28 23:59", stored_at=parse_utc("2018-04-29 00:30")),
        post(
            2,
            created_at="2018-04-28 23:59",
            stored_at=parse_utc("2018-04-29 00:30:00.000001"),
        ),
        post(
            3, created_at="2018-04-29 00:00:01", stored_at=parse_utc("2018-04-29 00:10")
        ),
        post(4, created_at=None),
    )
    gaps_df = audits.find_schedule_gaps(posts_df).select("tid", "runs", "problem")
    assert to_sorted_tuples(gaps_df) == [
        (2, 0, "lost"),
        (3, 2, "repeated"),
        (4, 0, "no_time"),
    ]
