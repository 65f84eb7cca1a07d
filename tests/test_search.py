"""Test browse and search queries against hand-computed results on synthetic listings."""

import re

import pytest

from jobsift import schemas
from jobsift.plans import search_table
from jobsift.sources import stores
from tests.helpers import get_executed_plan, listed_folders, to_sorted_tuples
from tests.made_up import parse_utc, frame, make_listing

LISTINGS = [
    make_listing("a", 1, "Sales, Software Engineer", "Zed", "San Francisco"),
    make_listing("b", 2, "SOFTWAREENGINEER", None, "san\tfrancisco", "2018-04-02"),
    make_listing("c", 3, "sales, Sales", "acme", "San Jose"),
    make_listing("d", 4, None, "", "San José"),
    make_listing("e", 5, "Software Engineer", "board", None),
]
REPLIES = [
    (
        5,
        [("Zed", "ORGANIZATION"), ("SanFrancisco", "LOCATION")],
        None,
        parse_utc("2018-04-03"),
    )
]


def make_search_requests(*filters):
    return [
        (request_id, parse_utc("2018-04-05"), *fields)
        for request_id, fields in enumerate(filters)
    ]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("listings_newest_first", "bacde"),
        ("browse_listings", "eacdb"),
        ("browse_enriched", "acdeb"),
        ("search_by_job_and_location", "aeb"),
        ("search_by_location", "c"),
        ("search_by_job", "ca"),
    ],
)
def test_orders_by_code_point_with_nulls_and_ties(run_query, name, order):
    result = run_query(name, listings=LISTINGS, annotations=REPLIES)
    assert [row[:2] for row in result] == list(enumerate(order, start=1))


def test_wildcards_and_blanks_do_not_filter(run_query):
    requests = make_search_requests(
        ("ANY thing", None), (" ", "sanjose"), ("sales", "bay area"), ("Sale", "")
    )
    tables = {
        "search_requests": requests * 2,
        "listings": LISTINGS,
        "annotations": REPLIES,
    }
    assert run_query("search_listings", **tables) == [
        (0, 5, ["c", "a", "e", "d", "b"]),
        (1, 1, ["c"]),
        (2, 2, ["c", "a"]),
        (3, 0, []),
    ]
    assert run_query("unmet_searches", **tables) == [
        ("sale", "Bay Area", 1, parse_utc("2018-04-05"))
    ]


def test_first_page_is_limited_to_twenty_ids(run_query):
    listings = [make_listing(f"{n:02}", n, company=f"{n:02}") for n in range(21)]
    result = run_query(
        "search_listings",
        search_requests=make_search_requests(("Chef", None)),
        listings=listings,
    )
    assert result == [(0, 21, [f"{n:02}" for n in range(20, 0, -1)])]


def test_listing_is_counted_once_per_facet(run_query):
    assert run_query("search_facets", listings=LISTINGS[2:4]) == [
        ("Anything", "Bay Area", 2, 1),
        ("Anything", "sanjose", 1, 1),
        ("Anything", "sanjosé", 1, 0),
        ("sales", "Bay Area", 1, 1),
        ("sales", "sanjose", 1, 1),
    ]


def test_freshness_at_both_time_boundaries(run_query):
    times = [
        "03-31 23:59:59.999999",
        "04-01 00:00",
        "04-01 19:59:59.999999",
        "04-01 20:00",
    ]
    requests = [
        (request_id, parse_utc(f"2018-{time}"), None, None)
        for request_id, time in enumerate(times)
    ]
    run_ts = parse_utc("2018-04-01")
    result = run_query(
        "search_freshness", search_requests=requests, listings=LISTINGS[:1]
    )
    assert result == [
        (0, 0, 0, None),
        (1, 1, 1, run_ts),
        (2, 1, 1, run_ts),
        (3, 1, 0, run_ts),
    ]


def test_supply_and_demand_compares_search_and_listing_shares(run_query):
    requests = make_search_requests(*[("Sales", "San Jose")] * 3, ("Chef", None))
    assert run_query(
        "supply_and_demand", search_requests=requests * 2, listings=LISTINGS[2:4]
    ) == [
        ("Anything", "Bay Area", 0, 2, 0.0, 1.0, 0.0),
        ("Anything", "sanjose", 0, 1, 0.0, 0.5, 0.0),
        ("Anything", "sanjosé", 0, 1, 0.0, 0.5, 0.0),
        ("chef", "Bay Area", 1, 0, 0.25, 0.0, None),
        ("sales", "Bay Area", 0, 1, 0.0, 0.5, 0.0),
        ("sales", "sanjose", 3, 1, 0.75, 0.5, 1.5),
    ]


def test_search_prunes_job_partitions_and_pushes_down_place_filter(spark, tmp_path):
    table = stores.search_store(spark, str(tmp_path))
    for rows in ([make_listing("gone", 9, "Sales", "Old", "San Jose")], LISTINGS):
        search_table.publish_search_index(
            frame(spark, schemas.FLAT_LISTINGS, rows), table
        )

    def search_ids(*args, **kwargs):
        return "".join(
            row[1]
            for row in to_sorted_tuples(
                search_table.search_listings(table, *args, **kwargs)
            )
        )

    assert (search_ids(), search_ids(limit=2)) == ("ecadb", "ec")
    assert (
        search_ids("sales"),
        search_ids("", "SANJOSE"),
        search_ids("sales", "San José"),
    ) == ("ca", "c", "")
    with listed_folders() as get_listed_dirs:
        plan = get_executed_plan(
            search_table.lookup_listings(table, "Sales", "San Jose")
        )
    assert len(get_listed_dirs("jobs")) == 1
    assert re.search(r"PushedFilters: \[.*EqualTo\(place,sanjose\)", plan)
