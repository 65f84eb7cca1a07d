"""Tests for job market queries against hand-computed results, using synthetic posts and companies."""

from datetime import date

from tests.made_up import parse_utc, make_listing, post, make_reply


def test_rolling_weekly_demand_includes_six_preceding_days(run_query):
    posts = [
        post(n, "Chef, CHEF", f"2018-04-{day}", city="San Jose", user_name=author)
        for n, (day, author) in enumerate(
            [(10, "ann"), (10, "ann"), (16, None), (17, "bo")]
        )
    ]
    assert run_query("job_demand_daily", posts=posts) == [
        ("chef", "sanjose", date(2018, 4, 10), 2, 1, 2),
        ("chef", "sanjose", date(2018, 4, 16), 1, 0, 3),
        ("chef", "sanjose", date(2018, 4, 17), 1, 1, 2),
    ]


def test_ranks_companies_by_distinct_job_posts(run_query):
    post_companies = [
        (1, "A"),
        (1, "A"),
        (1, "A"),
        (2, "B"),
        (3, "B"),
        (4, "C"),
        (5, ""),
    ]
    listings = [
        make_listing(str(n), tid, company=name)
        for n, (tid, name) in enumerate(post_companies)
    ]
    assert run_query(
        "top_companies_per_location",
        listings=[*listings, make_listing("x", 6, "", "C")],
    ) == [
        ("reno", 1, "B", 2, 0.5),
        ("reno", 2, "A", 1, 0.25),
        ("reno", 3, "C", 1, 0.25),
    ]


def test_infers_author_company_from_most_mentioned_organization(run_query):
    posts = [post(n, user_name="board") for n in range(4)] + [
        post(4, user_name="quiet"),
        post(5),
    ]
    replies = [
        make_reply(0, "B"),
        make_reply(1, "B", "A"),
        make_reply(2, "B", error=""),
        make_reply(5, "C"),
    ]
    assert run_query("author_companies", posts=posts, annotations=replies) == [
        ("board", 4, 2, 2, "A", 0.5),
        ("quiet", 1, 0, 0, None, None),
    ]


def test_campaign_session_splits_only_when_gap_exceeds_twenty_hours(run_query):
    timestamps = [
        parse_utc("2018-04-10"),
        parse_utc("2018-04-10 20:00"),
        parse_utc("2018-04-11 16:00:00.000001"),
    ]
    posts = [
        post(n, created_at=ts, urls=["U", "u"], user_name="ann")
        for n, ts in enumerate(timestamps)
    ]
    assert run_query("link_campaigns", posts=posts) == [
        ("u", timestamps[0], timestamps[1], 2, 1),
        ("u", timestamps[2], timestamps[2], 1, 1),
    ]


def test_groups_posts_transitively_by_shared_links(run_query):
    urls_per_post = [["a"], ["A", "b"], ["b"], [""], ["", None]]
    groups = run_query(
        "advert_groups",
        posts=[post(n, urls=urls) for n, urls in enumerate(urls_per_post)],
    )
    assert groups == [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1)]


def test_resolves_name_variants_and_accounts_to_canonical_company(run_query):
    mentions = [
        *[("acme_hr", "Acme Labs")] * 2,
        ("acme_hr", "ACME-labs"),
        ("acme_hr", None),
        *[("board", "Acme"), ("board", "Nova"), ("board", "Nova Foods")],
        *[("board", "Nova Bank")] * 3,
        ("!", "?"),
    ]
    listings = [
        make_listing(f"{prefix}{n}", n, company=mentions[n][0])
        for n in range(11)
        for prefix in "ab"
    ]
    replies = [make_reply(n, alias) for n, (_, alias) in enumerate(mentions)]
    assert run_query("company_aliases", listings=listings, annotations=replies) == [
        ("!", "!", 0),
        ("?", "?", 1),
        ("ACME-labs", "Acme Labs", 5),
        ("Acme", "Acme Labs", 5),
        ("Acme Labs", "Acme Labs", 5),
        ("Nova", "Nova", 1),
        ("Nova Bank", "Nova Bank", 3),
        ("Nova Foods", "Nova Foods", 1),
        ("acme_hr", "Acme Labs", 5),
        ("board", "board", 0),
    ]


def test_resolves_reposts_to_latest_preceding_match_and_original_post(run_query):
    author_texts = [
        ("ann", "Chef\nwanted"),
        ("ann", "Chef\nwanted"),
        ("bo", "RT @ann: Chef\nwanted"),
        ("cy", "RT @bo: RT @ann: Ch…"),
        ("di", "RT @cy: RT…"),
        ("di", "RT @Ann: Chef\nwanted"),
        ("di", "RT @ann: Chef"),
        ("ann", "Chef\nwanted"),
    ]
    posts = [
        post(n, text, user_name=author) for n, (author, text) in enumerate(author_texts)
    ]
    assert run_query("trace_reposts", posts=posts) == [
        (2, 1, 1, "ann", 1),
        (3, 2, 1, "ann", 2),
        (4, 3, 1, "ann", 3),
        (5, None, None, None, 0),
        (6, None, None, None, 0),
    ]
