"""DuckDB SQL fragments for the reference queries that the Spark queries are tested against.

They reimplement the logic independently and share no code with the Spark implementation. Helper
functions take SQL fragments and return an expression or a parenthesized subquery; upper-case
constants are reusable patterns, expressions and subqueries.
"""

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
NON_WHITESPACE_PATTERN = r"[^ \t\n\x0B\f\r]"
MICROS_PER_HOUR = 3_600_000_000
POST_COLUMNS = "tid, text, user_name, created_at, urls, hashtags, country, city"

# Stop words, excluding single letters (those are filtered by length).
_STOP_WORDS = """amp an and are as at be been but by co do for has have he her his https if in is it
    me my no not of on or rt she so than that the they this to us via was we what when who with you
    your""".split()


def pattern(phrases: str) -> str:
    """Build a case-insensitive regex without (?i), which in DuckDB also folds non-ASCII letters.

    In ``phrases``, a space matches optional whitespace and an underscore required whitespace.
    """
    separators = {" ": f"{WHITESPACE_PATTERN}?", "_": f"{WHITESPACE_PATTERN}+"}
    return "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else separators.get(c, c) for c in phrases
    )


# Job title and city patterns for the full and basic vocabularies.
JOBS = pattern(
    "sales|developer|full stack engineer|associate|teacher|chef|dev ops|marketing|recruiter|media"
    "|product manager|director|software engineer|vice president/"
)
BASIC_JOB_PATTERN = pattern("sales|developer")
CITY_PATTERN = pattern(
    "san francisco|san jose|oakland|berkley|palo_alto|mountain view|cupertino|fremont|sunnyvale"
    "|sacramento"
)
URL_PATTERN = f"{pattern('http')}{NON_WHITESPACE_PATTERN}+"


def normalize(value: str) -> str:
    """Lowercase a string and remove ASCII whitespace."""
    return f"lower(regexp_replace({value}, '{WHITESPACE_PATTERN}', '', 'g'))"


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return f"(epoch_us({timestamp}) // 1000000)"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def period_end(timestamp: str) -> str:
    """Round a timestamp up to the end of its 20-hour period."""
    return f"to_timestamp(ceil({epoch_seconds(timestamp)} / 72000) * 72000)"


def row_number(order_by: str, partition_by: str = "") -> str:
    """Build a ``row_number()`` window expression cast to a 32-bit integer."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"(row_number() OVER ({partition_clause} ORDER BY {order_by}))::INT"


def listing_key(run_ts: str) -> str:
    """Compute the root-scope listing key from ``tid`` and the run timestamp."""
    return f"""sha256('["", "root", "listings"]/' || tid || '/' || epoch_us({run_ts}))[:32]"""


def distinct_lowercase(values: str) -> str:
    """Lowercase and deduplicate a list, dropping nulls and empty strings."""
    return f"list_distinct([lower(x) FOR x IN {values} IF x <> ''])"


def tokens(value: str) -> str:
    """Split a string into lowercase alphanumeric tokens."""
    return rf"[lower(t) FOR t IN regexp_extract_all({value}, '[\p{{L}}\p{{Nd}}]+')]"


def last_entity(entity_type: str) -> str:
    """Return the name of the last entity of a type, or '' if there is none or ``error`` is set."""
    return f"""coalesce(CASE WHEN error IS NULL
        THEN ([e FOR e IN entities IF e.type = '{entity_type}'])[-1].name END, '')"""


WORDS = f"""list_distinct([lower(w) FOR w IN regexp_extract_all(text, '[A-Za-z'']+')
    IF (length(w) > 1 OR w = '''') AND NOT list_contains({_STOP_WORDS}, lower(w))])"""
URLS = "[coalesce(lower(u), '') FOR u IN coalesce(urls, [])]"
DISTINCT_JOBS = (
    f"list_distinct([{normalize('t')} FOR t IN regexp_extract_all(text, '{JOBS}')])"
)
HAS_GEOTAG = r"regexp_matches(coalesce(city, ''), '[^\t-\r\x{85}\p{Z}]')"
LOCATION = f"""CASE WHEN coalesce(text, '') = '' OR {HAS_GEOTAG} THEN city
    ELSE coalesce(nullif(regexp_extract(text, '{CITY_PATTERN}'), ''), 'San Francisco') END"""
HAS_HIRING_TAG = """list_has_any([lower(h) FOR h IN hashtags],
    ['hiring', 'resume', 'jobsearch', 'careers', 'nowhiring'])"""
IS_RECENT = f"{epoch_seconds('created_at')} > epoch(TIMESTAMP '2018-04-28 04:00:00')"
RUN_TS = "TIMESTAMPTZ '2018-04-29 00:00:00+00'"


def flattened(statuses: str) -> str:
    """Flatten nested status records into post columns."""
    return rf"""(
    SELECT ingest_seq, fetched_at, id AS tid, text, "user".screen_name AS user_name,
        CASE WHEN regexp_full_match(created_at,
                '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z][a-z] \d\d \d\d:\d\d:\d\d \+0000 \d{{4}}')
            THEN try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y') END AS created_at,
        [u.expanded_url FOR u IN entities.urls] AS urls,
        [h.text FOR h IN entities.hashtags] AS hashtags,
        if(place IS NULL, '', place.country) AS country, if(place IS NULL, '', place.name) AS city
    FROM {statuses})"""


def latest_per_id(deliveries: str) -> str:
    """Deduplicate by ``tid``, keeping the row with the highest ``ingest_seq``."""
    return f"""(SELECT {POST_COLUMNS}, ingest_seq FROM {deliveries}
    QUALIFY {row_number("ingest_seq DESC", "tid")} = 1)"""


def upserted(deliveries: str) -> str:
    """Return ``posts`` with the latest delivery of each ID upserted."""
    return f"""(FROM {latest_per_id(deliveries)} UNION ALL
    SELECT {POST_COLUMNS}, NULL FROM posts ANTI JOIN {deliveries} USING (tid))"""


def extracted(posts: str, run_ts: str = period_end("created_at")) -> str:
    """Extract listings from posts with a non-null ``created_at``."""
    return f"""(
    SELECT {listing_key(run_ts)} AS listing_id, tid, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '{JOBS}') AS job_terms,
        coalesce(array_to_string(job_terms, ', '), '') AS job_list,
        coalesce(user_name, '') AS company_name, {LOCATION} AS location, {URLS} AS job_urls,
        coalesce(array_to_string(job_urls, ', '), '') AS job_url,
        created_at AS posted_at, {run_ts} AS run_ts
    FROM {posts} WHERE created_at IS NOT NULL)"""


def enrich_listings(listings: str, replies: str) -> str:
    """Enrich each listing's company and location with the entities in its reply."""
    return f"""(
    SELECT l.* REPLACE (
        coalesce(nullif({last_entity("ORGANIZATION")}, ''), l.company_name) AS company_name,
        coalesce(l.location, {last_entity("LOCATION")}) AS location)
    FROM {listings} l LEFT JOIN {replies} r USING (tid))"""


def tag_posts(posts: str) -> str:
    """Find the leftmost-longest, non-overlapping gazetteer matches using a recursive CTE."""
    return f"""(
    WITH RECURSIVE names AS (
        SELECT {tokens("name")} AS phrase, trim(name, ' ') AS name, type
        FROM gazetteer WHERE type IN ('ORGANIZATION', 'LOCATION')
    ), places AS (
        SELECT tid, ts, unnest(ts) AS token, generate_subscripts(ts, 1) AS start
        FROM (SELECT tid, {tokens("text")} AS ts FROM {posts})
    ), longest AS MATERIALIZED (
        SELECT tid, start, start + len(phrase) AS stop, name, type
        FROM places JOIN names ON token = phrase[1]
        WHERE ts[start:start + len(phrase) - 1] = phrase
        QUALIFY {row_number("len(phrase) DESC, type, name", "tid, start")} = 1
    ), walk AS (
        SELECT DISTINCT tid, 0 AS entity_no, 0::BIGINT AS stop, '' AS name, '' AS type FROM longest
        UNION ALL
        SELECT m.tid, entity_no + 1, m.stop, m.name, m.type
        FROM walk w JOIN longest m ON m.tid = w.tid AND m.start >= w.stop
        QUALIFY {row_number("m.start", "m.tid")} = 1
    )
    SELECT tid, entity_no, name, type FROM walk WHERE entity_no > 0)"""


def tag_and_enrich(posts: str) -> str:
    """Extract listings from posts and enrich them with gazetteer matches."""
    replies = f"""(
    SELECT tid, list({{'name': name, 'type': type}} ORDER BY entity_no) AS entities, NULL AS error
    FROM {tag_posts(posts)} GROUP BY tid)"""
    return enrich_listings(extracted(posts), replies)


def word_counts(posts: str) -> str:
    """Count the posts that contain each word."""
    return f"""(SELECT word, count(*) AS count
    FROM (SELECT unnest({WORDS}) AS word FROM {posts}) GROUP BY word)"""


def url_counts(posts: str) -> str:
    """Count the occurrences of each URL."""
    return f"""(SELECT url, count(*) AS count
    FROM (SELECT unnest({URLS}) AS url FROM {posts}) GROUP BY url)"""


def pair_scores(posts: str) -> str:
    """Compute the co-occurrence count and score of each word pair."""
    return f"""(
    WITH words AS (SELECT tid, unnest({WORDS}) AS word FROM {posts}),
    counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM words)
    SELECT a.word AS w1, b.word AS w2, count(*) AS count,
        count(*) * ln((SELECT count(*) FROM {posts}) / max(greatest(a.n, b.n))) AS log_weight
    FROM counted a JOIN counted b ON a.tid = b.tid AND a.word < b.word GROUP BY w1, w2)"""


def quality(job_pattern: str) -> str:
    """Build the aggregate expressions for the data quality counters."""
    return f"""count(*) AS posts, count(*) FILTER (coalesce(text, '') = '') AS empty_tweets,
    count(*) FILTER (text <> '' AND NOT regexp_matches(text, '{job_pattern}')) AS no_job,
    count(*) FILTER (text <> '' AND NOT regexp_matches(text, '{URL_PATTERN}')) AS no_url"""


DELIVERIES = flattened("statuses")
POLLED_POSTS = f"(FROM {DELIVERIES} WHERE contains(lower(text), 'san francisco') AND {HAS_HIRING_TAG})"
RECENT_POSTS = f"(FROM posts WHERE {IS_RECENT})"
ENRICHED_LISTINGS = enrich_listings("listings", "annotations")
ADVERTS = f"""(
    SELECT unnest({DISTINCT_JOBS}) AS job, {normalize(LOCATION)} AS location, tid, user_name, created_at
    FROM posts WHERE created_at IS NOT NULL)"""
