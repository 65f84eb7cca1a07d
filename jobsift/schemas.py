"""Input and output table schemas, as Spark DDL strings."""

ENTITIES_TYPE = "array<struct<name: string, type: string>>"
SCOPE = "namespace string, ancestor string"

STATUS = """
    id bigint, text string, created_at string,
    user struct<screen_name: string>,
    place struct<country: string, name: string>,
    entities struct<
        urls: array<struct<expanded_url: string>>, hashtags: array<struct<text: string>>>
"""
STATUSES = f"ingest_seq bigint, fetched_at timestamp, {STATUS}"
STATUS_LINES = "line_id bigint, file_name string, raw_line string"
QUARANTINE = f"{STATUS_LINES}, reason string"

POST_COLUMNS = (
    "tid",
    "text",
    "user_name",
    "created_at",
    "urls",
    "hashtags",
    "country",
    "city",
)
POSTS = f"""
    tid bigint, text string, user_name string, created_at timestamp,
    urls array<string>, hashtags array<string>, country string, city string,
    {SCOPE}, stored_at timestamp
"""
STORED_POSTS = f"{POSTS}, ingest_seq bigint"

# Older extraction runs stored job terms and URLs only as delimited strings.
FLAT_LISTINGS = """
    listing_id string, tid bigint, text string, job_list string, company_name string,
    location string, job_url string, posted_at timestamp, run_ts timestamp
"""
LISTINGS = f"""
    listing_id string, tid bigint, text string, job_terms array<string>, job_list string,
    company_name string, location string, job_urls array<string>, job_url string,
    posted_at timestamp, run_ts timestamp, {SCOPE}
"""
BASIC_LISTINGS = f"""
    listing_id string, tid bigint, text string, job_terms array<string>, company_name string,
    location string, job_url string, {SCOPE}
"""
REPAIRED_LISTINGS = f"{LISTINGS}, old_id string, copies bigint"
STREAM_ENRICHED_LISTINGS = """
    listing_id string, tid bigint, run_ts timestamp, answered boolean,
    company_name string, location string, extracted_company string, extracted_location string
"""
SEARCH_INDEX = f"job string, place string, position bigint, {FLAT_LISTINGS}"

REPLIES = f"tid bigint, entities {ENTITIES_TYPE}, error string"
ANNOTATIONS = f"{REPLIES}, annotated_at timestamp"
RECEIVED_REPLIES = """
    tid bigint, annotated_at timestamp,
    reply_company string, reply_location string, reply_failed boolean
"""
GAZETTEER = "name string, type string"
HASHTAG_LEXICON = "entry string"
SEARCH_REQUESTS = (
    "request_id bigint, requested_at timestamp, jobtype string, joblocation string"
)

DOCUMENTS = "doc_id bigint, text string"
LINE_RECORDS = f"record_id string, source string, text string, {SCOPE}"

WORD_COUNTS = "word string, count bigint"
WORD_TRENDS = "word string, percent double, ts timestamp"
URL_TRENDS = "url string, count bigint, ts timestamp"
PAIR_TRENDS = "w1 string, w2 string, count bigint, log_weight double, ts timestamp"
PERIOD_TRENDS = "period_end timestamp, kind string, item string, count bigint"

HOURLY_QUALITY = """
    hour_start timestamp, posts bigint, empty_tweets bigint, no_job bigint, no_url bigint
"""
SEEN_IDS = "tid bigint"
POLL_COUNTS = "fetched_at timestamp, fetched bigint, new_ids bigint, top_id bigint"
JOB_BOARD = "job string, location string, rank int, tid bigint, created_at timestamp"
MODEL_WEIGHTS = "feature bigint, label string, weight double"
DAILY_SKETCHES = "day date, fetched bigint, ids binary, authors binary"
FREQUENT_ITEMS = (
    "total bigint, slack bigint, counters array<struct<item: string, count: bigint>>"
)
