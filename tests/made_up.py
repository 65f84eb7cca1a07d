"""Test data builders. All posts, names and links are synthetic; some are deliberately malformed."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobsift import schemas
from jobsift.sources.dataset import TABLE_SCHEMAS

BIG_ID = 2**53 + 1
JOB_AD_TEXT = "Chef wanted in San Francisco"


def parse_utc(timestamp):
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def frame(spark, schema, rows):
    """Create a DataFrame from dicts (missing fields become null) or complete tuples."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def _to_arrow_table(struct, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def post(tid, text=JOB_AD_TEXT, created_at="2018-04-28 12:00:00", **fields):
    created_ts = parse_utc(created_at) if isinstance(created_at, str) else created_at
    defaults = {
        "namespace": "",
        "ancestor": "root",
        "stored_at": created_ts or parse_utc("2018-04-28"),
    }
    return {"tid": tid, "text": text, "created_at": created_ts} | defaults | fields


def make_status(seq, tid, text=JOB_AD_TEXT, day=23, tags=("hiring",), **fields):
    return {
        "ingest_seq": seq,
        "fetched_at": parse_utc("2018-04-29") + timedelta(minutes=seq),
        "id": tid,
        "text": text,
        "created_at": f"Mon Apr {day} 10:00:00 +0000 2018",
        "user": {"screen_name": "poster"},
        "entities": {"urls": [], "hashtags": [{"text": tag} for tag in tags]},
    } | fields


def make_listing(
    listing_id,
    tid,
    job_list="Chef",
    company="Acme",
    location="Reno",
    run_ts="2018-04-01",
):
    job_fields = {"job_list": job_list, "company_name": company, "location": location}
    return {
        "listing_id": listing_id,
        "tid": tid,
        "run_ts": parse_utc(run_ts),
    } | job_fields


def make_reply(tid, *names, kind="ORGANIZATION", error=None):
    return tid, [(name, kind) for name in names], error, parse_utc("2018-04-28")


def create_posts_df(spark, *rows):
    return frame(spark, schemas.POSTS, rows)


def create_statuses_df(spark, *rows):
    return frame(spark, schemas.STATUSES, rows)


def write_dataset(spark, output_dir, tables):
    for name, schema in TABLE_SCHEMAS.items():
        frame(spark, schema, tables.get(name, [])).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def write_small_dataset(output_dir, tables):
    """Like ``write_dataset``, but write one Parquet file per table without running a Spark job."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = _to_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


_TEXT_FRAGMENTS = [
    *"Sales|SALESdeveloper|immediately|Dev\tOps|Dev  Ops|dev ops|chef|ſales".split("|"),
    *"Software Engineer|softwareengineer|Vice President/Chef|Vice President".split("|"),
    *"marKeting|San Francisco|san francisco|SAN\nFRANCISCO|San José|SanJOSÉ".split("|"),
    *"San Jose|Palo Alto|palo   alto|PaloAlto|Mountain View|Cupertino|Berkeley|Berkley".split(
        "|"
    ),
    *"Acme|ACME labs|Acme-Labs West|Labs West End|Café 24|@acme_hr|#hiring|RT|'|it's".split(
        "|"
    ),
    *"null|http|HTTP://a.example/1|🚀|募集|\r\n|,".split("|"),
]
_CITIES = [None, "", "", "", " ", "\t", " ", "​", " Seattle ", "San Jose", "Oakland"]
_AUTHORS = [
    None,
    "",
    " ",
    "board",
    "board",
    "board",
    "Board",
    "ann",
    "Émile",
    "￮",
    "🚀",
]
_TAGS = [
    None,
    "",
    "hiring",
    "Hiring",
    "NowHiring",
    "RESUME",
    "Jobs",
    "Été",
    "ete",
    "it's",
    "tea",
]
_LINKS = [
    None,
    "",
    "https://HOT.example/",
    "https://hot.example/",
    "https://x.example/É?a, b",
]
_ENTITY_NAMES = [None, "", "Acme", "ACME", " Acme", "Acme Labs", "San Jose", "Oakland"]
_ENTITY_TYPES = [
    "ORGANIZATION",
    "ORGANIZATION",
    "LOCATION",
    "LOCATION",
    "PERSON",
    "organization",
    None,
]
_JOB_LISTS = [
    None,
    "",
    "Sales",
    "SALES, sales",
    "Chef, , Sales",
    "Software\tEngineer",
    "Anything",
]
_LOCATIONS = [
    None,
    "",
    " ",
    "San Francisco",
    "SanFrancisco",
    "san jose",
    "San José",
    "Bay Area",
]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "Fri Feb 30 10:00:00 +0000 2018",
    "Mon Apr 23 10:00:00 +0100 2018",
    "Mon Apr 23 10:00:00 +0000 2018\n",
    "2018-04-23T10:00:00Z",
]
_MALFORMED_JSON_LINES = [
    "",
    " \t",
    "<html>busy</html>",
    '{"id": 7, "text": "cut',
    '{"id": 7} trailing',
    '[{"id": 7}]',
    "null",
    '{"id": null}',
    '{"removed": {"id": 7}}',
    '{"id": "7"}',
    '{"id": 7.0}',
    '{"id": 9223372036854775808}',
    '{"id": 7, "user": "ann"}',
    '{"id": 7, "text": 5}',
]


def generate_edge_case_tables(size=240):
    """Generate deterministic tables with boundary timestamps, nulls, blanks, duplicates and hot keys."""
    rng = random.Random(7)
    choice = rng.choice
    offset_seconds = [
        0,
        0,
        1e-6,
        -1e-6,
        0.9,
        1,
        1800,
        1800.000001,
        3600,
        3600.000001,
        30000,
        -9000,
    ]

    def random_timestamp(num_periods=8):
        period_end = parse_utc("2018-04-29") - timedelta(
            hours=20 * rng.randrange(num_periods)
        )
        return period_end + timedelta(seconds=choice(offset_seconds))

    def random_array(values, max_size=3):
        return (
            None
            if rng.random() < 0.1
            else rng.choices(values, k=rng.randint(0, max_size))
        )

    def random_text():
        return choice(
            [None, "", "  ", *[" ".join(rng.choices(_TEXT_FRAGMENTS, k=9))] * 20]
        )

    def random_skewed_id(id_offsets):
        return BIG_ID + (size if rng.random() < 0.33 else choice(id_offsets))

    def to_structs(values, field):
        return None if values is None else [{field: value} for value in values]

    def random_post(index):
        created_at = choice([None, *[random_timestamp()] * 15])
        chained_urls = [
            f"https://chain.example/{(index * 7 + step) % size}" for step in (0, 21)
        ]
        return post(
            BIG_ID + index,
            random_text(),
            created_at,
            user_name=choice(_AUTHORS),
            urls=random_array(_LINKS) if index % 3 else chained_urls,
            hashtags=(
                [f"t{index}", f"T{index + 1}"] if index < 3 else random_array(_TAGS)
            ),
            city=choice(_CITIES),
            namespace=choice(["", "", "", "default"]),
            ancestor=choice(["root"] * 6 + ["Root", None]),
            stored_at=(
                random_timestamp()
                if index % 5 == 0
                else (created_at or random_timestamp()) + timedelta(minutes=30)
            ),
        )

    def random_status(seq):
        entities = {
            "urls": to_structs(random_array(_LINKS, 1), "expanded_url"),
            "hashtags": to_structs(random_array(_TAGS, 5), "text"),
        }
        return make_status(
            seq,
            random_skewed_id(range(size - 40, size + 40)),
            choice([JOB_AD_TEXT, random_text(), random_text()]),
            fetched_at=parse_utc("2018-04-28") + timedelta(hours=3 * (seq // 11)),
            created_at=choice(
                [
                    choice(_MALFORMED_TIMESTAMPS),
                    *[f"{random_timestamp():%a %b %d %H:%M:%S +0000 %Y}"] * 5,
                ]
            ),
            user=choice([None, {"screen_name": choice(_AUTHORS)}]),
            place=choice([None, None, {"country": None, "name": choice(_CITIES)}]),
            entities=choice([None, entities, entities, entities]),
        )

    def random_listing(index):
        return {
            "listing_id": f"{choice('aAbB')}{index}",
            "tid": random_skewed_id(range(size - 30, size + 30)),
            "text": random_text(),
            "job_list": choice(_JOB_LISTS),
            "company_name": choice(_AUTHORS),
            "location": choice(_LOCATIONS),
            "job_url": choice(_LINKS),
            "run_ts": random_timestamp(3),
        }

    def random_reply(index):
        entities = random_array(
            [
                {"name": choice(_ENTITY_NAMES), "type": choice(_ENTITY_TYPES)}
                for _ in range(4)
            ]
        )
        error = choice([None] * 8 + ["", "quota"])
        return (
            BIG_ID + index,
            entities,
            error,
            random_timestamp(3) + timedelta(hours=choice([0, 4])),
        )

    statuses = [random_status(seq) for seq in range(size)]
    json_lines = [
        json.dumps(row, default=str) for row in statuses[:80]
    ] + _MALFORMED_JSON_LINES * 2
    requests = [
        (index, random_timestamp(4), choice(_JOB_LISTS), choice(_LOCATIONS))
        for index in range(size // 2)
    ]
    long_text = " ".join(f"w{a}{b}" for a in "abcdefghijklm" for b in "abcdefghijklm")
    extra_names = [
        "acme labs west",
        "Labs West End",
        "West",
        "End",
        "café 24",
        "...",
        "Palo Alto",
    ]
    retweet_texts = [
        "Nova Labs\nhires",
        "RT @ann: Nova La…",
        "RT @ann: RT @ann: Nova La…",
        "RT @Ann: …",
    ]
    retweet_chain = [
        post(BIG_ID - 9 + n, text, user_name="ann")
        for n, text in enumerate(retweet_texts)
    ]
    unknown_entities = [
        {"name": name, "type": "ORGANIZATION"} for name in ("NOVA-labs", "Nowhere")
    ]
    retweet_replies = [
        (row["tid"], unknown_entities, None, row["stored_at"]) for row in retweet_chain
    ]
    return {
        "posts": [
            *map(random_post, range(size - 1)),
            post(BIG_ID + size - 1, long_text),
            *retweet_chain,
        ],
        "statuses": statuses + statuses[::5],
        "status_lines": [
            (3 * n, f"file-{n % 3}", line) for n, line in enumerate(json_lines)
        ],
        "listings": [*map(random_listing, range(size))],
        "annotations": [random_reply(n) for n in range(size + 20) if n % 4 != 1]
        + retweet_replies,
        "search_requests": requests + requests[::4],
        "gazetteer": [
            (name, choice(_ENTITY_TYPES)) for name in (_ENTITY_NAMES + extra_names) * 3
        ],
        "hashtag_lexicon": [
            *zip(["#Jobs", " #JOBS ", "ÉTÉ", "#", "", "#t0", "##tea", "x"])
        ],
        "documents": [(index, random_text()) for index in range(40)]
        + [(40, "one\rtwo\r\none\n\n")],
    }
