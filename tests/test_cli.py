"""End-to-end tests that chain CLI commands through their tables, as a scheduler would."""

import shlex

import pytest

from jobsift.cli import main
from jobsift.operators.enrichment import enrich_listings
from jobsift.operators.extraction import extract_by_period
from jobsift.operators.tagging import explode_entities
from jobsift.queries import sql
from jobsift.queries.catalog import QUERIES, get_reference_sql
from jobsift.sources import stores
from jobsift.sources.dataset import load
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture
def jobsift(spark, odd_data, tmp_path, capsys):
    def run_command(command):
        main(
            shlex.split(
                command.replace("IN/", f"{odd_data}/").replace("OUT/", f"{tmp_path}/")
            )
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def check(spark, odd_data, tmp_path):
    def assert_table_matches_sql(store_factory, table_name, query):
        expected = run_sql(query, odd_data)
        actual_df = store_factory(spark, f"{tmp_path}/{table_name}").read()
        assert_same_rows(actual_df.select(*expected.column_names), expected)

    return assert_table_matches_sql


def test_batch_pipeline_from_import_to_search(jobsift, check):
    jobsift("import-posts --source IN/posts.parquet --posts OUT/posts")
    jobsift(
        "extract --posts OUT/posts --listings OUT/run --run-time '2018-04-29 00:00:00'"
    )
    check(stores.listing_store, "run", get_reference_sql("extract_listings"))

    jobsift("rebuild --posts OUT/posts --listings OUT/all --name initial")
    jobsift(
        "refresh --statuses IN/statuses.parquet --posts OUT/posts --listings OUT/all"
    )
    jobsift(
        "tag --posts OUT/posts --gazetteer IN/gazetteer.parquet --replies OUT/replies"
    )
    assert "failed" in jobsift(
        "enrich --listings OUT/all --replies OUT/replies --final OUT/final"
    )
    expected_sql = sql.tag_and_enrich(sql.upserted(sql.DELIVERIES))
    check(stores.listing_store, "final", f"FROM {expected_sql}")
    search_output = jobsift("search --listings OUT/final --job chef --location oakland")
    jobsift("publish-search --listings OUT/final --table OUT/search")
    assert (
        "Oakland"
        in search_output
        == jobsift("search --table OUT/search --job chef --location oakland")
    )


def test_ingest_commands(jobsift, check):
    statuses_arg = "--statuses IN/statuses.parquet"
    assert "accepted=" in jobsift(
        f"poll {statuses_arg} IN/statuses.parquet --posts OUT/polled"
    )
    check(stores.post_store, "polled", f"FROM {sql.latest_per_id(sql.POLLED_POSTS)}")
    date_args = "--since 2018-04-24 --until 2018-04-26"
    report = jobsift(
        f"backfill {statuses_arg} --posts OUT/old --cities Cupertino 'Palo Alto' {date_args}"
    )
    assert report.count("2018-04-25") == 2
    assert "superseded" in jobsift(
        f"ingest-batches {statuses_arg} --posts OUT/all --quarantine OUT/q"
    )
    table_args = "--posts OUT/posts --listings OUT/listings --final OUT/final"
    jobsift(f"job-board {statuses_arg} --gazetteer IN/gazetteer.parquet {table_args}")
    check(stores.listing_store, "final", get_reference_sql("statuses_to_job_board"))


def test_stream_commands(spark, jobsift, check, odd_data, tmp_path):
    load(spark, odd_data, "statuses").write.json(f"{tmp_path}/landed")
    table_args = "--posts OUT/posts --quarantine OUT/bad"
    jobsift(f"stream-ingest --files OUT/landed {table_args} --checkpoint OUT/a --once")
    check(stores.post_store, "posts", f"FROM {sql.latest_per_id(sql.POLLED_POSTS)}")
    listing_args = "--gazetteer IN/gazetteer.parquet --final OUT/final"
    jobsift(
        f"stream-listings --files OUT/posts {listing_args} --checkpoint OUT/c --once"
    )
    check(stores.listing_store, "final", get_reference_sql("statuses_to_job_board"))
    jobsift(
        "stream-trends --files IN/posts.parquet --output OUT/trends --checkpoint OUT/b --once"
    )
    check(
        stores.period_trend_store, "trends", get_reference_sql("stream_window_trends")
    )


def test_saved_tagger_finds_same_entities_in_batch_and_streaming(
    spark, jobsift, odd_data, tmp_path
):
    posts_path = "IN/posts.parquet"
    model_arg = "--model OUT/model"
    jobsift(
        f"learn-tagger --posts {posts_path} --replies IN/annotations.parquet {model_arg}"
    )
    jobsift(f"tag --posts {posts_path} {model_arg} --replies OUT/replies")
    replies_df = stores.reply_store(spark, f"{tmp_path}/replies").read()
    assert_same_rows(
        explode_entities(replies_df), QUERIES["recognize_entities"](spark, odd_data)
    )

    jobsift(
        f"stream-listings --files {posts_path} {model_arg} --final OUT/final --checkpoint OUT/a --once"
    )
    expected_df = enrich_listings(
        extract_by_period(load(spark, odd_data, "posts")), replies_df
    )
    assert_same_rows(
        stores.listing_store(spark, f"{tmp_path}/final").read(), expected_df
    )


def test_query_command_writes_result_to_new_directory(
    spark, jobsift, odd_data, tmp_path
):
    jobsift("query --name top_urls --data IN/ --output OUT/top")
    expected = run_sql(get_reference_sql("top_urls"), odd_data)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/top"), expected)


@pytest.mark.parametrize(
    "command",
    [
        "extract --posts a --listings b --run-time noon",
        "query --name nothing --data IN/",
    ],
)
def test_rejects_invalid_options(jobsift, command):
    with pytest.raises(SystemExit):
        jobsift(command)
