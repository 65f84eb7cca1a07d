"""Shared Spark session and dataset fixtures."""

import os

import pytest

from jobsift.queries.catalog import QUERIES
from jobsift.session import build_session, session_settings
from tests import made_up
from tests.helpers import to_sorted_tuples


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark, monkeypatch):
    """Simulate scale on tiny inputs: many partitions and blocks, hot keys, no broadcast joins."""
    monkeypatch.setattr("jobsift.operators.joins.HOT_KEY_ROWS", 3)
    monkeypatch.setattr("jobsift.operators.set_graph.BLOCK_SIZES", (10, 100))
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, spark_conf):
        yield spark


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return made_up.write_dataset(
        spark, tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return made_up.write_dataset(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run_query(spark, tmp_path_factory):
    """Run a query on the given rows, with all other tables empty, and return sorted tuples."""

    def run(name, **tables):
        data_dir = made_up.write_small_dataset(tmp_path_factory.mktemp(name), tables)
        return to_sorted_tuples(QUERIES[name](spark, data_dir))

    return run
