"""Test helpers for comparing results, inspecting query plans and injecting job failures."""

import math
import uuid
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from jobsift.session import session_settings
from jobsift.sources.dataset import TABLE_SCHEMAS
from jobsift.sources.files import StorageDirectory


def run_sql(sql, data_dir):
    """Run a DuckDB query against a dataset and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_records(table):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps in UTC."""
    return (table.toArrow() if hasattr(table, "toArrow") else table).to_pylist()


def to_sorted_tuples(table):
    """Return the rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in to_records(table)), key=_sort_key)


def assert_same_rows(actual, expected):
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )


def collect_column(df, column, order_by="tid"):
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return [row[column] for row in to_records(df.orderBy(order_by))]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    long_metadata = session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    with long_metadata, redirect_stdout(StringIO()) as output:
        df.collect()
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


@contextmanager
def listed_folders():
    """Yield a function that returns a partition column's values across all paths Spark loaded."""
    original_load = DataFrameReader.load
    partitions = set()

    def load_and_record(reader, paths=None, *args, **options):
        partitions.update(
            part for path in paths for part in path.split("/") if "=" in part
        )
        return original_load(reader, paths, *args, **options)

    with patch.object(DataFrameReader, "load", load_and_record):
        yield lambda name: {
            part.split("=")[1] for part in partitions if part.startswith(f"{name}=")
        }


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(path, after=0):
    """Allow ``after`` commits to the table at ``path``, then fail between write and commit."""
    original_publish = StorageDirectory.publish_text
    commit_counter = count()

    def publish_or_fail(directory, name, content):
        if directory.path.endswith(str(path)) and next(commit_counter) >= after:
            raise Stopped
        original_publish(directory, name, content)

    with patch.object(StorageDirectory, "publish_text", publish_or_fail):
        with pytest.raises((Stopped, StreamingQueryException)) as exc_info:
            yield
    assert exc_info.type is Stopped or "Stopped" in str(exc_info.value)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row):
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.6g}")
        return repr(value) if isinstance(value, list | dict) else value

    return [(value is not None, normalize(value)) for value in row]


def run_with_shuffle_count(spark, query_fn):
    """Return the sorted rows of ``query_fn`` and the total shuffle records its jobs wrote."""
    rows, stages = run_with_stage_metrics(spark, lambda: to_sorted_tuples(query_fn()))
    return rows, sum(stage.shuffleWriteRecords() for stage in stages)


def run_with_stage_metrics(spark, action):
    """Return the result of ``action`` and the metrics for each stage of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return result, [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
