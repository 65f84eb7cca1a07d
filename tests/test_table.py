"""Test that table writes are atomic, rewrite minimal data and never modify existing files."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from jobsift.session import session_settings
from jobsift.sources.scratch import IterationStager, get_scratch_dir
from jobsift.sources.table import Batch, CountTable, Table
from tests.helpers import stop_before_commit, to_sorted_tuples
from tests.made_up import frame

SCHEMA = "shelf string, word string, count bigint"
INITIAL_ROWS = [("a", "x", 1), ("a", "y", 2), ("b", "z", 3)]


@pytest.fixture
def path(tmp_path):
    return tmp_path / "odd name=100%"


@pytest.fixture
def table(spark, path):
    table = Table(spark, str(path), SCHEMA, ["shelf", "word"], {"part": col("shelf")})
    table.append(frame(spark, SCHEMA, INITIAL_ROWS))
    return table


def test_missing_table_reads_as_empty(spark, path):
    table = Table(spark, str(path), SCHEMA)
    assert not table.exists()
    assert table.read().collect() == []
    assert table.read().columns == ["shelf", "word", "count"]


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="must not contain"):
        Table(spark, f"{tmp_path}/posts[1]", SCHEMA)


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, table):
    snapshot_df = table.read()
    table.upsert(frame(spark, SCHEMA, [("a", "x", 10), ("b", "new", 4)]))
    assert to_sorted_tuples(table.read()) == [
        ("a", "x", 10),
        ("a", "y", 2),
        ("b", "new", 4),
        ("b", "z", 3),
    ]
    (unchanged_file,) = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert "part=b" in unchanged_file
    assert to_sorted_tuples(snapshot_df) == INITIAL_ROWS


def test_upsert_preserves_unaffected_files_in_same_partition(spark, table):
    rows = [("a", word, 1) for word in "uvw"]
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        table.overwrite(frame(spark, SCHEMA, rows))
    files_before = set(table.read().inputFiles())
    table.upsert(frame(spark, SCHEMA, [("a", "w", 2)]))
    assert to_sorted_tuples(table.read()) == [*rows[:2], ("a", "w", 2)]
    assert len(files_before & set(table.read().inputFiles())) == 2
    table.overwrite(frame(spark, SCHEMA, INITIAL_ROWS))
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS


def test_failed_write_leaves_table_unchanged(spark, table, path):
    with stop_before_commit(path):
        table.overwrite(frame(spark, SCHEMA, [("c", "lost", 1)]))
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS
    assert [file.split("/")[-2] for file in table.unused_files()] == ["part=c"]


def test_overwrite_does_not_delete_files(spark, table, path):
    (path / "notes.txt").write_text("not part of the table")
    files_before = set(Path(path).rglob("*"))
    table.overwrite(frame(spark, SCHEMA, []))
    assert table.read().collect() == []
    assert files_before <= set(Path(path).rglob("*"))


def test_replace_keeps_rows_where_condition_is_null(spark, table):
    table.upsert(frame(spark, SCHEMA, [("a", "y", None)]))
    table.replace(frame(spark, SCHEMA, []), col("count") > 0)
    assert to_sorted_tuples(table.read()) == [("a", "y", None)]


@pytest.mark.parametrize("writes_before_folding", [1, 24])
def test_add_counts_is_idempotent_and_drops_zero_counts(
    spark, table, path, monkeypatch, writes_before_folding
):
    monkeypatch.setattr(
        "jobsift.sources.table._WRITES_BEFORE_FOLDING", writes_before_folding
    )
    initial_files = set(table.read().inputFiles())
    table = CountTable(spark, str(path), SCHEMA, table.key, {"part": col("shelf")})
    deltas_df = frame(spark, SCHEMA, [("a", "x", -1), ("b", "z", 2)])
    for batch_id in (4, 4, 3):
        table.add_counts(deltas_df, Batch("writer", batch_id))
    assert to_sorted_tuples(table.read()) == [("a", "y", 2), ("b", "z", 5)]
    table.add_counts(deltas_df.filter("count > 0"), Batch("another writer", 0))
    assert to_sorted_tuples(table.read()) == [("a", "y", 2), ("b", "z", 7)]
    assert (initial_files <= set(table.read().inputFiles())) == (
        writes_before_folding > 1
    )


def test_change_feed_excludes_rewritten_but_unchanged_rows(spark, table):
    table.upsert(frame(spark, SCHEMA, [("a", "x", 10), ("c", "new", 1)]))
    table.upsert(frame(spark, SCHEMA, [("a", "x", 20)]))
    table.compact()
    assert to_sorted_tuples(table.changes(0, 1)) == [(*row, 1) for row in INITIAL_ROWS]
    assert to_sorted_tuples(table.changes(1, 3)) == [
        ("a", "x", 1, -1),
        ("a", "x", 20, 1),
        ("c", "new", 1, 1),
    ]
    assert not any("part=b" in file for file in table.changes(1, 3).inputFiles())
    assert to_sorted_tuples(table.changes(3, 4)) == []


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    def merge_with_concurrent_append(existing_df, incoming_df):
        table.append(frame(spark, SCHEMA, [("c", "first", 1)]))
        return incoming_df

    with pytest.raises(FileExistsError):
        table.merge(
            frame(spark, SCHEMA, [("c", "second", 1)]), merge_with_concurrent_append
        )
    assert to_sorted_tuples(table.read()) == [*INITIAL_ROWS, ("c", "first", 1)]


def test_compaction_preserves_rows(spark, table):
    table.append(frame(spark, SCHEMA, [("b", "zz", 1)]))
    table.compact()
    assert to_sorted_tuples(table.read()) == [*INITIAL_ROWS, ("b", "zz", 1)]
    assert len(table.read().inputFiles()) == 2


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="count must be bigint, but is string"):
        table.append(frame(spark, "shelf string, word string, count string", []))
    with pytest.raises(ValueError, match="word must be string, but is missing"):
        table.append(frame(spark, "shelf string, count bigint", []))


def test_iteration_stager_retains_only_latest_state(spark, table):
    stager = IterationStager()
    first_df = stager.advance(table.read())
    stale_files = first_df.inputFiles()
    assert (
        to_sorted_tuples(stager.advance(stager.stage(first_df)))
        == to_sorted_tuples(table.read())
        == INITIAL_ROWS
    )
    assert not any(Path(file.removeprefix("file:")).exists() for file in stale_files)


def make_session_without_checkpoints(master, conf_value=None):
    session = Mock()
    session.conf.get.return_value = conf_value
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_scratch_dir(make_session_without_checkpoints("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(get_scratch_dir(make_session_without_checkpoints("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_session_without_checkpoints("yarn"))
