"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway, and cannot read the files that it
replaces. Here every commit is a regular Spark write to a new ``write=<id>`` directory, followed by
a small manifest in ``_versions`` that lists the partition directories now making up the table. A
write lists only the partitions that can contain affected rows, and rewrites only the files that do.
Files are never modified or deleted, so a DataFrame is a snapshot of the version it was read from.

A table supports one writer at a time; a concurrent writer fails on a version number conflict.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, shiftright
from pyspark.sql.types import StringType, StructField, StructType

from jobsift.sources.files import StorageDirectory
from jobsift.sources.scratch import checkpoint_dataframe

_WRITE_ID_COLUMN = "write"
_FILE_COLUMN = "_file"
_VISIBLE_FILES_GLOB = "[^_.]*"
_ID_RANGE_COLUMN = "ids"
# Post ids increase over time, and a range of this many bits spans hours to days.
_ID_RANGE_BITS = 46
_MAX_PUSHDOWN_RANGES = 32
_WRITES_BEFORE_FOLDING = 24

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Batch:
    """A writer id and batch number that make writes idempotent.

    A table skips any batch numbered at or below the last one it committed for that writer.
    """

    writer: str
    number: int


@dataclass(frozen=True, eq=False)
class Part:
    """A scan filter made of a partition predicate (``folders``) and a row predicate (``rows``).

    Partitions that do not match are pruned before file listing.
    """

    folders: Column
    rows: Column

    @classmethod
    def of(cls, where: "Part | Column | None") -> "Part":
        """Coerce to a ``Part``: a column filters rows in all partitions, ``None`` matches all."""
        if isinstance(where, Part):
            return where
        return cls(lit(True), lit(True) if where is None else where)

    def __and__(self, other: "Part | Column") -> "Part":
        other = Part.of(other)
        return Part(self.folders & other.folders, self.rows & other.rows)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    paths: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)

    def has_passed(self, batch: Batch | None) -> bool:
        if batch is None or batch.writer not in self.progress:
            return False
        return batch.number <= self.progress[batch.writer]


class Table:
    """A versioned Parquet table with a declared schema.

    ``key`` lists the primary key columns. ``partitions`` maps partition column names to expressions
    that yield short, non-null values of letters, digits and dashes, which a ``Part`` can filter on.
    Files are sorted by ``sort_by``, so that filters on that column skip row groups. ``ranged_by``
    names a post id column used for additional range partitioning and for sorting files, so that
    a post's rows can be looked up by id regardless of their other partition values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partitions: Mapping[str, Column] | None = None,
        sort_by: str | None = None,
        ranged_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._partitions = dict(partitions or {})
        if ranged_by:
            self._partitions[_ID_RANGE_COLUMN] = shiftright(
                ranged_by, _ID_RANGE_BITS
            ).cast("string")
        self._sort_by = sort_by or ranged_by
        self._ranged_by = ranged_by
        self._root = StorageDirectory(spark, path)
        self._last_seen = _Version()

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self._current().number > 0

    def read(self, where: Part | Column | None = None) -> DataFrame:
        """Read the current version. A table that does not exist yet reads as empty."""
        return self._scan_part(self._current(), where).select(*self.schema.names)

    def near(self, rows: DataFrame) -> Part:
        """Build a filter covering the ids in ``rows``, using their min and max in each id range."""
        id_col = col(self._ranged_by)
        id_bounds = (
            rows.groupBy(self._partitions[_ID_RANGE_COLUMN])
            .agg(F.min(id_col), F.max(id_col))
            .collect()
        )
        predicates = [id_col.between(min_id, max_id) for _, min_id, max_id in id_bounds]
        row_filter = (
            reduce(or_, predicates)
            if 0 < len(predicates) <= _MAX_PUSHDOWN_RANGES
            else lit(True)
        )
        return Part(
            col(_ID_RANGE_COLUMN).isin([id_range for id_range, _, _ in id_bounds]),
            row_filter,
        )

    def last_range(self) -> Part:
        """Build a filter for the id range that contains the maximum id."""
        id_ranges = (
            _parse_partition_values(path)[_ID_RANGE_COLUMN]
            for path in self._current().paths
        )
        return Part(
            col(_ID_RANGE_COLUMN) == max(id_ranges, key=int, default=""), lit(True)
        )

    def follow_versions(self) -> DataFrame:
        """Return a stream with the ``number`` of every version committed by any job."""
        self._root.make("_versions")
        reader = self.spark.readStream.schema("number bigint")
        return reader.json(self._root / "_versions", pathGlobFilter="*.json")

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the rows inserted (``sign`` 1) and deleted (-1) between two versions.

        Version 0 is the empty table. Only files that the two versions do not share are read.
        """
        old_paths = self._version(from_version).paths
        new_paths = self._version(to_version).paths
        old_write_ids = {
            _parse_partition_values(path)[_WRITE_ID_COLUMN] for path in old_paths
        }
        added_paths = [
            path
            for path in new_paths
            if _parse_partition_values(path)[_WRITE_ID_COLUMN] not in old_write_ids
        ]
        removed_paths = list(self._without(old_paths, set(new_paths)))
        added_df = self._scan(added_paths).select(
            *self.schema.names, lit(1).alias("sign")
        )
        if not removed_paths:
            return added_df
        changes_df = added_df.union(
            self._scan(removed_paths).select(*self.schema.names, lit(-1))
        )
        return (
            changes_df.groupBy(self.schema.names)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign <> 0")
        )

    def progress(self, writer: str) -> int | None:
        """Return the number of the last ``Batch`` committed by ``writer``, if any."""
        return self._current().progress.get(writer)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows whose keys are known to be new."""
        version = self._current()
        if not version.has_passed(batch):
            self._commit(version, rows, (), batch)

    def overwrite(
        self, rows: DataFrame, batch: Batch | None = None, regroup: bool = True
    ) -> None:
        """Overwrite the whole table with ``rows``.

        Pass ``regroup=False`` to avoid a shuffle when each task holds rows of few partitions.
        """
        version = self._current()
        if not version.has_passed(batch):
            self._commit(version, rows, version.paths, batch, regroup)

    def replace(
        self,
        rows: DataFrame,
        where: Part | Column,
        batch: Batch | None = None,
        regroup: bool = True,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        """Replace the existing rows that match ``where`` with ``rows``.

        ``derived`` gives expressions, in evaluation order, for columns of ``rows`` that can be
        derived from the others. They are computed after the shuffle, unless the write may also
        rewrite existing rows, for which the expressions may not hold.
        """
        version = self._current()
        if version.has_passed(batch):
            return
        touched_files = (
            _collect_distinct_values(self._scan_part(version, where), _FILE_COLUMN)
            if version.paths
            else []
        )
        merged_df = self._conform(rows)
        if touched_files:
            retained_df = self._scan(touched_files).filter(
                ~Part.of(where).rows.eqNullSafe(True)
            )
            merged_df = self._conform(retained_df).unionByName(merged_df)
        self._commit(
            version,
            merged_df,
            touched_files,
            batch,
            regroup,
            None if touched_files else derived,
        )

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: MergeFunction,
        on: Sequence[str] | None = None,
        batch: Batch | None = None,
        moving: bool = False,
        regroup: bool = True,
    ) -> None:
        """Merge in ``source_df``, rewriting the files that match it on ``on`` (default: the key).

        ``merge_fn(target_df, source_df)`` receives all rows of those files and returns their
        replacement. Only the source rows' partitions are scanned, unless ``moving`` indicates that
        a key can change partition, in which case the id ranges selected by ``near`` are scanned.
        Pass ``regroup=False`` if ``merge_fn`` leaves each task with rows of few partitions.
        """
        version = self._current()
        if version.has_passed(batch):
            return
        on = list(on or self.key)
        touched_files = []
        if version.paths:
            source_df = checkpoint_dataframe(source_df)
            scan_filter = (
                self.near(source_df) if moving else self._partitions_of(source_df)
            )
            target_df = self._scan_part(version, scan_filter)
            touched_files = _collect_distinct_values(
                target_df.join(source_df.select(*on), on, "left_semi"), _FILE_COLUMN
            )
        merged_df = merge_fn(self._conform(self._scan(touched_files)), source_df)
        self._commit(version, merged_df, touched_files, batch, regroup)

    def regrouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the table's partition columns, as a write does by default."""
        with_partitions_df = self._conform(rows).withColumns(self._partitions)
        return with_partitions_df.hint("rebalance", *self._partitions).select(
            *self.schema.names
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Input keys must be unique."""

        def upsert_by_key(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return target_df.join(source_df, self.key, "left_anti").unionByName(
                source_df
            )

        self.merge(self._conform(rows), upsert_by_key)

    def compact(self, where: Part | Column | None = None) -> None:
        """Compact small files by rewriting all rows, or only those that match ``where``."""
        df = self.read(where)
        self.replace(df if self._partitions else df.hint("rebalance"), Part.of(where))

    def live_paths(self) -> list[str]:
        """Return the directories and files of the current version, for external readers."""
        return [self._root / path for path in self._current().paths]

    def unused_files(self) -> list[str]:
        """List superseded and orphaned files, which are safe to expire while no job is running."""
        live_paths = set(self._current().paths)
        dir_patterns = (f"{name}=*" for name in (_WRITE_ID_COLUMN, *self._partitions))
        files = self._root.glob("/".join([*dir_patterns, _VISIBLE_FILES_GLOB]))
        return [
            self._root / file
            for file in files
            if live_paths.isdisjoint([file, *_parent_dirs(file)])
        ]

    def _current(self) -> _Version:
        """Find the latest version by galloping search, as contiguous versions need no listing."""
        version_number, step = self._last_seen.number, 1
        while step:
            if self._root.has(_version_file_path(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number > self._last_seen.number:
            self._last_seen = self._version(version_number)
        return self._last_seen

    def _version(self, version_number: int) -> _Version:
        if not version_number:
            return _Version()
        return _Version(
            **json.loads(self._root.read_text(_version_file_path(version_number)))
        )

    def _commit(
        self,
        base_version: _Version,
        rows: DataFrame,
        removed_paths: Collection[str],
        batch: Batch | None = None,
        regroup: bool = True,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        write_dir = f"{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        self._write(rows, write_dir, regroup, derived or {})
        progress = base_version.progress | (
            {batch.writer: batch.number} if batch else {}
        )
        added_paths = self._root.glob(
            "/".join([write_dir, *(f"{name}=*" for name in self._partitions)])
        )
        paths = sorted(
            [*self._without(base_version.paths, set(removed_paths)), *added_paths]
        )
        version = _Version(base_version.number + 1, paths, progress)
        self._root.publish_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )

    def _write(
        self,
        rows: DataFrame,
        write_dir: str,
        regroup: bool,
        derived: Mapping[str, Column],
    ) -> None:
        rows = self._conform(rows).withColumns(self._partitions)
        if self._partitions and regroup:
            # Unlike repartition, rebalance splits a partition that is too large for one task.
            rows = rows.hint("rebalance", *self._partitions)
        if self._sort_by:
            rows = rows.sortWithinPartitions(*self._partitions, self._sort_by)
        for name, expr in derived.items():
            rows = rows.withColumn(name, expr)
        rows.write.partitionBy(*self._partitions).parquet(self._root / write_dir)

    def _without(self, paths: Sequence[str], removed_paths: set[str]) -> Iterator[str]:
        """Yield paths not in ``removed_paths``, expanding only directories that lose a file."""
        dirs_to_expand = {
            parent for path in removed_paths for parent in _parent_dirs(path)
        }
        pending = [path for path in paths if path not in removed_paths]
        while pending:
            path = pending.pop()
            if path in dirs_to_expand:
                pending += (
                    set(self._root.glob(f"{path}/{_VISIBLE_FILES_GLOB}"))
                    - removed_paths
                )
            else:
                yield path

    def _scan_part(self, version: _Version, where: Part | Column | None) -> DataFrame:
        paths = version.paths
        if isinstance(where, Part) and paths:
            partition_index = pa.Table.from_pylist(
                [
                    {_FILE_COLUMN: path, **_parse_partition_values(path)}
                    for path in paths
                ]
            )
            matching_paths_df = (
                self.spark.createDataFrame(partition_index)
                .filter(where.folders)
                .select(_FILE_COLUMN)
            )
            paths = [path for (path,) in matching_paths_df.collect()]
        scan_filter = Part.of(where)
        return self._scan(paths).filter(scan_filter.folders & scan_filter.rows)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the rows under ``paths``, with their partition columns and relative file path."""
        partition_columns = (_WRITE_ID_COLUMN, *self._partitions)
        schema = StructType(
            [
                *self.schema,
                *(StructField(name, StringType()) for name in partition_columns),
            ]
        )
        if not paths:
            return empty_dataframe(self.spark, schema).withColumn(_FILE_COLUMN, lit(""))
        reader = self.spark.read.format("parquet").schema(schema)
        df = reader.load(
            [self._root / path for path in paths], basePath=self._root.path
        )
        return df.withColumn(
            _FILE_COLUMN,
            concat_ws("/", _partition_path(partition_columns), "_metadata.file_name"),
        )

    def _partitions_of(self, rows: DataFrame) -> Part | None:
        if not self._partitions:
            return None
        path_col = _partition_path(self._partitions)
        partition_paths = _collect_distinct_values(
            rows.withColumns(self._partitions), path_col
        )
        return Part(path_col.isin(partition_paths), lit(True))

    def _conform(self, rows: DataFrame) -> DataFrame:
        actual_types = dict(rows.dtypes)
        for column in self.schema.fields:
            expected_type = column.dataType.simpleString()
            if actual_types.get(column.name) != expected_type:
                raise ValueError(
                    f"{self._root.path}: column {column.name} must be {expected_type}, "
                    f"but is {actual_types.get(column.name, 'missing')}"
                )
        return rows.select(*self.schema.names)


class CountTable(Table):
    """A table with a ``count`` per key. Deltas are appended on write and summed on read.

    A partition is compacted only after it accumulates many writes, so a batch usually costs no
    more than writing its own deltas.
    """

    def read(self, where: Part | Column | None = None) -> DataFrame:
        """Return the total count for each key that matches ``where``, omitting zero counts."""
        totals_df = (
            super().read(where).groupBy(self.key).agg(F.sum("count").alias("count"))
        )
        return totals_df.filter("count <> 0")

    def add_counts(self, deltas_df: DataFrame, batch: Batch) -> None:
        """Increment each key's count by its ``count`` in ``deltas_df``."""
        self.append(deltas_df, batch)
        partition_specs = {
            tuple(_parse_partition_values(path).items())
            for path in self._current().paths
        }
        write_counts = Counter(
            "/".join(map("=".join, spec[1:])) for spec in partition_specs
        )
        partitions_to_compact = [
            partition
            for partition, count in write_counts.items()
            if count > _WRITES_BEFORE_FOLDING
        ]
        if partitions_to_compact:
            self.compact(
                Part(
                    _partition_path(self._partitions).isin(partitions_to_compact),
                    lit(True),
                )
            )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _version_file_path(version_number: int) -> str:
    return f"_versions/{version_number:012}.json"


def _parse_partition_values(path: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in path.split("/") if "=" in segment)


def _parent_dirs(path: str) -> list[str]:
    return [str(parent) for parent in PurePosixPath(path).parents[:-1]]


def _partition_path(partition_columns: Collection[str]) -> Column:
    return concat_ws(
        "/", *(concat(lit(f"{name}="), name) for name in partition_columns)
    )


def _collect_distinct_values(rows: DataFrame, column: Column | str) -> list[str]:
    """Collect distinct file or partition paths; the result is no larger than Spark's listing."""
    return [value for (value,) in rows.select(column).distinct().collect()]
