"""Batch and streaming readers for files that a fetcher writes to the landing zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, unix_millis
from pyspark.sql.streaming import DataStreamReader

from jobsift.operators.joins import lookup_join
from jobsift.sources.scratch import checkpoint_dataframe, stage_to_parquet

_SPLIT_KEY_COLUMNS = ["landed_at", "file_name", "split_start"]
_LINES_PER_MILLISECOND = 1_000_000


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the text files under ``paths`` and number their lines with ``assign_line_ids``."""
    lines_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return assign_line_ids(_with_file_metadata(lines_df))


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream a directory of text files. Pass each micro-batch to ``assign_line_ids``."""
    return _with_file_metadata(
        _build_stream_reader(spark, "value string", max_files).text(path, lineSep="\n")
    )


def assign_line_ids(lines_df: DataFrame) -> DataFrame:
    """Assign line IDs in order of file modification time, file name and position in the file.

    Returns ``line_id, file_name, raw_line, landed_at``. A file's IDs start at its modification time
    in milliseconds times one million, or where the previous file's IDs end if that is higher. Files
    that land later therefore get higher IDs across runs and directories, and rereading the same
    files gives the same IDs. Only one row per input split is sorted.
    """
    lines_df = checkpoint_dataframe(
        lines_df.withColumn("counter", monotonically_increasing_id())
    )
    splits_df = lines_df.groupBy(_SPLIT_KEY_COLUMNS).agg(
        F.min("counter").alias("first"), count("*").alias("size")
    )
    split_window = Window.orderBy(_SPLIT_KEY_COLUMNS)
    splits_df = splits_df.withColumn(
        "before", F.sum("size").over(split_window) - col("size")
    )
    base_id = unix_millis("landed_at") * _LINES_PER_MILLISECOND - col("before")
    id_offset = F.max(base_id).over(split_window) + col("before") - col("first")
    offsets_df = stage_to_parquet(
        splits_df.select(*_SPLIT_KEY_COLUMNS, "size", id_offset.alias("shift"))
    )
    return lookup_join(
        lines_df, offsets_df, _SPLIT_KEY_COLUMNS, spread_by="counter", uses="size"
    ).select(
        (col("counter") + col("shift")).alias("line_id"),
        "file_name",
        "raw_line",
        "landed_at",
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files."""
    return _build_stream_reader(spark, schema, max_files).parquet(path)


def _build_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _with_file_metadata(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        col("_metadata.file_modification_time").alias("landed_at"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("raw_line"),
    )
