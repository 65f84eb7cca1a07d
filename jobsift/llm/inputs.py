"""Helpers for loading the input tables and tokenizer files used by the queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from jobsift.session import estimate_size_bytes

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

_MIN_SPLIT_BYTES = 4 << 20


def vocabulary_path(name: str) -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it is too small to yield one input split per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df
