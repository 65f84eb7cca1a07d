"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from jobsift.sources.files import StorageDirectory

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="jobsift-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/jobsift/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that later actions see the same rows in the same partitions."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving the optimizer accurate size statistics.

    Use it for the smaller side of a join, which can then be broadcast if it is small enough, and
    in loops, where a checkpoint would propagate size estimates that compound with every
    iteration. It also takes far less space than a checkpoint.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "stage"))


class IterationStager:
    """Like ``stage_to_parquet``, but deletes each iteration's data after writing the next state."""

    def __init__(self) -> None:
        self._paths: list[str] = []

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage a DataFrame that remains readable until the next ``advance`` call."""
        self._paths.append(new_scratch_path(df.sparkSession, "loop"))
        return _write_and_reload(df, self._paths[-1])

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Stage the loop's next state, then delete everything that this object staged before."""
        stale_paths, self._paths = self._paths, []
        state_df = self.stage(state_df)
        for path in stale_paths:
            parent, _, name = path.rpartition("/")
            StorageDirectory(state_df.sparkSession, parent).delete(name)
        return state_df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
