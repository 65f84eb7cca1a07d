"""Plain-text exports for external consumers."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from jobsift.sources.files import StorageDirectory

_CURRENT_EXPORT_DIR = "export=current"


class TextExport:
    """An export directory that exposes only the latest export, under ``export=current``.

    A new export is written to a hidden staging directory and then renamed into place. The previous
    one is archived under ``_earlier``, a name that Spark, Hive and Hadoop readers skip.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = StorageDirectory(spark, path)
        self.folder = self._root / _CURRENT_EXPORT_DIR

    def replace(self, lines_df: DataFrame) -> None:
        """Replace the current export with the ``value`` column, writing one file per partition."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        lines_df.select("value").write.text(self._root / staging_dir)
        if self._root.has(_CURRENT_EXPORT_DIR):
            self._root.make("_earlier")
            self._root.move(_CURRENT_EXPORT_DIR, f"_earlier/{uuid.uuid4().hex}")
        self._root.move(staging_dir, _CURRENT_EXPORT_DIR)

    def read(self) -> DataFrame:
        """Read the lines of the latest export into a ``value`` column."""
        return self._spark.read.text(self.folder)
