"""Distribute this package to the executors."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from jobsift.sources.files import StorageDirectory
from jobsift.sources.scratch import new_scratch_path


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package so that Python workers can import it without installation."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    parent, _, zip_name = f"{new_scratch_path(spark, 'library')}.zip".rpartition("/")
    scratch_dir = StorageDirectory(spark, parent)
    scratch_dir.publish_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(scratch_dir / zip_name)
