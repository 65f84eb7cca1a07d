"""Mine job adverts from social posts with PySpark.

``functions`` holds column expressions, ``operators`` and ``learning`` transform DataFrames,
``sources`` reads and writes tables, ``plans`` and ``streaming`` are the batch and streaming jobs,
and ``queries`` runs all of them over a directory of Parquet tables.
"""

__version__ = "0.1.0"
