"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` that returns its result.

``data_dir`` is a dataset as described in ``jobsift.sources.dataset``. Jobs write their tables to
new directories under ``spark.checkpoint.dir`` and return the rows read back; the input dataset is
never modified. If a query ``name`` can be expressed in SQL, the adjacent ``NAME_SQL`` constant holds
the DuckDB reference query, and the tests compare the two results.
"""
