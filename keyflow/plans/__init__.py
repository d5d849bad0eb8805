"""Named jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of topic dumps (``<name>.parquet``). Where a plain
query states a job's result, that SQL (DuckDB dialect, tables registered as
views under their names) sits beside the job as a ``*_SQL`` constant; the
tests compare the job with it.
"""
