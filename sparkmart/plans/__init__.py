"""Named jobs: each is a function ``(spark, data_dir) -> DataFrame``.

A job reads the tables it needs from ``data_dir`` (one Parquet folder per
table) and returns its result lazily; nothing is collected except bounded
statistics (a handful of values such as period bounds or bin edges).
Where the result can be written in SQL, a ``.sql`` file beside the job
states it independently for DuckDB; the tests compare the two.
"""
