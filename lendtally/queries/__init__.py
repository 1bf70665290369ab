"""Predefined queries: functions of ``(spark, data_dir)`` that run on a directory of Parquet tables.

Each query runs an operator or job with the settings in ``lendtally.defaults``. Queries that write data use a new
directory in the shared scratch space and return the data read back from it. A ``*_SQL`` constant next to a query
is its reference implementation in plain DuckDB SQL, not optimized for scale; the tests compare the two results.
"""
