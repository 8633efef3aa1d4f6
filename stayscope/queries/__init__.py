"""Predefined reports and job runs over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a fresh
working folder and return the job's stored output. Where the result can be expressed in plain SQL,
the equivalent DuckDB statement is defined next to the function as ``<NAME>_SQL``, and the tests
compare the two.
"""
