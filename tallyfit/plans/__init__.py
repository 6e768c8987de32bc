"""End-to-end jobs, one module per domain.

Each module contains its DataFrame jobs, their file-based entry points (``@command``), and its queries. A query
takes ``(spark, data_dir)``, reads the Parquet tables in that directory and returns a DataFrame; any output it
writes goes to a new path in the shared directory. The matching ``*_sql`` module reimplements the exact
(non-approximate) queries in DuckDB SQL as a reference for the tests.
"""
