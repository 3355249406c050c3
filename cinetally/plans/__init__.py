"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The companion ``*_sql`` modules define equivalent DuckDB reference queries for the tests.
"""
