"""Readers for the named input tables used by the built-in queries and for the lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.filesystem import literal_path
from cinetally.sources.header_csv import read_header_csv


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the current lookup table: Parquet if ``path`` ends in ``.parquet``, else CSV with a header."""
    # Invalidate cached reads of this path so that Spark does not return stale data.
    spark.catalog.refreshByPath(str(path))
    if str(path).endswith(".parquet"):
        return spark.read.parquet(literal_path(str(path)))
    return read_header_csv(spark, path)
