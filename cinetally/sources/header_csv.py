"""Readers for CSV files with a header row: the movie lookup, the film catalogue and the credits."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.text import last_number, split_fields, unquote
from cinetally.sources.filesystem import Folder, literal_path, unique_name

CREDIT_FILE_COLUMNS = ("movie_id", "title", "cast", "crew")
CREDIT_RENAMES = {"cast": "cast_json", "crew": "crew_json"}


def read_header_csv(
    spark: SparkSession, *paths: str, columns_if_no_files: Sequence[str] = ()
) -> DataFrame:
    """Read plain or gzipped CSV from files or directories, with every column as a string.

    Embedded quotes are escaped by doubling, and backslashes are literal. Whitespace is preserved. Empty
    or missing fields become null; all extra fields and blank lines are ignored. Mismatched headers
    fail the read instead of mapping values to the wrong columns.
    """
    # Spark's CSV reader fails on records that exceed its column limit. Use a delimiter that never occurs
    # in the data so that it only reads whole lines and validates the headers.
    reader = spark.read.options(
        header=True,
        sep=f"\x01{unique_name()}",
        quote="",
        enforceSchema=False,
        recursiveFileLookup=True,
    )
    paths = [literal_path(str(path)) for path in paths]
    try:
        lines = reader.csv(paths)
        column_names = next(csv.reader(lines.columns))
    except AnalysisException as error:
        if not columns_if_no_files or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        lines, column_names = (
            reader.csv(paths, schema="line string"),
            columns_if_no_files,
        )
    columns = [
        F.nullif(unquote(F.get("fields", position)), F.lit("")).alias(
            name or f"_c{position}"
        )
        for position, name in enumerate(column_names)
    ]
    # explode() blocks predicate pushdown, so downstream filters do not split the line again.
    fields = F.explode(F.array(split_fields(F.col("line"), ",", padding=""))).alias(
        "fields"
    )
    return lines.toDF("line").select(fields).select(columns)


def read_credits(spark: SparkSession, *paths: str) -> DataFrame:
    """Read credits as ``movie_id, title, cast_json, crew_json``. An empty directory yields no rows."""
    records = read_header_csv(spark, *paths, columns_if_no_files=CREDIT_FILE_COLUMNS)
    return records.withColumnsRenamed(CREDIT_RENAMES)


def read_credits_in_order(
    spark: SparkSession, base_dir: str, names: Sequence[str]
) -> DataFrame:
    """Read credits from ``names`` under ``base_dir`` and add an ``arrival`` sort key.

    Files, or the subdirectories that contain them, are ordered by the last number in their name, and
    records by their position in the file.
    """
    root = Folder(spark, base_dir)
    arrival_order = F.struct(
        last_number(root.source_name(1)).alias("file_no"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    return read_credits(spark, *map(root.child, names)).withColumn(
        "arrival", arrival_order
    )
