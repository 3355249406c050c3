"""Readers and parsers for daily vote files.

Each delivery is a folder ``<votes_root>/<day_label>/`` containing headerless plain or gzip files at
any depth, with the fields ``user_id, movie_id, rating, ts``. Gzip is not splittable, so a large day
should be delivered as many files.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.functions.numbers import parse_decimal, parse_integer
from cinetally.functions.text import (
    clean_field,
    is_blank,
    last_number,
    split_fields,
    unquote,
)
from cinetally.schemas import VOTE_COLUMNS
from cinetally.sources.filesystem import Folder, literal_path
from cinetally.sources.watch import create_file_stream_reader


def list_days(
    spark: SparkSession, votes_root: str, day_pattern: str = ".*"
) -> list[str]:
    """Return the sorted labels of the day folders that fully match the regex ``day_pattern``."""
    names = Folder(spark, votes_root).subfolders()
    visible_names = (name for name in names if not name.startswith((".", "_")))
    return list(filter(re.compile(day_pattern).fullmatch, visible_names))


def read_votes(
    spark: SparkSession,
    votes_root: str,
    days: Sequence[str] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read the valid votes for ``days`` (default: all), with their ``day_label``."""
    lines_df = _with_source_metadata(
        _read_text(spark, votes_root, days), Folder(spark, votes_root)
    )
    if days is not None and len(days) == 1:
        # A literal label avoids parsing each row's file path and sorting by day on write.
        lines_df = lines_df.withColumn("day_label", F.lit(days[0]))
    return parse_valid_votes(lines_df, separator).select(*VOTE_COLUMNS, "day_label")


def read_votes_leniently(
    spark: SparkSession, votes_root: str, within: str = "*", separator: str = ","
) -> DataFrame:
    """Read every non-blank line as a vote with its ``day_label``; malformed fields become null.

    ``within`` is a glob relative to ``votes_root`` and can select a single day or file. Extra fields
    are ignored. IDs are not trimmed, ratings may be padded or NaN, and padded timestamps become null.
    Spark's CSV reader behaves similarly, but fails if any line has too many fields.
    """
    root = Folder(spark, votes_root)
    text_df = spark.read.text(
        f"{literal_path(root.path)}/{within}", recursiveFileLookup=True
    )
    line = F.col("line_text")
    lines_df = _with_source_metadata(text_df, root).filter(~is_blank(line))
    user_id, movie_id, rating, ts = (
        unquote(F.get("fields", i)) for i in range(len(VOTE_COLUMNS))
    )
    vote = _pushdown_barrier(
        F.nullif(user_id, F.lit("")).alias("user_id"),
        F.nullif(movie_id, F.lit("")).alias("movie_id"),
        F.when(F.trim(rating) == "NaN", math.nan)
        .otherwise(parse_decimal(rating))
        .alias("rating"),
        F.when(~ts.contains(" "), parse_integer(ts)).alias("ts"),
    )
    return lines_df.withColumn("fields", split_fields(line, separator)).select(
        vote, "day_label"
    )


def read_vote_lines(
    spark: SparkSession, votes_root: str, days: Sequence[str] | None = None
) -> DataFrame:
    """Read raw lines with their source location: ``day_label, file_no, line_no, line_text``.

    Large files are still read in parallel. A first pass counts the lines in each input split to
    compute its line number offset.
    """
    text_df = _read_text(spark, votes_root, days)
    lines_df = _with_source_metadata(text_df, Folder(spark, votes_root)).select(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    split_key = ["file_path", "file_block_start"]
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    splits_df = lines_df.groupBy(split_key).agg(
        F.max("position").alias("last"), F.count("*").alias("n")
    )
    offsets_df = splits_df.select(
        *split_key, (F.sum("n").over(file_window) - F.col("last")).alias("offset")
    )
    line_no = (F.col("position") + F.col("offset")).alias("line_no")
    return lines_df.join(offsets_df, split_key).select(
        "day_label", "file_no", line_no, "line_text"
    )


def stream_vote_lines(
    spark: SparkSession, votes_root: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``day_label, file_no, line_text`` from files as they are moved into ``votes_root``."""
    root = Folder(spark, votes_root)
    text_df = create_file_stream_reader(spark, max_files_per_batch).text(
        literal_path(root.path)
    )
    return _with_source_metadata(text_df, root)


def parse_vote_lines(lines_df: DataFrame, separator: str = ",") -> DataFrame:
    """Parse ``line_text`` into vote columns and add a rejection ``reason``, null for valid lines.

    A valid line has exactly four non-empty fields, a finite decimal rating and a 64-bit timestamp.
    Otherwise the reason is the first of ``blank``, ``field_count``, ``empty_field``, ``bad_rating``
    and ``bad_ts`` that applies.
    """
    line, fields = F.col("line_text"), F.col("fields")
    text_columns = {
        f"{name}_text": clean_field(F.get(fields, i))
        for i, name in enumerate(VOTE_COLUMNS)
    }
    typed_columns = {
        "user_id": F.col("user_id_text"),
        "movie_id": F.col("movie_id_text"),
        "rating": parse_decimal(F.col("rating_text")),
        "ts": parse_integer(F.col("ts_text")),
    }
    field_count_reason = F.when(is_blank(line), "blank").otherwise("field_count")
    reason = (
        F.when(F.size(fields) != len(VOTE_COLUMNS), field_count_reason)
        .when(F.least(*text_columns) == "", "empty_field")
        .when(F.col("rating").isNull(), "bad_rating")
        .when(F.col("ts").isNull(), "bad_ts")
    )
    parsed_df = (
        lines_df.withColumn("fields", split_fields(line, separator))
        .withColumns(text_columns)
        .withColumns(typed_columns)
    )
    return parsed_df.select(
        *lines_df.columns, _pushdown_barrier(*VOTE_COLUMNS, reason.alias("reason"))
    )


def parse_valid_votes(lines_df: DataFrame, separator: str = ",") -> DataFrame:
    """Return the vote columns parsed from valid lines, followed by the other input columns."""
    valid_df = parse_vote_lines(lines_df, separator).filter(F.col("reason").isNull())
    return valid_df.select(*VOTE_COLUMNS, *lines_df.drop("line_text").columns)


def get_rejected_lines(lines_df: DataFrame, separator: str = ",") -> DataFrame:
    """Return exactly the lines that :func:`parse_valid_votes` drops, each with its ``reason``."""
    rejected_df = parse_vote_lines(lines_df, separator).filter(
        F.col("reason").isNotNull()
    )
    return rejected_df.select(*lines_df.columns, "reason")


def _pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap ``columns`` in a generator to block predicate pushdown.

    Catalyst inlines a projection's expressions into any filter pushed below it, which would
    split each line dozens of times. It does not push filters through a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def _read_text(
    spark: SparkSession, votes_root: str, days: Sequence[str] | None
) -> DataFrame:
    root = Folder(spark, votes_root)
    days = list_days(spark, votes_root) if days is None else days
    return spark.read.text(
        [literal_path(root.child(day)) for day in days], recursiveFileLookup=True
    )


def _with_source_metadata(text_df: DataFrame, root: Folder) -> DataFrame:
    return text_df.select(
        root.source_name(1).alias("day_label"),
        last_number(root.source_name(2)).alias("file_no"),
        F.col("value").alias("line_text"),
    )
