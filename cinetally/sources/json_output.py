"""JSON serialization of query results. Null fields are omitted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json(df: DataFrame) -> DataFrame:
    """Add a ``json_text`` column containing each row as a JSON object, with fields in column order."""
    return df.withColumn(
        "json_text", F.to_json(F.struct("*"), {"ignoreNullFields": "true"})
    )


def to_json_array_lines(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Serialize ``df``, sorted by ``order``, as the consecutive lines of a single JSON array."""
    json_rows = with_json(df).withColumn("is_end", F.lit(False))
    closing_bracket = df.sparkSession.range(1, numPartitions=1).select(
        F.lit("]").alias("json_text"), F.lit(True).alias("is_end")
    )
    sorted_rows = json_rows.unionByName(
        closing_bracket, allowMissingColumns=True
    ).orderBy("is_end", *order)
    # The first partition after a sort is never empty, so ID 0 identifies the first line overall.
    flagged_rows = sorted_rows.withColumn(
        "is_start", F.monotonically_increasing_id() == 0
    )
    prefix = F.when(F.col("is_start"), "[").when(F.col("is_end"), "").otherwise(",")
    return flagged_rows.select(F.concat(prefix, "json_text").alias("line"))


def write_json_array(df: DataFrame, order: Sequence[Column], path: str) -> None:
    """Write a JSON array to a new directory in parallel. Concatenate the files in name order to read it."""
    to_json_array_lines(df, order).write.text(str(path))
