"""Sparse feature vectors with one dimension per distinct value, at any cardinality."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.ranking import with_row_numbers
from cinetally.sources.filesystem import literal_path
from cinetally.store.scratch import materialize, scratch_path


def with_dimension_index(df: DataFrame, key: str) -> DataFrame:
    """Add a zero-based ``dimension`` index and materialize the result. ``df`` must be unique on ``key``."""
    indexed = with_row_numbers(df, [key]).withColumn(
        "dimension", (F.col("row_no") - 1).cast("int")
    )
    return materialize(indexed.drop("row_no"), "dimensions")


def collect_sparse_entries(value: Column) -> Column:
    """Aggregate ``dimension, value`` pairs into the sorted ``entries`` array for :func:`store_vectors`."""
    entry = F.struct("dimension", value.cast("double").alias("value"))
    return F.sort_array(F.collect_list(entry)).alias("entries")


def store_vectors(df: DataFrame, size: int, output_col: str = "features") -> DataFrame:
    """Materialize ``df``, replacing its ``entries`` column with the vector column ``output_col``.

    The entries are written in Spark's storage layout for sparse vectors, so no rows are serialized to
    Python. Null entries become the zero vector.
    """
    spark = df.sparkSession
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        F.coalesce("entries.dimension", F.array()).alias("indices"),
        F.coalesce("entries.value", F.array()).alias("values"),
    )
    path = scratch_path(spark, "vectors")
    df.withColumn(output_col, vector).drop("entries").write.parquet(path)
    return spark.read.schema(
        df.drop("entries").schema.add(output_col, VectorUDT())
    ).parquet(literal_path(path))
