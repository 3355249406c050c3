"""Deduplication, top-k selection and row numbering that avoid shuffling a large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.sources.layout import read_with_row_numbers, write_sorted_partitions
from cinetally.store.scratch import scratch_path

Order = Sequence[Column | str]


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to 1000, Spark applies the limit in every task before the shuffle, so each task
    shuffles at most ``k`` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)


def first_row_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row according to ``order``."""
    return top_k_per_group(rows, keys, order, 1).drop("place")


def top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the global top ``k`` rows with a leading ``place`` column. The limit runs before the window."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def with_row_numbers(
    rows: DataFrame, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a consecutive, 1-based ``row_no`` per ``within`` group, for input of any size.

    The rows are sorted in parallel into a scratch table, which also keeps the numbers stable across
    task retries. Ties are broken by source partition id so that heavy duplicates do not cause skew.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "sorted")
    sorted_rows = rows.withColumn("_origin", F.spark_partition_id()).orderBy(
        *within, *order, "_origin"
    )
    write_sorted_partitions(sorted_rows.drop("_origin"), path)
    return read_with_row_numbers(spark, path, within)
