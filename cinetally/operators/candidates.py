"""Candidate pair generation from blocking keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.session import task_slots

TILE_SIZE = 512


def generate_candidate_pairs(
    members: DataFrame,
    key: str,
    item_col: str,
    size_col: str,
    tile_members: int = TILE_SIZE,
) -> DataFrame:
    """Self-join on a blocking ``key``, returning pairs of structs ``a`` and ``b`` ordered by ``item_col``.

    Callers should choose keys that unrelated items rarely share. A block that is still large according
    to ``size_col`` is split into square tiles of ``tile_members`` per side and distributed across tasks.
    """
    tiles_per_side = F.ceil(F.col(size_col) / tile_members)
    replicated = members.select(
        key,
        F.struct(*members.columns).alias("member"),
        F.pmod(F.xxhash64(item_col), tiles_per_side).alias("own"),
        F.explode(F.sequence(F.lit(0), tiles_per_side - 1)).alias("other"),
    )
    join_keys = [key, "tile_row", "tile_column"]
    # Fix the partition count, because adaptive query execution would size partitions by their small input.
    num_partitions = 2 * task_slots(members.sparkSession)
    left = replicated.toDF(key, "a", "tile_row", "tile_column").repartition(
        num_partitions, *join_keys
    )
    right = replicated.toDF(key, "b", "tile_column", "tile_row").repartition(
        num_partitions, *join_keys
    )
    matched = left.join(right.hint("merge"), join_keys)
    return matched.filter(F.col("a")[item_col] < F.col("b")[item_col]).select("a", "b")
