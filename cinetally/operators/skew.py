"""Join and window operators for skewed keys.

Adaptive query execution (AQE) can split a hot key in a join, but a window sends all rows of a key to
one task. The window operators here produce the same results by partitioning each key's rows into blocks
and passing only boundary rows or block totals to a second step.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.numbers import floor_div
from cinetally.store.scratch import materialize

HOT_KEY_ROWS = 20_000
SAMPLED_ROWS_PER_HOT_KEY = 40

# A block spans 2**bits consecutive positions. In epoch seconds, the smaller size is about twelve days.
BLOCK_BITS = (20, 42)


def skew_join(
    skewed_df: DataFrame, other_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames in a way that lets AQE split the hot keys of ``skewed_df``.

    Spark skips skew join optimization when the join shares its shuffle with an upstream or downstream
    aggregation on the same keys. Wrapping the keys in an identity expression stops the optimizer from
    matching them. This adds no overhead when ``other_df`` is small enough to be broadcast.
    """
    key_exprs = {key: F.least(key, key) for key in join_keys}
    return skewed_df.join(
        other_df.withColumns(key_exprs), list(join_keys), how
    ).withColumns(key_exprs)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular-key rows and hot-key rows (about ``min_rows`` or more per key).

    Hot keys are detected by sampling. The split only routes rows between equivalent direct and
    blockwise computations, so a misclassified key affects performance but not correctness.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = materialize(
        counts.filter(F.col("count") >= fraction * min_rows).select(*keys), "hot-keys"
    )
    if hot_keys.isEmpty():
        return df, df.limit(0)
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column
) -> DataFrame:
    """Add the lag (``previous``) and lead (``next``) of ``value`` per key, ordered by ``order_col``."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumns(
        {"previous": F.lag(value).over(window), "next": F.lead(value).over(window)}
    )


def with_neighbours_blockwise(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column
) -> DataFrame:
    """Compute :func:`with_neighbours` in blocks to handle hot keys.

    Rows with both neighbours in their block are resolved in the first pass. The boundary rows, two per
    block, are reprocessed in much larger blocks, so no task receives more than a few million rows of a
    key. ``order_col`` must be a bigint that is unique within each key, and ``value`` must not be null.
    """

    def fill_neighbours(unresolved: DataFrame, *block_cols: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *block_cols).orderBy(order_col)
        neighbours = {
            "previous": F.lag(value).over(window),
            "next": F.lead(value).over(window),
        }
        return unresolved.withColumns(
            {name: F.coalesce(name, neighbours[name]) for name in neighbours}
        )

    is_resolved = F.isnotnull("previous") & F.isnotnull("next")
    resolved_dfs, unresolved = [], df.withColumns(
        {"previous": F.lit(None), "next": F.lit(None)}
    )
    for bits in BLOCK_BITS:
        filled = fill_neighbours(unresolved, F.shiftright(order_col, bits))
        resolved_dfs.append(filled.filter(is_resolved))
        unresolved = filled.filter(~is_resolved)
    return reduce(DataFrame.unionByName, resolved_dfs, fill_neighbours(unresolved))


def with_running_total(
    df: DataFrame, key: str, order_col: str, weight_col: str, block_expr: Column
) -> DataFrame:
    """Add each key's ``total`` weight and its running total ``before`` the current row.

    Rows are sorted by ``order_col`` ascending. ``block_expr`` partitions a key's rows into ranges and
    must be non-decreasing in ``order_col``.
    """
    with_blocks = df.withColumn("_block", block_expr)
    window = Window.partitionBy(key)
    block_offset = F.sum("_weight").over(window.orderBy("_block")) - F.col("_weight")
    offsets = (
        with_blocks.groupBy(key, "_block")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            key,
            "_block",
            block_offset.alias("before"),
            F.sum("_weight").over(window).alias("total"),
        )
    )
    row_offset = F.sum(weight_col).over(
        Window.partitionBy(key, "_block").orderBy(order_col)
    ) - F.col(weight_col)
    with_offsets = with_blocks.join(offsets, [key, "_block"])
    return with_offsets.withColumn("before", F.col("before") + row_offset).drop(
        "_block"
    )


def with_trailing_sum(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    window_size: int,
    output_col: str,
) -> DataFrame:
    """Add a per-key rolling sum of ``value_col`` over the preceding ``window_size`` positions.

    Rows near the end of a block are replicated into the next so each block can be summed independently.
    """
    block_size = 1024 * window_size
    source_block = floor_div(F.col(order_col), block_size)
    last_block = floor_div(F.col(order_col) + window_size, block_size)
    window = (
        Window.partitionBy(key, "_block")
        .orderBy(order_col)
        .rangeBetween(-window_size, -1)
    )
    return (
        df.withColumn("_block", F.explode(F.sequence(source_block, last_block)))
        .withColumn(output_col, F.coalesce(F.sum(value_col).over(window), F.lit(0)))
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )
