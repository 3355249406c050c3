"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.llm.arrays import iter_slices_by_size

KERNEL_BATCH_BYTES = 2 << 20
BROADCAST_ROWS = 1_000_000
SMALL_BATCH_SETTINGS = {
    # The default is 64 MB, and each running task holds several times that in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(KERNEL_BATCH_BYTES),
    # Vectored I/O buffers a full column chunk per reader thread, with no benefit for a single text column.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def configure_small_batches(spark: SparkSession) -> None:
    """Apply settings that limit off-heap memory use for text, unless the session already sets them."""
    for key, value in SMALL_BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def clean_text_column(name: str = "text") -> Column:
    """Normalize a text column for the operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def text_udf(
    kernel: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int = KERNEL_BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` on batches of about ``max_bytes``, never splitting a text.

    The UDF's first argument must be a non-null text column. Other arguments are sliced to the same rows.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        batches = iter_slices_by_size(columns[0], max_bytes)
        return pa.concat_arrays(
            [kernel(*(column[batch] for column in columns)) for batch in batches]
        )

    return F.arrow_udf(apply, return_type)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of a few numeric columns if it is within the row limit.

    Otherwise the join shuffles both sides, with the same result.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_updated_text(documents: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` wherever ``new_text`` is not null, and update ``n_chars`` if that column exists."""
    updates = {"text": F.coalesce(new_text, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(F.length(new_text), "n_chars")
    return documents.withColumns(updates)


def with_hash_rank(
    rows: DataFrame, group_col: str, key_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a consecutive 0-based row number per non-null ``group_col``, ordered by a hash of ``key_cols``.

    Each group is bucketed by the leading bits of the hash. Buckets are numbered in parallel, then offset
    by the row counts of the preceding buckets, so this scales even if one group holds all rows. The result
    does not depend on the number of buckets. ``rows`` is scanned twice.
    """
    bucket_bits = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )
    bucket_col = unique_column_name(rows, "_lane")
    offset_col = unique_column_name(rows, "_before")
    key_hash = F.xxhash64(*key_cols)
    bucketed = rows.withColumn(bucket_col, F.shiftright(key_hash, 64 - bucket_bits))
    preceding_count = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    ) - F.col(offset_col)
    offsets = (
        bucketed.groupBy(group_col, bucket_col)
        .agg(F.count("*").alias(offset_col))
        .withColumn(offset_col, preceding_count)
    )
    # Sort by bucket first to interleave the groups. Parquet misestimates page sizes if rows keep growing.
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy(bucket_col, group_col).orderBy(key_hash, *key_cols)
        )
        - 1
    )
    return (
        bucketed.join(offsets, [bucket_col, group_col])
        .withColumn(name, F.col(offset_col) + rank_in_bucket)
        .drop(bucket_col, offset_col)
    )
