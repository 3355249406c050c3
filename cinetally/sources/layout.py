"""Exports with a specific physical layout: sorted files and votes bucketed by movie."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.sources.filesystem import Folder, literal_path, unique_name

MOVIE_BUCKETS = 200


def write_compact(
    rows: DataFrame, order: Sequence[Column | str], path: str, files: int = 1
) -> None:
    """Write a small table to a new directory as a single sorted file.

    If the data is too large for one task to sort, increase ``files`` to range-partition it into
    globally sorted files.
    """
    write_sorted_partitions(
        rows.repartitionByRange(files, *order).sortWithinPartitions(*order), path
    )


def write_sorted_partitions(sorted_rows: DataFrame, path: str) -> None:
    """Write sorted rows as one file per partition, as :func:`read_with_row_numbers` expects."""
    sorted_rows.write.option("maxRecordsPerFile", 0).parquet(str(path))


def read_with_row_numbers(
    spark: SparkSession, path: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Read sorted Parquet files and add ``row_no``, a 1-based row number across all files.

    Numbering restarts for each group in ``group_cols``, which must be a prefix of the sort order. The
    window runs over per-file row counts only, so the rows are never shuffled to a single partition.
    """
    df = spark.read.parquet(literal_path(str(path)))
    file_no = F.split_part("_metadata.file_name", F.lit("-"), F.lit(2)).cast("int")
    indexed_rows = df.select(
        "*", file_no.alias("_file"), F.col("_metadata.row_index").alias("_index")
    )
    join_keys = [*group_cols, "_file"]
    file_stats = indexed_rows.groupBy(join_keys).agg(
        F.max("_index").alias("_last"), F.count("*").alias("_rows")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_file")
    )
    offsets = file_stats.select(
        F.struct(join_keys).alias("_run"),
        (cumulative_count - F.col("_last")).alias("_offset"),
    )
    with_offsets = indexed_rows.withColumn("_run", F.struct(join_keys)).join(
        offsets, "_run"
    )
    return with_offsets.select(
        (F.col("_index") + F.col("_offset")).alias("row_no"), *df.columns
    )


def write_bucketed_by_movie(
    votes: DataFrame, table: str, path: str, buckets: int = MOVIE_BUCKETS
) -> None:
    """Save a new table bucketed by movie, with each file sorted by movie and user.

    Bucket pruning lets a filter on one movie read a single bucket. A bucket skewed by a very popular
    movie is written by multiple tasks as multiple files.
    """
    bucket_id = F.pmod(F.hash("movie_id"), F.lit(buckets))
    with_partition_id = votes.withColumn("_origin", F.spark_partition_id())
    repartitioned = with_partition_id.repartitionByRange(bucket_id, "_origin").drop(
        "_origin"
    )
    writer = repartitioned.write.bucketBy(buckets, "movie_id").sortBy(
        "movie_id", "user_id"
    )
    writer.saveAsTable(
        table, format="parquet", path=Folder(votes.sparkSession, path).path
    )


def materialize_bucketed_by_movie(
    votes: DataFrame, path: str, buckets: int = MOVIE_BUCKETS
) -> DataFrame:
    """Write votes with :func:`write_bucketed_by_movie` without leaving a catalog entry.

    The returned DataFrame retains its bucketing metadata.
    """
    spark = votes.sparkSession
    table = f"cinetally_{unique_name()}"
    write_bucketed_by_movie(votes, table, path, buckets)
    bucketed = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return bucketed


def file_bucket_id() -> Column:
    """Extract the bucket ID from a bucketed table's file names. Filtering on it prunes whole files."""
    stem = F.substring_index("_metadata.file_name", ".", 1)
    return F.substring_index(stem, "_", -1).try_cast("int")
