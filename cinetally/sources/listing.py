"""Detect new or modified deliveries in a directory from file metadata, without opening the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.sources.filesystem import Folder, literal_path

FILE_SCHEMA = "file string, bytes bigint, modified_ms bigint"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list non-empty files, with the top-level file or directory name as ``delivery``."""
    folder = Folder(spark, path)
    files = spark.read.load(
        literal_path(folder.path), "binaryFile", recursiveFileLookup=True
    )
    return files.select(
        F.col("path").alias("file"),
        F.col("length").alias("bytes"),
        F.unix_millis("modificationTime").alias("modified_ms"),
        folder.source_name(1).alias("delivery"),
    )


def fingerprint_deliveries(files: DataFrame) -> dict[str, int]:
    """Compute a hash per delivery that changes when any of its files is added, removed or modified."""
    fingerprint = F.bit_xor(F.xxhash64("file", "bytes", "modified_ms"))
    return dict(files.groupBy("delivery").agg(fingerprint).collect())
