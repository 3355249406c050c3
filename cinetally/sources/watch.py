"""Streaming file sources. Files must be complete when they appear, so move them in atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cinetally.sources.filesystem import literal_path

# Moved files keep their modification time and must not be skipped because of their age.
MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive stream reader that processes each new file once, regardless of its age."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they are moved into ``folder`` or its subfolders."""
    return (
        create_file_stream_reader(spark, max_files_per_batch)
        .schema(schema)
        .parquet(literal_path(str(folder)))
    )
