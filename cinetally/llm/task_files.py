"""Task-level file I/O for formats that Spark has no writer for.

Each task attempt writes to unique file names and reports them. Spark commits the entries from successful
attempts as a manifest, so orphaned files from failed or speculative attempts are never read.
The folder must be on a file system that PyArrow can open: a shared mount, HDFS, S3, GCS or Azure.
"""

import io
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.sources.filesystem import Folder, literal_path

MANIFEST = "manifest"
BUFFER_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def write_files(
    df: DataFrame,
    path: str,
    write_partition: Callable[[str, Batches], Batches],
    manifest_schema: str,
) -> DataFrame:
    """Run ``write_partition(folder, batches)`` on each partition, then commit and return the manifest.

    ``write_partition`` yields rows matching ``manifest_schema``, whose ``file`` column is a name relative
    to the folder. Fails if the folder already has a manifest.
    """
    folder = Folder(df.sparkSession, path).path
    df.mapInArrow(
        lambda batches: write_partition(folder, batches), manifest_schema
    ).write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(df.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return a folder's committed files, each with its full ``path``."""
    folder = Folder(spark, path)
    manifest = spark.read.parquet(literal_path(folder.child(MANIFEST)))
    return manifest.withColumn("path", F.concat(F.lit(folder.child("")), "file"))


def read_files(
    files: DataFrame, read_file: Callable[[dict], Batches], schema: str
) -> DataFrame:
    """Run ``read_file`` on each row of ``files``, with roughly one file per task."""

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry)

    return files.repartitionByRange(max(files.count(), 1), "path").mapInArrow(
        read_partition, schema
    )


def make_part_names(file_index: int) -> tuple[str, str]:
    """Return two names for this task's file: one stable across attempts and one unique to this attempt."""
    task_context = TaskContext.get()
    part_name = f"part-{task_context.partitionId():05d}-{file_index:04d}"
    return part_name, f"{part_name}-attempt-{task_context.taskAttemptId()}"


def create_file(path: str) -> BinaryIO:
    filesystem, fs_path = _resolve_path(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=BUFFER_BYTES
    )


def open_file(path: str) -> BinaryIO:
    filesystem, fs_path = _resolve_path(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), BUFFER_BYTES)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path string (an unescaped URI) to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))
