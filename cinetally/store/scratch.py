"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cinetally.session import bounded_tasks, is_local, setting
from cinetally.sources.filesystem import TemporaryFolder, literal_path, unique_name

DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_steps_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "steps_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, where it defaults to a temporary folder that is
    removed when Python exits.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_folder().name}"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cinetally-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch space in the shared folder."""
    with _lock:
        parent = get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, parent)
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, parent, "cinetally")
        return (_steps_folder.get() or _application_folders[key]).child(
            f"{prefix}-{unique_name()}"
        )


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size statistics,
    so a later join can broadcast a small result without first shuffling the other side.
    """
    return _write_and_reread(rows, scratch_path(rows.sparkSession, prefix))


def materialize_steps(
    spark: SparkSession, build_fn: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and clean up its intermediate tables and shuffle files."""
    path = scratch_path(spark, prefix)
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"cinetally-{prefix}")
    token = _steps_folder.set(folder)
    try:
        with setting(spark, DROP_SHUFFLE_FILES, "true"):
            return _write_and_reread(build_fn(), path)
    finally:
        _steps_folder.reset(token)
        folder.remove()


def _write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    with bounded_tasks(rows):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def remove_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch tables, invalidating any DataFrames that depend on them."""
    with _lock:
        app_id = spark.sparkContext.applicationId
        for key in [key for key in _application_folders if key[0] == app_id]:
            _application_folders.pop(key).remove()
