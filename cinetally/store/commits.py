"""Commit log of numbered JSON files that list the data folders in each table version."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from cinetally.sources.filesystem import Folder

State = dict[str, Any]

_commit_lock = threading.Lock()


class ConcurrentUpdateError(RuntimeError):
    """Raised when another writer modifies a table between a read and the commit based on it."""


class CommitLog:
    """Tracks a table's versions, numbered from 1. Version 0 is the table before any commit.

    A lock serializes commits within an application. Concurrent applications require a file system
    whose rename fails if the target exists, such as HDFS; otherwise use a single writing application.
    """

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._folder = Folder(spark, f"{table_path}/_commits")
        self._seen = 0

    def version(self) -> int:
        """Return the latest version, using O(log n) existence checks instead of a directory listing."""
        version, step = self._seen, 1
        while step:
            if self._folder.exists(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen = version
        return version

    def state(self, version: int | None = None) -> State:
        """Return the state committed at ``version`` (default: latest)."""
        version = self.version() if version is None else version
        return (
            json.loads(self._folder.read_text(_commit_file_name(version)))
            if version
            else {}
        )

    def commit(self, update_fn: Callable[[State], State]) -> int:
        """Apply ``update_fn`` to the latest state, commit the result and return its version.

        ``update_fn`` is retried if another writer commits first. No new version is created if the
        state is unchanged.
        """
        with _commit_lock:
            while True:
                version = self.version()
                current_state = self.state(version)
                new_state = update_fn(current_state)
                if new_state == current_state:
                    return version
                file_name = _commit_file_name(version + 1)
                if self._folder.create_text(
                    file_name, json.dumps(new_state, indent=1, sort_keys=True)
                ):
                    return version + 1
                if not self._folder.exists(file_name):
                    raise OSError(f"could not create {self._folder.child(file_name)}")


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
