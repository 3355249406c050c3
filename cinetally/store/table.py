"""Base class and shared helpers for versioned tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinetally.sources.filesystem import Folder
from cinetally.store.commits import CommitLog, State


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from query plans."""
    fields = StructType.fromDDL(schema).fields
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


class VersionedTable(ABC):
    """Base class for tables stored as data folders under ``path`` and tracked by a commit log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._log = CommitLog(spark, self._folder.path)

    def version(self) -> int:
        """Return the latest version, or 0 before the first write."""
        return self._log.version()

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the custom metadata committed with the data, such as a writer's progress."""
        return self._log.state(version).get("notes", {})

    @abstractmethod
    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later commits do not affect the result."""

    def superseded_folders(
        self, keep_from: int, pinned_versions: Collection[int] = ()
    ) -> list[str]:
        """List existing data folders not referenced by versions >= ``keep_from`` or by ``pinned_versions``."""
        return [
            self._folder.child(name)
            for name in self._superseded(keep_from, pinned_versions)
        ]

    def release(
        self, keep_versions: int, pinned_versions: Collection[int] = ()
    ) -> list[str]:
        """Vacuum data not referenced by the latest ``keep_versions`` versions or by ``pinned_versions``.

        Only folders written by this run are deleted. Folders from other runs are returned for an
        operator to delete. Uncommitted writes are not affected.
        """
        if keep_versions < 1:
            raise ValueError("at least the newest version must be kept")
        superseded = self._superseded(
            self.version() - keep_versions + 1, pinned_versions
        )
        for name in superseded:
            self._folder.remove_own(name)
        return [
            self._folder.child(name) for name in superseded if self._folder.exists(name)
        ]

    def _superseded(
        self, keep_from: int, pinned_versions: Collection[int]
    ) -> list[str]:
        latest_version = self.version()
        expired, retained = set(), set()
        for version in range(1, latest_version + 1):
            is_retained = (
                version >= min(keep_from, latest_version) or version in pinned_versions
            )
            (retained if is_retained else expired).update(
                self._data_folders(self._log.state(version))
            )
        return list(filter(self._folder.exists, sorted(expired - retained)))

    @abstractmethod
    def _data_folders(self, state: State) -> list[str]:
        """Return the data folders referenced by ``state``, relative to the table path."""
