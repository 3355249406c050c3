"""A table that is fully replaced on each write."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cinetally.session import bounded_tasks
from cinetally.sources.filesystem import literal_path
from cinetally.store.commits import State
from cinetally.store.table import VersionedTable, create_empty_df


class SnapshotTable(VersionedTable):
    """Stores each write as a full snapshot. Readers see the previous one until the write commits.

    ``schema`` applies only before the first write. After that, each version has the schema
    it was written with.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self._schema = schema

    def read(self, version: int | None = None) -> DataFrame:
        state = self._log.state(version)
        if not state:
            return create_empty_df(self.spark, self._schema)
        path = literal_path(self._folder.child(state["folder"]))
        return self.spark.read.schema(state["schema"]).parquet(path)

    def write(self, rows: DataFrame, **notes: Any) -> int:
        """Replace the contents with ``rows`` and return the new version."""
        folder = self._folder.new_name("snapshot-")
        with bounded_tasks(rows):
            rows.write.parquet(self._folder.child(folder))
        state = {"folder": folder, "schema": rows.schema.toDDL(), "notes": notes}
        return self._log.commit(lambda _: state)

    def _data_folders(self, state: State) -> list[str]:
        return [state["folder"]]
