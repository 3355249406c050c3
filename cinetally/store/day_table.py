"""A table partitioned by delivery day, where each partition can be overwritten independently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinetally.session import bounded_tasks
from cinetally.sources.filesystem import literal_path
from cinetally.store.commits import State
from cinetally.store.table import VersionedTable, create_empty_df

# The folder name that Spark uses for a null or empty partition value.
UNLABELLED_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDERS_PER_DAY = 16

Rewrites = dict[str, tuple[list[str], list[str]]]


@dataclass(frozen=True)
class DayMetadata:
    """A day partition's data folders and provenance: resend ID, load run and source file fingerprint."""

    folders: list[str] = field(default_factory=list)
    resend_id: int | None = None
    run: int | None = None
    fingerprint: int | None = None

    def covers(self, resend_id: int | None) -> bool:
        """Return whether ``resend_id`` or a later resend has already been applied to this day."""
        return None not in (resend_id, self.resend_id) and self.resend_id >= resend_id


class DayTable(VersionedTable):
    """A Parquet table partitioned by ``day_label``, which is appended to the columns of ``schema``.

    Multiple threads can write different days concurrently while others read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self._schema = f"{schema}, day_label string"

    def days(self, version: int | None = None) -> dict[str, DayMetadata]:
        """Return partition metadata by day label. A day that was delivered empty has no folders."""
        return _parse_day_metadata(self._log.state(version))

    def describe_days(self, version: int | None = None) -> DataFrame:
        """Return one row per stored day, with its current ``resend_id`` and ``finished_in_run``."""
        partitions = self.days(version)
        columns = {
            "day_label": pa.array(partitions.keys(), pa.string()),
            "resend_id": pa.array(
                [day.resend_id for day in partitions.values()], pa.int64()
            ),
            "finished_in_run": pa.array(
                [day.run for day in partitions.values()], pa.int32()
            ),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def changed_days(self, from_version: int, to_version: int) -> list[str]:
        """Return the labels of the days whose data folders differ between two versions."""
        before = self.days(from_version)
        after = self.days(to_version)
        return [
            label
            for label, day in after.items()
            if day.folders != before.get(label, DayMetadata()).folders
        ]

    def read(
        self, version: int | None = None, days: Iterable[str] | None = None
    ) -> DataFrame:
        """Read ``days`` (default: all). Other partitions are pruned without listing their files."""
        partitions = self.days(version)
        selected_days = partitions if days is None else partitions.keys() & set(days)
        return self._read(
            [
                folder
                for day in sorted(selected_days)
                for folder in partitions[day].folders
            ]
        ).drop("write_id")

    def read_all_versions(self) -> DataFrame:
        """Read all rows still in storage, including superseded ones, with the ``version`` that added them."""
        folder_versions = {}
        for version in range(self.version(), 0, -1):
            folder_versions |= dict.fromkeys(
                self._data_folders(self._log.state(version)), version
            )
        write_versions = {
            folder.partition("/")[0].removeprefix("write_id="): v
            for folder, v in folder_versions.items()
        }
        versions = pa.array(write_versions.values(), pa.int32())
        columns = {
            "write_id": pa.array(write_versions.keys(), pa.string()),
            "version": versions,
        }
        df = self._read(list(filter(self._folder.exists, folder_versions)))
        return df.join(self.spark.createDataFrame(pa.table(columns)), "write_id").drop(
            "write_id"
        )

    def read_matching(self, day_pattern: str) -> DataFrame:
        """Read the days whose label fully matches the regex ``day_pattern``."""
        version = self.version()
        return self.read(
            version, filter(re.compile(day_pattern).fullmatch, self.days(version))
        )

    def replace_days(
        self,
        rows: DataFrame,
        days: Iterable[str] = (),
        resend_ids: Mapping[str, int] | None = None,
        run: int | None = None,
        fingerprints: Mapping[str, int] | None = None,
    ) -> None:
        """Add or overwrite the day partitions in ``rows`` in a single commit.

        Any day in ``days`` without rows becomes empty. A day in ``resend_ids`` is skipped if that
        resend or a later one has already been applied.
        """
        new_folders = {day: [] for day in days} | self._write(rows)

        def overwrite_partitions(state: State) -> State:
            partitions = _parse_day_metadata(state)
            for day, folders in new_folders.items():
                resend_id = (resend_ids or {}).get(day)
                if not partitions.get(day, DayMetadata()).covers(resend_id):
                    partitions[day] = DayMetadata(
                        folders, resend_id, run, (fingerprints or {}).get(day)
                    )
            return _with_days(state, partitions)

        self._log.commit(overwrite_partitions)

    def append_batch(self, rows: DataFrame, stream_id: str, batch_id: int) -> None:
        """Append a micro-batch to its day partitions, skipping it if it is already committed.

        Each batch adds a folder. Days with too many folders are compacted once a batch no longer
        writes to them, which keeps commit files and file listings small.
        """
        last_batch_key = f"last batch of {stream_id}"
        if self.notes().get(last_batch_key, -1) >= batch_id:
            return
        new_folders = self._write(rows)

        def append_folders(state: State) -> State:
            if state.get("notes", {}).get(last_batch_key, -1) >= batch_id:
                return state
            partitions = _parse_day_metadata(state)
            for day, folders in new_folders.items():
                existing = partitions.get(day, DayMetadata())
                partitions[day] = replace(existing, folders=existing.folders + folders)
            return _with_notes(
                _with_days(state, partitions), {last_batch_key: batch_id}
            )

        version = self._log.commit(append_folders)
        for label, day in self.days(version).items():
            if label not in new_folders and len(day.folders) > MAX_FOLDERS_PER_DAY:
                self.rewrite_days([label], lambda rows: rows)

    def add_notes(self, **notes: object) -> None:
        """Record ``notes`` in a metadata-only commit."""
        self._log.commit(lambda state: _with_notes(state, notes))

    def rewrite_days(
        self, labels: list[str], transform_fn: Callable[[DataFrame], DataFrame]
    ) -> Rewrites:
        """Rewrite the given days using ``transform_fn``, skipping any that are modified concurrently.

        Returns the input and output folders for each day.
        """
        version = self.version()
        base_partitions = self.days(version)
        new_folders = self._write(transform_fn(self.read(version, labels)))

        def replace_folders(state: State) -> State:
            partitions = _parse_day_metadata(state)
            for label in labels:
                if partitions[label] == base_partitions[label]:
                    partitions[label] = replace(
                        partitions[label], folders=new_folders.get(label, [])
                    )
            return _with_days(state, partitions)

        self._log.commit(replace_folders)
        return {
            label: (base_partitions[label].folders, new_folders.get(label, []))
            for label in labels
        }

    def _read(self, folders: list[str]) -> DataFrame:
        schema = f"{self._schema}, write_id string"
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [literal_path(self._folder.child(folder)) for folder in folders]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        """Stage ``rows`` in uncommitted folders and return those folders by day."""
        folder = self._folder.new_name("write_id=")
        typed_df = rows.to(StructType.fromDDL(self._schema))
        with bounded_tasks(typed_df):
            typed_df.write.partitionBy("day_label").parquet(self._folder.child(folder))
        new_folders = {
            unquote(name.removeprefix("day_label=")): [f"{folder}/{name}"]
            for name in self._folder.subfolders(folder)
            if name.startswith("day_label=")
        }
        if UNLABELLED_PARTITION in new_folders:
            raise ValueError(
                "every row needs a day_label that is neither null nor empty"
            )
        return new_folders

    def _data_folders(self, state: State) -> list[str]:
        return [
            folder
            for day in _parse_day_metadata(state).values()
            for folder in day.folders
        ]


def _parse_day_metadata(state: State) -> dict[str, DayMetadata]:
    return {label: DayMetadata(**day) for label, day in state.get("days", {}).items()}


def _with_days(state: State, days: Mapping[str, DayMetadata]) -> State:
    return state | {"days": {label: asdict(day) for label, day in days.items()}}


def _with_notes(state: State, notes: Mapping[str, object]) -> State:
    return state | {"notes": {**state.get("notes", {}), **notes}}
