"""A merge-on-read table with one row per key that supports upserts without a full rewrite or shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.session import bounded_tasks, estimate_input_bytes, task_slots
from cinetally.sources.filesystem import literal_path
from cinetally.sources.layout import file_bucket_id
from cinetally.store.commits import ConcurrentUpdateError, State
from cinetally.store.scratch import cached
from cinetally.store.table import VersionedTable, create_empty_df

# A single task sorts each bucket, which needs over ten times the bucket's on-disk size.
BUCKET_BYTES = 8 << 20
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
MAX_HASHED_KEYS_PER_BUCKET = 1_000_000


class LayerSubset(NamedTuple):
    """Uncommitted ``layers`` containing the rows of ``source_layers`` for a subset of keys."""

    source_layers: list[str]
    layers: list[str]

    def narrow(self, state: State) -> State:
        """Return ``state`` with this subset replacing its source layers, unless they have been rewritten."""
        num_source_layers = len(self.source_layers)
        if state["layers"][:num_source_layers] != self.source_layers:
            return state
        return state | {"layers": self.layers + state["layers"][num_source_layers:]}


class KeyedTable(VersionedTable):
    """A Spark table bucketed and sorted by ``keys``, with one partition (layer) per upsert.

    A key's current row is in the latest layer containing it. All layers use the same bucketing, so
    deduplicating and joining on the keys do not shuffle the table, and one row per key in each layer
    prevents bucket skew. The initial bucket count is ``buckets``, estimated from the first input's size
    by default. The table is rebucketed whenever it needs at least four times as many buckets. Layers
    are compacted when their count exceeds ``max_layers``.

    Supports a single writer. A concurrent write raises :class:`ConcurrentUpdateError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int | None = None,
        max_layers: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self._schema = schema
        self._empty = create_empty_df(spark, schema)
        self._keys = list(keys)
        self._first_buckets = buckets
        self._max_layers = max_layers
        self._declared: dict[str, set[str]] = {}

    def buckets(self) -> int | None:
        """Return the bucket count of the latest version, or None before the first write."""
        return self._log.state().get("buckets")

    def buckets_for(self, rows: DataFrame) -> int:
        """Return the bucket count that would be used to write ``rows``."""
        num_buckets = self.buckets() or self._first_buckets
        return num_buckets or max(
            task_slots(self.spark),
            min(MAX_BUCKETS, estimate_input_bytes(rows) // BUCKET_BYTES),
        )

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally semi-joined with ``matching`` on the key columns it contains."""
        state = self._log.state(version)
        return self._live_rows(state, F.lit(True), matching)

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return all rows upserted in ``(from_version, to_version]``, including tombstones."""
        states = (
            self._log.state(version)
            for version in range(from_version + 1, to_version + 1)
        )
        paths = [
            self._folder.child(f"layer={layer}")
            for state in states
            for layer in state["upserted"]
        ]
        reader = self.spark.read.schema(self._schema)
        return reader.parquet(*map(literal_path, paths)) if paths else self._empty

    def upsert(
        self, rows: DataFrame, delete_where: Column | None = None, **notes: Any
    ) -> None:
        """Upsert ``rows``, which must have unique keys. Rows matching ``delete_where`` delete their key."""
        self._add_layer(self._log.state(), rows, delete_where, notes)

    def merge(
        self,
        source_df: DataFrame,
        resolve_fn: Callable[[DataFrame], DataFrame],
        delete_where: Column | None = None,
        excerpt: LayerSubset | None = None,
        **notes: Any,
    ) -> None:
        """Merge ``source_df`` with the existing rows, reading only the affected buckets.

        ``source_df`` must have unique, non-null keys. ``resolve_fn`` receives it with each key's current
        row in the struct column ``stored`` (null for new keys) and returns the rows to upsert.
        If given, ``excerpt`` is read instead of the full table and must cover all source keys.
        """
        base_state = self._log.state()
        if not base_state.get("layers"):
            joined_df = source_df.withColumn(
                "stored", F.lit(None).cast(self._empty.schema)
            )
            self._add_layer(base_state, resolve_fn(joined_df), delete_where, notes)
            return
        bucket_id = F.pmod(F.hash(*self._keys), F.lit(base_state["buckets"]))
        first_key = F.col(self._keys[0])
        source_df = source_df.repartition(base_state["buckets"], *self._keys)
        with bounded_tasks(source_df), cached(source_df):
            stats_df = source_df.select(
                F.count("*"),
                F.collect_set(bucket_id),
                F.min(first_key),
                F.max(first_key),
            )
            ((row_count, affected_buckets, min_key, max_key),) = stats_df.collect()
            if row_count == 0:
                self._commit(base_state, upserted=[], notes=notes)
                return
            join_strategy = _choose_join_strategy(row_count, len(affected_buckets))
            scan_filter = first_key.between(min_key, max_key)
            # Spark evaluates the file name filter per row, so add it only when it prunes some files.
            if len(affected_buckets) < base_state["buckets"]:
                scan_filter &= file_bucket_id().isin(affected_buckets)
            scan_state = excerpt.narrow(base_state) if excerpt else base_state
            current_df = self._live_rows(
                scan_state,
                scan_filter,
                source_df.select(self._keys).hint(join_strategy),
            )
            stored_df = current_df.select(
                *self._keys, F.struct(*current_df.columns).alias("stored")
            )
            joined_df = source_df.join(
                stored_df.hint(join_strategy), self._keys, "left"
            )
            self._add_layer(base_state, resolve_fn(joined_df), delete_where, notes)

    @contextmanager
    def excerpt(self, keys: DataFrame) -> Iterator[LayerSubset]:
        """Copy the rows for ``keys`` to a temporary layer so that merges in the block share one scan."""
        version, layers = self.version(), []
        state = self._log.state(version)
        if state.get("layers"):
            buckets = state["buckets"]
            keys_df = (
                keys.select(self._keys).distinct().repartition(buckets, *self._keys)
            )
            with bounded_tasks(keys_df), cached(keys_df):
                join_strategy = _choose_join_strategy(keys_df.count(), buckets)
                subset_df = self._live_rows(
                    state, F.lit(True), keys_df.hint(join_strategy)
                )
                layers = self._write_layer(subset_df, F.lit(False), buckets, version)
        try:
            yield LayerSubset(state.get("layers", []), layers)
        finally:
            for layer in layers:
                self._folder.remove_own(f"layer={layer}")

    def rewrite(self, buckets: int | None = None) -> None:
        """Compact into one layer without superseded rows or tombstones, optionally changing ``buckets``."""
        base_state = self._log.state()
        if base_state.get("layers"):
            buckets = buckets or base_state["buckets"]
            layers = self._write_layer(
                self._live_rows(base_state, F.lit(True)), F.lit(False), buckets
            )
            self._commit(base_state, layers=layers, upserted=[], buckets=buckets)

    def _add_layer(
        self,
        base_state: State,
        rows: DataFrame,
        delete_where: Column | None,
        notes: dict[str, Any],
    ) -> None:
        buckets = base_state.get("buckets") or self.buckets_for(rows)
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        new_layers = self._write_layer(rows, is_deleted, buckets)
        layers = base_state.get("layers", []) + new_layers
        self._commit(
            base_state, layers=layers, upserted=new_layers, notes=notes, buckets=buckets
        )
        self._keep_in_shape()

    def _keep_in_shape(self) -> None:
        """Rebucket or compact as needed. Compaction skips the base layer until deltas reach 25% of its size."""
        state = self._log.state()
        layer_sizes = [
            self._folder.size(folder) for folder in self._data_folders(state)
        ]
        target_buckets = min(MAX_BUCKETS, sum(layer_sizes) // BUCKET_BYTES)
        if target_buckets >= 4 * state["buckets"]:
            self.rewrite(target_buckets)
        elif (
            len(layer_sizes) > self._max_layers
            and 4 * sum(layer_sizes[1:]) >= layer_sizes[0]
        ):
            self.rewrite()
        elif len(layer_sizes) > self._max_layers:
            base_layer, *delta_layers = state["layers"]
            compacted_df = self._newest(self._scan(delta_layers, state["buckets"]))
            layers = [
                base_layer,
                *self._write_layer(compacted_df, F.col("is_deleted"), state["buckets"]),
            ]
            self._commit(state, layers=layers, upserted=[])

    def _live_rows(
        self, state: State, within: Column, keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not state.get("layers"):
            return self._empty
        df = self._scan(state["layers"], state["buckets"]).filter(within)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if len(state["layers"]) > 1:
            df = self._newest(df)
        return df.filter(~F.col("is_deleted")).select(self._empty.columns)

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*rows.drop(*self._keys, "layer").columns)
        latest_df = rows.groupBy(self._keys).agg(
            F.max_by(values, "layer").alias("newest")
        )
        return latest_df.select(*self._keys, "newest.*")

    def _declare(self, buckets: int) -> str:
        """Register a catalog table that exposes the bucketing to Spark, and return its name.

        The commit log is the source of truth, so any application can recreate the catalog entry.
        """
        identity = f"{self._folder.path} {self._schema} {self._keys} {buckets}"
        name = f"cinetally_{hashlib.sha256(identity.encode()).hexdigest()[:24]}"
        if name not in self._declared:
            keys = ", ".join(self._keys)
            location = self._folder.path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({self._schema}, is_deleted boolean, layer string)
                    USING parquet
                    PARTITIONED BY (layer)
                    CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS
                    LOCATION '{location}'"""
            )
            self._declared[name] = set()
        return name

    def _scan(self, layers: list[str], buckets: int) -> DataFrame:
        name = self._declare(buckets)
        if unregistered_layers := set(layers) - self._declared[name]:
            partitions = " ".join(
                f"PARTITION (layer = '{layer}')" for layer in unregistered_layers
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
            self._declared[name] |= unregistered_layers
        return self.spark.table(name).filter(F.col("layer").isin(layers))

    def _write_layer(
        self,
        rows: DataFrame,
        is_deleted: Column,
        buckets: int,
        version: int | None = None,
    ) -> list[str]:
        """Write a layer ordered at ``version`` (default: next). Return ``[layer]``, or ``[]`` if empty."""
        version = version or self.version() + 1
        name = self._declare(buckets)
        folder = self._folder.new_name(f"layer={version:012d}-")
        layer = folder.removeprefix("layer=")
        # Spark skips this shuffle if the input already has one partition per bucket.
        bucketed_df = rows.repartition(buckets, *self._keys).select(
            *self._empty.columns, is_deleted
        )
        insert_sql = (
            f"INSERT INTO {name} PARTITION (layer = '{layer}') SELECT * FROM {{rows}}"
        )
        with bounded_tasks(rows):
            rows.sparkSession.sql(insert_sql, rows=bucketed_df)
        self._declared[name].add(layer)
        return [layer] if self._folder.exists(folder) else []

    def _commit(self, base_state: State, **updates: Any) -> None:
        def apply_updates(state: State) -> State:
            if state != base_state:
                raise ConcurrentUpdateError(self._folder.path)
            return state | updates

        self._log.commit(apply_updates)

    def _data_folders(self, state: State) -> list[str]:
        return [f"layer={layer}" for layer in state["layers"]]


def _choose_join_strategy(keys: int, buckets: int) -> str:
    """Choose a shuffle hash join, which avoids sorting the table, if each bucket's keys fit in memory."""
    return "shuffle_hash" if keys <= buckets * MAX_HASHED_KEYS_PER_BUCKET else "merge"
