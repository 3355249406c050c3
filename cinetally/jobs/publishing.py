"""Storing average ratings and publishing them as the ratings view."""

from __future__ import annotations

import threading
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators.lookup import LOOKUP_COLUMNS, join_lookup, prefix_columns
from cinetally.operators.queries import run_ratings_query
from cinetally.schemas import AVERAGES_SCHEMA
from cinetally.store.snapshot_table import SnapshotTable

RATINGS_VIEW = "ratings"


class RatingsTable:
    """Average ratings stored as one row per movie and joined to a lookup table at read time.

    Storing and publishing are separate steps. A publication pins one version of the averages and
    snapshots the lookup, so readers see no changes until the next publication, even if the source
    files change. Other applications can read it by opening the same ``root``.
    """

    def __init__(
        self, spark: SparkSession, root: str, view_name: str = RATINGS_VIEW
    ) -> None:
        self.spark = spark
        self.averages = SnapshotTable(spark, f"{root}/averages", AVERAGES_SCHEMA)
        lookup_schema = ", ".join(f"{name} string" for name in LOOKUP_COLUMNS)
        self.publications = SnapshotTable(spark, f"{root}/publications", lookup_schema)
        self._view = view_name
        self._cached: DataFrame | None = None
        self._publishing = threading.Lock()

    def store(self, averages_df: DataFrame, **metadata: Any) -> None:
        """Write new averages sorted by ``movie_id`` so that point lookups skip nearly all files."""
        self.averages.write(averages_df.orderBy("movie_id"), **metadata)

    def with_lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Join the latest stored averages, published or not, to a caller-supplied lookup."""
        return join_lookup(self.averages.read(), lookup_df)

    def publish(
        self, lookup_df: DataFrame | None = None, cache: bool = False
    ) -> DataFrame:
        """Publish the stored averages with ``lookup_df``, which defaults to the last published lookup.

        This also replaces the global temp view ``global_temp.ratings``. Averages are not
        recomputed. If ``cache`` is set, the ratings are cached on the executors until the next
        publication. Returns the published ratings.
        """
        with self._publishing:
            lookup_df = (
                self.publications.read()
                if lookup_df is None
                else prefix_columns(lookup_df)
            )
            version = self.publications.write(
                lookup_df, averages_version=self.averages.version()
            )
            ratings_df = self.published(version)
            ratings_df.createOrReplaceGlobalTempView(self._view)
            if self._cached is not None:
                self._cached.unpersist()
            self._cached = ratings_df.persist() if cache else None
            return ratings_df

    def published(self, version: int | None = None) -> DataFrame:
        """Return the ratings published at ``version`` (default: latest). Empty before the first publication."""
        version = self.publications.version() if version is None else version
        averages_df = self.averages.read(
            self.publications.notes(version).get("averages_version", 0)
        )
        return join_lookup(averages_df, self.publications.read(version))

    def is_published(self) -> bool:
        """Check whether the latest stored averages have been published."""
        return (
            self.publications.notes().get("averages_version") == self.averages.version()
        )

    def release(self, keep_versions: int) -> list[str]:
        """Expire old lookup snapshots and any old averages that no retained publication references.

        Returns the folders that were not deleted because another run wrote them.
        """
        with self._publishing:
            retained_versions = range(self.publications.version(), 0, -1)[
                :keep_versions
            ]
            pinned_versions = {
                self.publications.notes(version)["averages_version"]
                for version in retained_versions
            }
            return self.publications.release(keep_versions) + self.averages.release(
                keep_versions, pinned_versions
            )

    def view(self) -> DataFrame:
        """Return the current contents of the global temp view."""
        database = self.spark.conf.get("spark.sql.globalTempDatabase")
        return self.spark.table(f"{database}.{self._view}")

    def query(self, predicate: str) -> DataFrame:
        """Return the published ratings that match a SQL predicate, highest rated first."""
        return run_ratings_query(self.published(), predicate)
