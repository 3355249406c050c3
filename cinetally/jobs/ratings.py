"""The ratings job: load daily votes, refresh and publish the averages, and serve queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import ExitStack

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.jobs.history import Redelivery, VoteHistory
from cinetally.jobs.incremental import RatingCounts, ReplaceableLatestVotes
from cinetally.jobs.publishing import RATINGS_VIEW, RatingsTable
from cinetally.operators.lookup import join_lookup
from cinetally.operators.votes import (
    complete_votes,
    get_latest_votes,
    compute_movie_averages,
)
from cinetally.schemas import VOTE_KEY
from cinetally.sources.tables import read_lookup
from cinetally.sources.vote_files import read_votes_leniently
from cinetally.store.day_table import DayMetadata
from cinetally.timing import Stopwatch

REPORT_VIEW = "ratings_report"


class RatingsJob:
    """Maintains a vote ``history`` and the ``ratings`` derived from it, both stored under ``root``.

    Loads write to the history, :meth:`refresh` updates the averages, and :meth:`publish` makes them
    visible to queries. All steps can run concurrently. ``stopwatch`` records their durations.

    With ``incremental``, the job also stores the latest vote per key in ``buckets`` buckets, and a refresh
    reads only the days that changed. This pays off once the history is much larger than a single day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        incremental: bool = False,
        buckets: int | None = None,
        view: str = RATINGS_VIEW,
    ) -> None:
        self.spark = spark
        self.root = root
        self.history = VoteHistory(spark, f"{root}/votes")
        self.ratings = RatingsTable(spark, root, view)
        self.latest = ReplaceableLatestVotes(spark, f"{root}/latest", buckets)
        self.stopwatch = Stopwatch()
        self._incremental = incremental
        self._tally = RatingCounts(spark, f"{root}/tally")
        self._refreshing = threading.Lock()

    def load(
        self, votes_root: str, day_pattern: str = ".*", separator: str = ","
    ) -> list[str]:
        """Add or overwrite the days whose folder name fully matches the pattern, and return their labels."""
        with self.stopwatch.measure("load"):
            return self.history.load_files(votes_root, day_pattern, separator)

    def refresh(self) -> None:
        """Update the stored averages to reflect all fully loaded days."""
        with self._refreshing, self.stopwatch.measure("refresh"):
            version = self.history.version()
            if self.ratings.averages.notes().get("history_version") != version:
                self.ratings.store(self._averages(version), history_version=version)

    def reprocess(self, resends: Sequence[Redelivery], resent_votes: DataFrame) -> None:
        """Apply a backlog of resends one at a time, refreshing after each.

        A day's changes span all buckets of the latest votes, so each incremental refresh would need a full
        scan. Multiple resends instead share a single scan that extracts the vote keys they can affect.
        """
        day_metadata = self.history.days()
        pending = [
            r
            for r in resends
            if not day_metadata.get(r.day_label, DayMetadata()).covers(r.resend_id)
        ]
        if self._incremental and len(pending) > 1:
            self._reprocess_in_one_scan(pending, resent_votes)
            return
        for resend in resends:
            self.history.apply_resends([resend], resent_votes)
            self.refresh()

    def publish(
        self, lookup: DataFrame | None = None, cache: bool = False
    ) -> DataFrame:
        """Make the refreshed averages visible to queries. ``lookup`` defaults to the last one used."""
        with self.stopwatch.measure("publish"):
            return self.ratings.publish(lookup, cache)

    def query(self, predicate: str) -> DataFrame:
        """Return the published ratings that satisfy a SQL predicate, highest rated first."""
        return self.ratings.query(predicate)

    def run(
        self,
        votes_root: str,
        lookup_path: str,
        day_pattern: str = ".*",
        separator: str = ",",
    ) -> DataFrame:
        """Load the vote files, refresh the averages and publish them with the given lookup file."""
        with self.stopwatch.measure("ratings job"):
            self.load(votes_root, day_pattern, separator)
            self.refresh()
            return self.publish(read_lookup(self.spark, lookup_path))

    def sync(
        self,
        votes_root: str,
        lookup: DataFrame | None = None,
        day_pattern: str = ".*",
        separator: str = ",",
    ) -> DataFrame:
        """Run the scheduled sync: load new and modified day folders, and publish any unpublished changes.

        Returns a row per day found, with its ``sync_action``, stored metrics and total ``published_votes``.
        """
        with self.stopwatch.measure("load"):
            actions = self.history.sync_files(votes_root, day_pattern, separator)
        self.refresh()
        if not self.ratings.is_published():
            self.publish(lookup)
        day_labels, sync_actions = (
            F.lit(list(x)).cast("array<string>") for x in (actions, actions.values())
        )
        total_votes = (
            self.ratings.averages.read()
            .select(F.zeroifnull(F.sum("number_of_votes")))
            .scalar()
        )
        report = self.history.summary().select(
            "day_label",
            F.map_from_arrays(day_labels, sync_actions)[F.col("day_label")].alias(
                "sync_action"
            ),
            "stored_votes",
            "rating_sum",
            total_votes.alias("published_votes"),
        )
        return report.filter(F.isnotnull("sync_action"))

    def release(self, keep_versions: int = 2) -> list[str]:
        """Clean up data not needed by each table's latest versions or by the next incremental refresh.

        Returns the folders skipped because another run wrote them. These must be deleted manually.
        """
        with self._refreshing:
            baseline_version = self.latest.notes().get("history_version", 0)
            return [
                *self.history.release(keep_versions, [baseline_version]),
                *self._tally.release_with(self.latest, keep_versions),
                *self.ratings.release(keep_versions),
            ]

    def erase(self, accounts: DataFrame) -> list[str]:
        """Delete all votes of each ``user_id`` in ``accounts``, exclude them from future loads, and refresh.

        All earlier versions are released, so the erasure is complete once the returned folders are also
        deleted. Queries reflect it after the next publish.
        """
        rewrites = self.history.erase(accounts)
        with self._refreshing:
            if self.latest.version():
                self.latest.follow_erasure(self.history, rewrites)
                self._tally.follow(self.latest)
                self.latest.rewrite()
        self.refresh()
        return self.release(keep_versions=1)

    def publish_during(
        self,
        loads: Sequence[Callable[[], object]],
        lookup: DataFrame | None = None,
        threads: int = 4,
        interval_seconds: float = 60.0,
    ) -> Iterator[DataFrame]:
        """Run ``loads`` into the history concurrently, yielding published snapshots as they progress.

        Publishes immediately, then whenever a load finishes or the interval elapses. Each snapshot covers
        only complete days, and the last covers every load. If a load fails, the others still finish and
        its exception is raised.
        """
        with ThreadPoolExecutor(threads, thread_name_prefix="load") as pool:
            running = {
                pool.submit(inheritable_thread_target(self.spark)(load))
                for load in loads
            }
            while True:
                self.refresh()
                yield self.publish(lookup)
                if not running:
                    return
                finished, running = wait(running, interval_seconds, FIRST_COMPLETED)
                for future in finished:
                    future.result()

    def _reprocess_in_one_scan(
        self, resends: Sequence[Redelivery], resent_votes: DataFrame
    ) -> None:
        resend_ids, days = map(list, zip(*resends))
        with ExitStack() as stack:
            with self._refreshing, self.stopwatch.measure("pick resent pairs"):
                expected_version = self.history.version()
                self.latest.follow(self.history, expected_version)
                replaced_keys = self.history.read(expected_version, days).select(
                    VOTE_KEY
                )
                resent_keys = resent_votes.filter(
                    F.col("resend_id").isin(resend_ids)
                ).to(replaced_keys.schema)
                latest_subset = stack.enter_context(
                    self.latest.excerpt(replaced_keys.union(resent_keys))
                )
            for resend in resends:
                expected_version += len(
                    self.history.apply_resends([resend], resent_votes)
                )
                with self._refreshing, self.stopwatch.measure("refresh"):
                    version = self.history.version()
                    # A concurrent writer may have added a commit or superseded this one, touching other keys.
                    active_resend_id = self.history.days(version)[
                        resend.day_label
                    ].resend_id
                    if (
                        version != expected_version
                        or active_resend_id not in resend_ids
                    ):
                        latest_subset = None
                    self.latest.follow(self.history, version, latest_subset)
                    if self.ratings.averages.notes().get("history_version") != version:
                        self.ratings.store(
                            self._averages(version), history_version=version
                        )

    def _averages(self, history_version: int) -> DataFrame:
        if not self._incremental:
            return compute_movie_averages(
                get_latest_votes(self.history.read(history_version))
            )
        self.latest.follow(self.history, history_version)
        self._tally.follow(self.latest)
        return self._tally.averages()


def build_lenient_report(
    spark: SparkSession,
    votes_root: str,
    lookup: DataFrame,
    separator: str = ",",
    view: str = REPORT_VIEW,
) -> DataFrame:
    """Compute ratings directly from the files and register them as a temp view, without persisting anything.

    Any line with a parseable rating and timestamp is counted, even if its IDs are padded or missing.
    """
    votes = complete_votes(read_votes_leniently(spark, votes_root, separator=separator))
    join_lookup(
        compute_movie_averages(get_latest_votes(votes)), lookup
    ).createOrReplaceTempView(view)
    return spark.table(view)
