"""Incremental updates of latest votes and rating counts, without reprocessing the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.jobs.history import VoteHistory
from cinetally.operators.resends import changed_winners
from cinetally.operators.votes import (
    averages_from_histogram,
    get_latest_valid_votes,
    compute_histogram_deltas,
    vote_order,
)
from cinetally.schemas import HISTOGRAM_SCHEMA, VOTE_KEY, VOTE_SCHEMA
from cinetally.sources.vote_files import list_days, read_votes
from cinetally.store.day_table import DayTable, Rewrites, DayMetadata
from cinetally.store.keyed_table import LayerSubset, KeyedTable
from cinetally.store.snapshot_table import SnapshotTable

# Each row stores the rating it replaced, so the upserts serve as a change feed for the rating counts.
LATEST_SCHEMA = f"{VOTE_SCHEMA}, previous_rating double"
DAY_VOTES_TYPE = "array<struct<ts: bigint, rating: double, day_label: string>>"


class LatestVotes(KeyedTable):
    """The latest vote per movie and user, for feeds that never retract votes.

    Merges are idempotent and order-independent.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, path, LATEST_SCHEMA, VOTE_KEY, buckets)

    def merge_votes(self, votes: DataFrame) -> None:
        """Upsert each key's latest valid vote if the key is new or the vote supersedes the stored one."""

        def select_upserts(matched: DataFrame) -> DataFrame:
            should_upsert = F.isnull("stored") | (
                vote_order() > F.struct("stored.ts", "stored.rating")
            )
            return matched.filter(should_upsert).withColumn(
                "previous_rating", F.col("stored.rating")
            )

        self.merge(get_latest_valid_votes(votes), select_upserts)

    def merge_files(
        self, votes_root: str, day_pattern: str = ".*", separator: str = ","
    ) -> list[str]:
        """Merge the matching day folders in a single pass over the table and return their labels."""
        days = list_days(self.spark, votes_root, day_pattern)
        if days:
            self.merge_votes(read_votes(self.spark, votes_root, days, separator))
        return days

    def compared_with(self, version: int) -> DataFrame:
        """Return the current votes, marked ``inserted``, ``updated`` or ``unchanged`` since ``version``."""
        previous_df = self.read(version).select(
            *VOTE_KEY, vote_order().alias("earlier")
        )
        action = (
            F.when(F.isnull("earlier"), "inserted")
            .when(F.col("earlier") != vote_order(), "updated")
            .otherwise("unchanged")
        )
        joined_df = self.read().join(previous_df, VOTE_KEY, "left")
        return joined_df.select(
            "movie_id", "user_id", "rating", "ts", action.alias("merge_action")
        )


class ReplaceableLatestVotes(KeyedTable):
    """The latest vote per movie and user, for a history whose daily partitions can be overwritten.

    Each row also stores the key's latest vote from each of its other days in ``fallbacks``, which is
    usually empty. If an overwrite retracts the current vote, the next most recent one is already
    available, so only the overwritten day needs to be reread.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        schema = f"{LATEST_SCHEMA}, day_label string, fallbacks {DAY_VOTES_TYPE}"
        super().__init__(spark, path, schema, VOTE_KEY, buckets)

    def follow(
        self, history: DayTable, version: int, excerpt: LayerSubset | None = None
    ) -> None:
        """Sync to ``version`` of ``history``, reading only the days that changed since the last call."""
        synced_version = self.notes().get("history_version", 0)
        days = history.changed_days(synced_version, version)
        if not days:
            return
        old_df = history.read(synced_version, days).withColumn("is_new", F.lit(False))
        new_df = history.read(version, days).withColumn("is_new", F.lit(True))
        deliveries_df = old_df.unionByName(new_df)
        changes_df = _compute_vote_changes(
            deliveries_df, days, self.buckets_for(deliveries_df)
        )
        self.merge(
            changes_df,
            _apply_vote_changes,
            delete_where=F.isnull("ts"),
            excerpt=excerpt,
            history_version=version,
        )

    def follow_erasure(self, history: VoteHistory, rewrites: Rewrites) -> None:
        """Sync with ``history`` after ``rewrites`` removed the votes of its erased accounts.

        An erasure rewrites nearly every partition but leaves other users' rows unchanged. If it is the
        only change, the erased accounts' rows are deleted directly, without diffing the partitions.
        """
        synced_version = self.notes().get("history_version", 0)
        version = history.version()
        old = history.days(synced_version)
        new = history.days(version)
        days = history.changed_days(synced_version, version)
        if any(
            rewrites.get(day) != (old.get(day, DayMetadata()).folders, new[day].folders)
            for day in days
        ):
            self.follow(history, version)
        elif days:
            retraction_cols = {
                "previous_rating": F.col("rating"),
                "rating": F.lit(None).cast("double"),
            }
            deletes_df = self.read(matching=history.erased.read()).withColumns(
                retraction_cols
            )
            self.upsert(deletes_df, delete_where=F.lit(True), history_version=version)


def _compute_vote_changes(
    deliveries_df: DataFrame, days: list[str], buckets: int
) -> DataFrame:
    """Return each key's new latest vote for every day where it changed. A null ``ts`` marks a retraction."""
    old_new_filters = ~F.col("is_new"), F.col("is_new")
    change = F.struct("new.ts", "new.rating", "day_label")
    if len(days) == 1:
        # The common single-day case needs only one shuffle.
        changes_df = changed_winners(deliveries_df.groupBy(VOTE_KEY), *old_new_filters)
        return changes_df.withColumn("day_label", F.lit(days[0])).select(
            *VOTE_KEY, F.array(change).alias("edits")
        )
    changes_df = changed_winners(
        deliveries_df.groupBy(*VOTE_KEY, "day_label"), *old_new_filters
    )
    # Match the table's bucketing so the merge and the write can reuse this shuffle.
    changes_df = changes_df.repartition(buckets, *VOTE_KEY)
    # Each key now has at most one row per day. Collecting over a window avoids a needless partial aggregation.
    collected_df = changes_df.withColumn(
        "edits", F.collect_list(change).over(Window.partitionBy(VOTE_KEY))
    )
    return collected_df.filter(
        F.col("day_label") == F.col("edits")[0]["day_label"]
    ).select(*VOTE_KEY, "edits")


def _apply_vote_changes(matched: DataFrame) -> DataFrame:
    stored_latest = F.struct("stored.ts", "stored.rating", "stored.day_label")
    stored_votes = F.coalesce(
        F.array_prepend("stored.fallbacks", stored_latest),
        F.array().cast(DAY_VOTES_TYPE),
    )
    unchanged_votes = F.filter(
        stored_votes,
        lambda vote: ~F.array_contains("edits.day_label", vote["day_label"]),
    )
    incoming_votes = F.filter("edits", lambda vote: vote["ts"].isNotNull())
    # Most keys are new and have no stored votes to retract.
    votes = F.when(F.isnull("stored"), F.col("edits")).otherwise(
        F.concat(unchanged_votes, incoming_votes)
    )
    ranked_df = matched.withColumn("ranked", F.sort_array(votes, asc=False))
    latest_vote = F.get("ranked", 0)
    return ranked_df.select(
        *VOTE_KEY,
        *(latest_vote[name].alias(name) for name in ("rating", "ts", "day_label")),
        F.col("stored.rating").alias("previous_rating"),
        F.slice("ranked", 2, F.size("ranked")).alias("fallbacks"),
    )


class RatingCounts(SnapshotTable):
    """Vote counts per movie and rating, maintained incrementally from a table of latest votes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, HISTOGRAM_SCHEMA)

    def follow(self, latest_votes: KeyedTable) -> None:
        """Apply each unprocessed upsert from ``latest_votes`` to the counts exactly once."""
        synced_version = self.notes().get("latest_version", 0)
        version = latest_votes.version()
        if synced_version == version:
            return
        combined_df = self.read().unionByName(
            compute_histogram_deltas(latest_votes.changes(synced_version, version))
        )
        counts_df = combined_df.groupBy("movie_id", "rating").agg(
            F.sum("votes").alias("votes")
        )
        self.write(counts_df.filter(F.col("votes") > 0), latest_version=version)

    def release_with(self, latest_votes: KeyedTable, keep_versions: int) -> list[str]:
        """Expire old versions of this table and ``latest_votes``, retaining any unprocessed upserts."""
        pending_versions = range(
            self.notes().get("latest_version", 0) + 1, latest_votes.version() + 1
        )
        return latest_votes.release(keep_versions, pending_versions) + self.release(
            keep_versions
        )

    def averages(self) -> DataFrame:
        return averages_from_histogram(self.read())
