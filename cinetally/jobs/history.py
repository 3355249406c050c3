"""Loading and overwriting daily partitions of the vote history."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators.votes import collect_day_labels, filter_valid_votes
from cinetally.schemas import VOTE_COLUMNS, VOTE_SCHEMA
from cinetally.sources.listing import FILE_SCHEMA, fingerprint_deliveries, list_files
from cinetally.sources.vote_files import list_days, read_votes
from cinetally.store.day_table import DayTable, Rewrites, DayMetadata
from cinetally.store.snapshot_table import SnapshotTable


class Redelivery(NamedTuple):
    """An event recording that a day's data was redelivered."""

    resend_id: int
    day_label: str


def list_redeliveries(resend_log_df: DataFrame) -> list[Redelivery]:
    """Collect redelivery events, oldest first. The log has one row per delivery, regardless of its size."""
    return sorted(
        Redelivery(*row) for row in resend_log_df.select(*Redelivery._fields).collect()
    )


class DeliveryTable(DayTable):
    """A day-partitioned table built by applying :meth:`derive` to each delivery's votes independently."""

    def derive(self, votes_df: DataFrame) -> DataFrame:
        """Transform valid votes into the rows to store."""
        return votes_df

    def load_files(
        self, votes_root: str, day_pattern: str = ".*", separator: str = ","
    ) -> list[str]:
        """Load the day folders that fully match ``day_pattern``, overwriting existing partitions.

        Malformed lines are dropped. Returns the labels of the loaded days.
        """
        days = list_days(self.spark, votes_root, day_pattern)
        if days:
            self.load_days(votes_root, days, separator)
        return days

    def load_days(
        self,
        votes_root: str,
        days: Sequence[str],
        separator: str = ",",
        run_id: int | None = None,
    ) -> None:
        """Load the given day folders in a single commit."""
        votes_df = read_votes(self.spark, votes_root, days, separator)
        self.replace_days(self.derive(votes_df), days, run=run_id)

    def resume_load(
        self, votes_root: str, day_pattern: str = ".*", separator: str = ","
    ) -> list[str]:
        """Load matching days that are missing from the table, committing one at a time in label order.

        A retry after a failure reprocesses only the day that was being written. Each day records
        the ID of the run that committed it. Returns the labels loaded by this run.
        """
        run_id = self.notes().get("load_runs", 0) + 1
        self.add_notes(load_runs=run_id)
        stored_days = self.days()
        missing_days = [
            day
            for day in list_days(self.spark, votes_root, day_pattern)
            if day not in stored_days
        ]
        for day in missing_days:
            self.load_days(votes_root, [day], separator, run_id)
        return missing_days

    def load_votes(self, votes_df: DataFrame) -> None:
        """Add or overwrite the partition for every day in ``votes_df``, dropping invalid votes."""
        self.replace_days(
            self.derive(filter_valid_votes(votes_df)), collect_day_labels(votes_df)
        )

    def apply_resends(
        self, resends: Sequence[Redelivery], resent_votes_df: DataFrame
    ) -> list[Redelivery]:
        """Overwrite each redelivered day with the votes for its ``resend_id``, even if there are none.

        Only the latest resend per day is written, and already applied or superseded resends are skipped,
        so duplicate and out-of-order events are safe. Returns the resends that were applied.
        """
        stored_days = self.days()
        latest_resends = {
            resend.day_label: resend for resend in sorted(resends)
        }.values()
        pending = [
            r
            for r in latest_resends
            if not stored_days.get(r.day_label, DayMetadata()).covers(r.resend_id)
        ]
        if pending:
            resend_ids, days = map(list, zip(*pending))
            day_by_resend_id = F.map_from_arrays(
                F.lit(resend_ids).cast("array<bigint>"), F.lit(days)
            )
            day_label = (
                F.lit(days[0])
                if len(pending) == 1
                else day_by_resend_id[F.col("resend_id")]
            )
            votes_df = filter_valid_votes(resent_votes_df).filter(
                F.col("resend_id").isin(resend_ids)
            )
            derived_df = self.derive(
                votes_df.select(*VOTE_COLUMNS, day_label.alias("day_label"))
            )
            self.replace_days(derived_df, days, resend_ids=dict(zip(days, resend_ids)))
        return pending


class VoteHistory(DeliveryTable):
    """All valid votes for every loaded day, including duplicates and superseded votes.

    Superseded votes are retained because overwriting a day can retract a vote and restore an older one.
    Loading does not shuffle, so a day's write parallelism matches its read parallelism. Votes from
    ``erased`` accounts are dropped on load. ``sources`` lists the source files of each day loaded by
    :meth:`sync_files`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, VOTE_SCHEMA)
        self.erased = SnapshotTable(spark, f"{path}/erased", "user_id string")
        self.sources = DayTable(spark, f"{path}/sources", FILE_SCHEMA)

    def derive(self, votes_df: DataFrame) -> DataFrame:
        return (
            votes_df.join(self.erased.read(), "user_id", "left_anti")
            if self.erased.version()
            else votes_df
        )

    def erase(self, accounts_df: DataFrame) -> Rewrites:
        """Mark each ``user_id`` in ``accounts_df`` as erased and rewrite the partitions containing their votes."""
        self.erased.write(
            self.erased.read().union(accounts_df.select("user_id")).distinct()
        )
        rewrites = {}
        # A load that started before the accounts were marked as erased may commit during the rewrite.
        while days := collect_day_labels(
            self.read().join(self.erased.read(), "user_id", "left_semi")
        ):
            rewrites |= self.rewrite_days(days, self.derive)
        return rewrites

    def sync_files(
        self, votes_root: str, day_pattern: str = ".*", separator: str = ","
    ) -> dict[str, str]:
        """Load only the day folders whose file names, sizes or modification times changed since the last sync.

        Returns the status of each matching day: ``added``, ``replaced`` or ``unchanged``. A stored day is
        retained even if its source folder has been deleted.
        """
        source_days = list_days(self.spark, votes_root, day_pattern)
        stored_days = self.days()
        files_df = list_files(self.spark, votes_root)
        fingerprints = dict.fromkeys(source_days, 0) | fingerprint_deliveries(files_df)
        pending = [
            day
            for day in source_days
            if stored_days.get(day, DayMetadata()).fingerprint != fingerprints[day]
        ]
        if pending:
            sources_df = files_df.filter(
                F.col("delivery").isin(pending)
            ).withColumnRenamed("delivery", "day_label")
            self.sources.replace_days(
                sources_df.hint("rebalance", "day_label"), pending
            )
            votes_df = read_votes(self.spark, votes_root, pending, separator)
            self.replace_days(self.derive(votes_df), pending, fingerprints=fingerprints)
        load_statuses = {
            day: "replaced" if day in stored_days else "added" for day in pending
        }
        return dict.fromkeys(source_days, "unchanged") | load_statuses

    def summary(self) -> DataFrame:
        """Return load metadata, ``stored_votes`` and ``rating_sum`` for each stored day, including empty days."""
        version = self.version()
        metadata_df = self.describe_days(version)
        stats_df = (
            self.read(version)
            .groupBy("day_label")
            .agg(
                F.count("*").alias("stored_votes"), F.sum("rating").alias("rating_sum")
            )
        )
        return metadata_df.join(stats_df, "day_label", "left").fillna(
            0, ["stored_votes", "rating_sum"]
        )

    def stored_deliveries(self) -> DataFrame:
        """Return ``stored_votes`` and ``rating_sum`` for retained votes, by day and the ``version`` that wrote them."""
        by_delivery = self.read_all_versions().groupBy("day_label", "version")
        return by_delivery.agg(
            F.count("*").alias("stored_votes"), F.sum("rating").alias("rating_sum")
        )
