"""Smaller day-partitioned tables that supplement or replace the full vote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs.history import DeliveryTable
from cinetally.operators.sketches import (
    VOTER_SKETCH_SCHEMA,
    build_daily_voter_sketches,
    estimate_voters,
)
from cinetally.operators.votes import compact_days, collect_day_labels
from cinetally.schemas import VOTE_SCHEMA
from cinetally.sources.vote_files import list_days, read_vote_lines, get_rejected_lines
from cinetally.store.day_table import DayTable

QUARANTINE_SCHEMA = "file_no bigint, line_no bigint, line_text string, reason string"


class CompactHistory(DeliveryTable):
    """Stores only each day's latest votes. Averages over any set of days match the full history."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, f"{VOTE_SCHEMA}, merged_rows bigint")

    def derive(self, votes: DataFrame) -> DataFrame:
        return compact_days(votes)


class VoterSketches(DeliveryTable):
    """Stores one bounded-size sketch per day and movie. A resend rebuilds only that day's sketches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, VOTER_SKETCH_SCHEMA)

    def derive(self, votes: DataFrame) -> DataFrame:
        return _compact_day_partitions(build_daily_voter_sketches(votes))

    def estimate(self, day_pattern: str = ".*") -> DataFrame:
        """Return the approximate distinct voter count per movie over the matching days."""
        return estimate_voters(self.read_matching(day_pattern))


class Quarantine(DayTable):
    """Stores lines rejected on load, with their location and rejection reason, for the sender to fix."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, QUARANTINE_SCHEMA)

    def check_files(
        self, votes_root: str, day_pattern: str = ".*", separator: str = ","
    ) -> None:
        """Validate the matching day folders and overwrite their rejected lines. Fixed days become empty."""
        days = list_days(self.spark, votes_root, day_pattern)
        lines = read_vote_lines(self.spark, votes_root, days)
        self.replace_days(
            _compact_day_partitions(get_rejected_lines(lines, separator)), days
        )

    def check_lines(self, lines: DataFrame, separator: str = ",") -> None:
        """Like :meth:`check_files`, for a DataFrame of ``day_label, file_no, line_no, line_text``."""
        self.replace_days(
            _compact_day_partitions(get_rejected_lines(lines, separator)),
            collect_day_labels(lines),
        )


def _compact_day_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a small result by day to avoid writing a tiny file per task."""
    return df.hint("rebalance", "day_label")
