"""Validate, deduplicate and aggregate raw votes into movie averages.

Only a user's latest vote for a movie counts, determined by timestamp with ties broken by highest
rating. The delivery day is ignored. IDs are compared as exact strings, and neither ratings nor
timestamps are range-checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.numbers import is_finite
from cinetally.functions.text import is_full_match
from cinetally.operators.ranking import first_row_per_key
from cinetally.schemas import VOTE_KEY


def is_complete() -> Column:
    """Check that a vote has a timestamp and a finite rating. Never evaluates to null."""
    return (
        F.col("ts").isNotNull()
        & F.col("rating").isNotNull()
        & is_finite(F.col("rating"))
    )


def is_valid() -> Column:
    """Check that a vote is complete and has both IDs. Never evaluates to null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & is_complete()


def vote_order() -> Column:
    """Return the ``(ts, rating)`` struct used as a sort key, where the latest vote is the maximum."""
    return F.struct("ts", "rating")


def complete_votes(votes: DataFrame) -> DataFrame:
    """Filter to complete votes. Null IDs are kept and treated as a single ID."""
    return votes.filter(is_complete())


def filter_valid_votes(votes: DataFrame) -> DataFrame:
    """Filter to complete votes with non-null IDs. All stored votes have passed this filter."""
    return votes.filter(is_valid())


def collect_day_labels(df: DataFrame) -> list[str]:
    """Collect the distinct ``day_label`` values, one per daily batch, as a sorted list."""
    return sorted(row.day_label for row in df.select("day_label").distinct().collect())


def select_days(votes: DataFrame, day_pattern: str) -> DataFrame:
    """Filter to votes whose ``day_label`` fully matches ``day_pattern``.

    Allows partition pruning on tables partitioned by day.
    """
    return votes.filter(is_full_match(F.col("day_label"), day_pattern))


def union_days(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union daily batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, other_dfs, first_df)


def get_latest_votes(votes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest vote for each combination of movie, user and ``group_cols``.

    The shuffle key includes both movie and user, so popular movies and active users are distributed
    across all tasks. Partial aggregation reduces duplicates of a pair before the shuffle.
    """
    latest_votes = votes.groupBy(*VOTE_KEY, *group_cols).agg(
        F.max(vote_order()).alias("vote")
    )
    return latest_votes.select(
        *group_cols, "movie_id", "user_id", "vote.rating", "vote.ts"
    )


def get_latest_valid_votes(votes: DataFrame) -> DataFrame:
    """Return the latest valid vote for each movie and user."""
    return get_latest_votes(filter_valid_votes(votes))


def get_latest_vote_rows(votes: DataFrame) -> DataFrame:
    """Return the latest valid votes with all columns, breaking ties by earliest delivery day."""
    order_by = [F.desc("ts"), F.desc("rating"), F.asc("day_label")]
    return first_row_per_key(filter_valid_votes(votes), VOTE_KEY, order_by)


def compact_days(votes: DataFrame) -> DataFrame:
    """Deduplicate each day to its latest votes, recording the source row count in ``merged_rows``.

    Votes superseded within a day are safe to drop because days are only ever overwritten in full.
    """
    compacted = (
        filter_valid_votes(votes)
        .groupBy(*VOTE_KEY, "day_label")
        .agg(F.max(vote_order()).alias("vote"), F.count("*").alias("merged_rows"))
    )
    return compacted.select(
        "day_label", "movie_id", "user_id", "vote.rating", "vote.ts", "merged_rows"
    )


def compute_movie_averages(latest_votes: DataFrame) -> DataFrame:
    """Compute ``avg_movie_rating`` and ``number_of_votes`` per movie, given one vote per user."""
    return latest_votes.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_movie_rating"), F.count("*").alias("number_of_votes")
    )


def count_voters(votes: DataFrame) -> DataFrame:
    """Count distinct voters per movie as ``number_of_votes``, without resolving their latest votes."""
    voter_count = F.count_distinct("user_id").alias("number_of_votes")
    return filter_valid_votes(votes).groupBy("movie_id").agg(voter_count)


def build_rating_histogram(latest_votes: DataFrame) -> DataFrame:
    """Count the latest votes for each movie and rating as ``votes``."""
    return latest_votes.groupBy("movie_id", "rating").agg(F.count("*").alias("votes"))


def compute_histogram_deltas(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each change into histogram deltas: -1 for ``previous_rating`` and +1 for ``rating``.

    ``previous_rating`` is null for a new vote and ``rating`` is null for a deleted one. Unlike a running
    sum of ratings, a histogram loses no precision when an extremely large rating is added and removed.
    """
    deltas = F.array(
        F.struct(
            F.col("previous_rating").alias("rating"),
            F.lit(-1).cast("bigint").alias("votes"),
        ),
        F.struct(F.col("rating"), F.lit(1).cast("bigint").alias("votes")),
    )
    changed_votes = changes.filter(
        ~F.col("rating").eqNullSafe(F.col("previous_rating"))
    )
    return changed_votes.select(*extra_cols, "movie_id", F.inline(deltas)).filter(
        F.col("rating").isNotNull()
    )


def averages_from_histogram(histogram: DataFrame, *group_cols: str) -> DataFrame:
    """Derive the result of :func:`compute_movie_averages` from a histogram. All counts must be positive."""
    weighted_mean = F.sum(F.col("rating") * F.col("votes")) / F.sum("votes")
    return histogram.groupBy(*group_cols, "movie_id").agg(
        weighted_mean.alias("avg_movie_rating"), F.sum("votes").alias("number_of_votes")
    )
