"""Detection of coordinated voting rings.

A campaign shows up as a vote burst (``push`` in column and field names): a day on which a movie gets
unusually many extreme votes in one direction. One burst is not evidence against an account, since
legitimate users vote that day too. Accounts that appear in bursts on several movies are suspects, and
suspects connected by shared bursts form a ring. Accounts are only joined to bursts, never to each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.dates import SECONDS_PER_DAY
from cinetally.functions.numbers import floor_div
from cinetally.operators.graph import connected_components
from cinetally.operators.skew import skew_join
from cinetally.store.scratch import materialize

BURST_KEY = ["movie_id", "epoch_day", "direction"]
DIRECTIONS = ["up", "down"]


@dataclass(frozen=True)
class RingRules:
    """Thresholds for detecting vote bursts, suspect accounts and rings.

    A burst needs at least ``min_push_votes`` extreme votes and a log-likelihood ratio of at least
    ``min_surprise``; a ratio of 10 occurs by chance on fewer than one in 20,000 days. A suspect votes in
    bursts on at least ``min_targets`` movies, and those are at least ``min_push_share`` of their votes.
    """

    low_rating: float = 1.0
    high_rating: float = 4.5
    min_push_votes: int = 10
    min_surprise: float = 10.0
    min_targets: int = 2
    min_push_share: float = 0.2
    min_ring_size: int = 5


DEFAULT_RING_RULES = RingRules()


def find_vote_bursts(
    votes: DataFrame, rules: RingRules = DEFAULT_RING_RULES
) -> DataFrame:
    """Return each burst's ``movie_id, epoch_day, direction`` with its ``push_votes`` and ``surprise``.

    A movie's baseline rate of extreme votes is estimated from its other days. ``surprise`` is the
    log-likelihood ratio of the day's observed rate against that baseline.
    """
    direction_counts = [
        F.count_if(F.col("direction") == value).alias(value) for value in DIRECTIONS
    ]
    daily_counts = (
        _with_day_and_direction(votes, rules)
        .groupBy("movie_id", "epoch_day")
        .agg(F.count("*").alias("votes"), *direction_counts)
        .unpivot(
            ["movie_id", "epoch_day", "votes"], DIRECTIONS, "direction", "push_votes"
        )
    )
    totals = daily_counts.groupBy("movie_id", "direction").agg(
        F.sum("votes").alias("all_votes"), F.sum("push_votes").alias("all_extreme")
    )
    n_extreme = F.col("push_votes")
    n_votes = F.col("votes")
    # Smooth with a prior of one extreme vote in ten, for movies with few other days.
    baseline = (F.col("all_extreme") - n_extreme + 1) / (
        F.col("all_votes") - n_votes + 10
    )
    rate = n_extreme / n_votes
    complement_term = F.zeroifnull(
        (n_votes - n_extreme) * F.log((1 - rate) / (1 - baseline))
    )
    log_likelihood_ratio = n_extreme * F.log(rate / baseline) + complement_term
    return (
        daily_counts.filter(n_extreme >= rules.min_push_votes)
        .join(totals, ["movie_id", "direction"])
        .filter((rate > baseline) & (log_likelihood_ratio >= rules.min_surprise))
        .select(*BURST_KEY, "push_votes", log_likelihood_ratio.alias("surprise"))
    )


def find_rings(votes: DataFrame, rules: RingRules = DEFAULT_RING_RULES) -> DataFrame:
    """Return each ring account with its ``ring_id`` (the minimum member id), ``ring_size`` and ``targets``.

    ``votes`` must be a materialized table with one vote per movie and user.
    """
    bursts = materialize(find_vote_bursts(votes, rules).select(BURST_KEY), "pushes")
    burst_votes = _with_day_and_direction(votes, rules).join(bursts, BURST_KEY)
    burst_votes = materialize(
        burst_votes.select("user_id", F.struct(BURST_KEY).alias("push")), "pushed"
    )
    target_counts = burst_votes.groupBy("user_id").agg(F.count("*").alias("targets"))
    candidates = materialize(
        target_counts.filter(F.col("targets") >= rules.min_targets), "repeaters"
    )
    suspects = (
        skew_join(votes, candidates, "user_id")
        .groupBy("user_id", "targets")
        .count()
        .filter(F.col("targets") >= rules.min_push_share * F.col("count"))
    )
    suspects = materialize(suspects.select("user_id", "targets"), "suspects")
    memberships = burst_votes.join(suspects, "user_id", "left_semi").toDF(
        "member", "group"
    )
    rings = connected_components(memberships).toDF("user_id", "ring_id", "ring_size")
    return rings.filter(F.col("ring_size") >= rules.min_ring_size).join(
        suspects, "user_id"
    )


def averages_without_rings(votes: DataFrame, ring_accounts: DataFrame) -> DataFrame:
    """Compute each movie's overall average and its ``clean_avg_rating``, which excludes ring accounts.

    ``ring_id`` is the largest ring that voted on the movie, or null if none did.
    """
    clean_rating = F.when(F.isnull("ring_id"), F.col("rating"))
    by_ring = (
        votes.join(materialize(ring_accounts, "ring-accounts"), "user_id", "left")
        .groupBy("movie_id", "ring_id", "ring_size")
        .agg(F.sum("rating").alias("rating"), F.count("*").alias("votes"))
    )
    clean_votes = F.sum(F.when(F.isnull("ring_id"), F.col("votes")).otherwise(0))
    largest_ring = F.max(F.struct("ring_size", "ring_id"))
    return by_ring.groupBy("movie_id").agg(
        (F.sum("rating") / F.sum("votes")).alias("avg_movie_rating"),
        F.sum("votes").alias("number_of_votes"),
        largest_ring["ring_id"].alias("ring_id"),
        largest_ring["ring_size"].alias("ring_size"),
        (F.sum("votes") - clean_votes).alias("ring_votes"),
        F.try_divide(F.sum(clean_rating), clean_votes).alias("clean_avg_rating"),
        clean_votes.alias("clean_votes"),
    )


def _with_day_and_direction(votes: DataFrame, rules: RingRules) -> DataFrame:
    """Add each vote's ``epoch_day`` and ``direction``, which is null unless the rating is extreme."""
    rating = F.col("rating")
    direction = F.when(rating >= rules.high_rating, "up").when(
        rating <= rules.low_rating, "down"
    )
    epoch_day = floor_div(F.col("ts"), SECONDS_PER_DAY)
    return votes.withColumns({"epoch_day": epoch_day, "direction": direction})
