"""Baseline rating model: a global mean plus movie and user effects (biases)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.operators.skew import HOT_KEY_ROWS, skew_join, split_hot_keys
from cinetally.operators.votes import compute_movie_averages
from cinetally.schemas import VOTE_KEY
from cinetally.session import task_slots
from cinetally.store.scratch import cached, materialize

VOTES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Effects:
    """Fitted effects. ``movies`` has ``movie_id, movie_effect`` and ``users`` has ``user_id, user_effect``."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def expect(self, pairs: DataFrame) -> DataFrame:
        """Add the ``expected`` rating of each user-movie pair. Unknown movies and users get a zero effect."""
        with_effects = pairs.join(self.movies, "movie_id", "left").join(
            self.users, "user_id", "left"
        )
        expected = (
            self.mean + F.zeroifnull("movie_effect") + F.zeroifnull("user_effect")
        )
        return with_effects.select(*pairs.columns, expected.alias("expected"))


def fit_effects(
    votes: DataFrame,
    iterations: int = 10,
    damping: float = 5.0,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> Effects:
    """Fit movie and user effects by alternating updates, with user effects initialized to zero.

    ``votes`` must be materialized, with one row per movie and user. ``damping`` is a pseudo-count that
    shrinks the effects of ids with few votes towards zero.

    Votes are partitioned by user once, so each iteration computes user effects within partitions and
    shuffles only partial sums by movie. To avoid skew, users with more than about ``hot_key_rows`` votes
    skip the repartition and get their effect from a separate aggregation.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    mean, vote_count = votes.select(F.zeroifnull(F.avg("rating")), F.count("*")).first()
    centred = votes.select(*VOTE_KEY, (F.col("rating") - mean).alias("rating"))
    movie_adjusted_sum = F.sum(F.col("rating") - F.col("movie_effect"))
    user_adjusted_sum = F.sum(F.col("rating") - F.col("user_effect"))

    def compute_movie_effects(df: DataFrame) -> DataFrame:
        effect = (user_adjusted_sum / (F.count("*") + damping)).alias("movie_effect")
        return materialize(df.groupBy("movie_id").agg(effect), "movie-effects")

    def compute_user_effects(df: DataFrame, movie_effects: DataFrame) -> DataFrame:
        effect = (movie_adjusted_sum / (F.count("*") + damping)).alias("user_effect")
        return df.join(movie_effects, "movie_id").groupBy("user_id").agg(effect)

    non_hot_votes, hot_votes = split_hot_keys(centred, ["user_id"], hot_key_rows)
    if not hot_votes.isEmpty():
        hot_votes = materialize(hot_votes, "hot-votes")
    num_partitions = max(task_slots(votes.sparkSession), vote_count // VOTES_PER_TASK)
    by_user = non_hot_votes.repartition(num_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    user_window = Window.partitionBy("user_id")
    user_effect = movie_adjusted_sum.over(user_window) / (
        F.count("*").over(user_window) + damping
    )

    movie_effects = compute_movie_effects(centred.withColumn("user_effect", F.lit(0.0)))
    with cached(by_user):
        for _ in range(iterations - 1):
            non_hot_joined = by_user.join(movie_effects, "movie_id").withColumn(
                "user_effect", user_effect
            )
            hot_joined = skew_join(
                hot_votes, compute_user_effects(hot_votes, movie_effects), "user_id"
            )
            movie_effects = compute_movie_effects(
                non_hot_joined.drop("movie_effect").unionByName(hot_joined)
            )
    return Effects(mean, movie_effects, compute_user_effects(centred, movie_effects))


def debiased_ratings(
    latest_votes: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return movie averages with an ``adjusted_rating`` that corrects for user rating bias."""
    votes = materialize(latest_votes.select("user_id", "movie_id", "rating"), "votes")
    effects = fit_effects(votes, iterations, damping)
    adjusted = (effects.mean + F.col("movie_effect")).alias("adjusted_rating")
    return compute_movie_averages(votes).join(
        effects.movies.select("movie_id", adjusted), "movie_id"
    )
