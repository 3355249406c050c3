"""Audience rating statistics: distributions, weighted rankings, voter profiles and group averages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.ranking import top_k
from cinetally.operators.skew import skew_join, with_running_total
from cinetally.operators.votes import (
    compute_movie_averages,
    build_rating_histogram,
    filter_valid_votes,
    vote_order,
)
from cinetally.schemas import VOTE_KEY
from cinetally.store.scratch import materialize

QUARTILES = {"q1_rating": 0.25, "median_rating": 0.5, "q3_rating": 0.75}
BLOCKS_PER_STAR = 256


def pooled_rating() -> Column:
    """Return an aggregate expression for the vote-weighted mean of movie averages."""
    votes = F.col("number_of_votes")
    return F.sum(F.col("avg_movie_rating") * votes) / F.sum(votes)


def rating_distribution(latest_votes: DataFrame) -> DataFrame:
    """Compute each movie's exact rating quartiles and sample standard deviation.

    Both are derived from the rating histogram, so a movie's individual votes are never sorted or
    held in memory together.
    """
    histogram = materialize(build_rating_histogram(latest_votes), "tally")
    rating, votes = F.col("rating"), F.col("votes")
    means = histogram.groupBy("movie_id").agg(
        (F.sum(rating * votes) / F.sum(votes)).alias("mean")
    )
    cumulative = with_running_total(
        histogram, "movie_id", "rating", "votes", F.rint(rating * BLOCKS_PER_STAR)
    )
    sum_of_squares = F.sum(votes * (rating - F.col("mean")) ** 2)
    return (
        skew_join(cumulative, means, "movie_id")
        .groupBy("movie_id")
        .agg(
            F.sum(votes).alias("number_of_votes"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(votes) - 1)).alias(
                "stddev_rating"
            ),
        )
    )


def _quantile(probability: float) -> Column:
    """Compute a rating quantile from cumulative vote counts using linear interpolation."""
    position = probability * (F.col("total") - 1)
    lower = F.max(F.when(F.col("before") <= F.floor(position), F.col("rating")))
    upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col("rating")))
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def weighted_top_movies(
    averages: DataFrame, k: int = 100, prior_votes: int = 25
) -> DataFrame:
    """Return the top ``k`` movies by Bayesian average, adding ``prior_votes`` votes at the global mean."""
    averages = materialize(averages, "averages")
    global_mean = averages.select(pooled_rating()).scalar()
    votes = F.col("number_of_votes")
    score = (F.col("avg_movie_rating") * votes + prior_votes * global_mean) / (
        votes + prior_votes
    )
    # Round to nine decimals so that floating-point error does not break ties between equal scores.
    return top_k(
        averages.withColumn("score", score), [F.round("score", 9).desc(), "movie_id"], k
    )


def build_voter_profiles(votes: DataFrame) -> DataFrame:
    """Compute each user's activity, mean rating and mean absolute deviation from the movie averages."""
    user_movies = (
        filter_valid_votes(votes)
        .groupBy(VOTE_KEY)
        .agg(
            F.count("*").alias("raw_rows"),
            F.min("ts").alias("first_ts"),
            F.max(vote_order()).alias("vote"),
        )
    )
    user_movies = materialize(
        user_movies.select(*VOTE_KEY, "raw_rows", "first_ts", "vote.*"), "pairs"
    )
    averages = materialize(compute_movie_averages(user_movies), "averages")
    return (
        user_movies.join(averages, "movie_id")
        .groupBy("user_id")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("movie_count"),
            F.avg("rating").alias("avg_rating"),
            F.avg(F.abs(F.col("rating") - F.col("avg_movie_rating"))).alias(
                "avg_distance"
            ),
        )
    )


def genre_decade_ratings(averages: DataFrame, genre_decades: DataFrame) -> DataFrame:
    """Compute the rated movie count, vote count and mean rating per genre and decade."""
    return (
        genre_decades.join(averages, "movie_id")
        .groupBy("genre", "decade")
        .agg(
            F.count("*").alias("movie_count"),
            F.sum("number_of_votes").alias("number_of_votes"),
            pooled_rating().alias("avg_rating"),
        )
    )


def actor_audience_ratings(
    averages: DataFrame, leads: DataFrame, min_movies: int = 5
) -> DataFrame:
    """Compute the unweighted and vote-weighted mean ratings of the films in which each actor is a lead."""
    actors = (
        skew_join(leads, averages, "movie_id")
        .groupBy("id")
        .agg(
            F.count("*").alias("movie_count"),
            F.sum("number_of_votes").alias("number_of_votes"),
            F.avg("avg_movie_rating").alias("avg_film_rating"),
            pooled_rating().alias("avg_vote_rating"),
        )
    )
    return actors.filter(F.col("movie_count") >= min_movies)
