"""Exact vote analytics: trends over time, voter profiles, genre ratings and movie similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.models.effects import debiased_ratings
from cinetally.operators import audience, similarity, timeline
from cinetally.operators.credits import get_lead_actors
from cinetally.operators.films import explode_genre_decades
from cinetally.plans.ratings import latest_vote, movie_averages
from cinetally.sources.tables import read_table


def ratings_as_of_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time movie averages after each daily batch."""
    return timeline.compute_as_of_averages(read_table(spark, data_dir, "daily_votes"))


def vote_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating history of each user and movie with validity intervals."""
    return timeline.build_validity_intervals(read_table(spark, data_dir, "daily_votes"))


def revote_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how keeping only each user's latest vote affects movie averages."""
    return timeline.compute_revote_effect(read_table(spark, data_dir, "daily_votes"))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a movie's voter count spiked relative to the preceding week."""
    return timeline.detect_rating_bursts(read_table(spark, data_dir, "daily_votes"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and standard deviation of each movie's ratings."""
    return audience.rating_distribution(latest_vote(spark, data_dir))


def weighted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 movies by Bayesian average, so movies with few votes do not dominate."""
    return audience.weighted_top_movies(movie_averages(spark, data_dir))


def voter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each voter's activity and mean absolute deviation from movie averages."""
    return audience.build_voter_profiles(read_table(spark, data_dir, "daily_votes"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar movies to each movie by rating correlation."""
    return similarity.similar_movies(latest_vote(spark, data_dir))


def debiased_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie averages adjusted for user rating bias."""
    return debiased_ratings(latest_vote(spark, data_dir))


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audience ratings by genre and release decade."""
    genre_decades = explode_genre_decades(read_table(spark, data_dir, "films"))
    return audience.genre_decade_ratings(movie_averages(spark, data_dir), genre_decades)


def actor_audience_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audience ratings by lead actor."""
    lead_actors = get_lead_actors(read_table(spark, data_dir, "film_credits"))
    return audience.actor_audience_ratings(movie_averages(spark, data_dir), lead_actors)
