"""Approximate and model-based queries, tested against error bounds instead of reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs.history import list_redeliveries
from cinetally.jobs.side_tables import VoterSketches
from cinetally.models import budgets, rings, segments
from cinetally.models.prediction import fit_rating_model, split_train_test
from cinetally.models.recommendation import recommend
from cinetally.operators import sketches
from cinetally.operators.films import explode_genres
from cinetally.operators.similarity import estimate_audience_overlap
from cinetally.plans.ratings import latest_vote
from cinetally.sources.tables import read_table
from cinetally.store.scratch import materialize, materialize_steps, scratch_path


def approx_movie_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct voters per movie after all redeliveries, using only stored daily sketches."""
    voter_sketches = VoterSketches(spark, scratch_path(spark, "voter-sketches"))
    voter_sketches.load_votes(read_table(spark, data_dir, "daily_votes"))
    redeliveries = list_redeliveries(read_table(spark, data_dir, "resend_log"))
    voter_sketches.apply_resends(
        redeliveries, read_table(spark, data_dir, "resent_votes")
    )
    return voter_sketches.estimate()


def approx_cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct voters after each daily batch."""
    return sketches.estimate_cumulative_reach(
        read_table(spark, data_dir, "daily_votes")
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of vote arrival delay for each daily batch."""
    return sketches.estimate_lateness_quantiles(
        read_table(spark, data_dir, "daily_votes")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent movies and users (heavy hitters) in the raw votes."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "daily_votes"))


def sampled_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate movie averages from a 10% sample of voters."""
    return sketches.compute_sampled_averages(read_table(spark, data_dir, "daily_votes"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with high estimated voter overlap."""
    return estimate_audience_overlap(read_table(spark, data_dir, "daily_votes"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training set and return actual and predicted ratings for the test set."""

    def fit_and_predict() -> DataFrame:
        train_votes, test_votes = split_train_test(latest_vote(spark, data_dir))
        return fit_rating_model(train_votes).predict(
            test_votes.select("user_id", "movie_id", "rating")
        )

    return materialize_steps(spark, fit_and_predict, "predictions")


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies for each active voter, using only the training set."""
    train_votes, _ = split_train_test(latest_vote(spark, data_dir))
    return recommend(train_votes)


def impute_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a budget for every film."""
    return budgets.impute_budgets(read_table(spark, data_dir, "films"))


def voter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active voters into eight segments by genre profile."""
    genres = explode_genres(read_table(spark, data_dir, "films"))
    votes = read_table(spark, data_dir, "daily_votes")
    return segments.segment_voters(segments.build_genre_profiles(votes, genres))


def vote_ring_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with coordinated voting and group them into vote rings."""
    return rings.find_rings(materialize(latest_vote(spark, data_dir), "votes"))


def detect_vote_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's average with and without vote ring members, and the ring that voted on it."""
    votes = materialize(latest_vote(spark, data_dir), "votes")
    return rings.averages_without_rings(votes, rings.find_rings(votes))
