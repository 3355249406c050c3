"""Audience segmentation: clustering of active voters by the genres they vote on."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.models import vectors
from cinetally.operators.skew import skew_join
from cinetally.operators.votes import filter_valid_votes
from cinetally.schemas import VOTE_KEY
from cinetally.store.scratch import materialize
from cinetally.store.table import create_empty_df

SEGMENT_SCHEMA = "user_id string, movie_count bigint, segment int"


def build_genre_profiles(
    votes: DataFrame, genres: DataFrame, min_movies: int = 10
) -> DataFrame:
    """Materialize each active voter's ``movie_count`` and the fraction of those movies in each genre.

    The fractions form a sparse vector ``features`` over all genres. ``genres`` must have distinct
    ``movie_id, genre`` rows. Movies without a genre are excluded.
    """
    genres = materialize(genres, "genres")
    indexed = vectors.with_dimension_index(genres.select("genre").distinct(), "genre")
    movies = (
        genres.join(indexed, "genre")
        .groupBy("movie_id")
        .agg(F.collect_list("dimension").alias("own"))
    )
    rated = (
        filter_valid_votes(votes)
        .select(VOTE_KEY)
        .distinct()
        .join(materialize(movies, "movies"), "movie_id")
    )
    rated = materialize(rated.select("user_id", "own"), "chosen")
    voters = rated.groupBy("user_id").agg(F.count("*").alias("movie_count"))
    profiles = (
        skew_join(rated, voters.filter(F.col("movie_count") >= min_movies), "user_id")
        .withColumn("dimension", F.explode("own"))
        .groupBy("user_id", "movie_count", "dimension")
        .count()
        .groupBy("user_id", "movie_count")
        .agg(vectors.collect_sparse_entries(F.col("count") / F.col("movie_count")))
    )
    return vectors.store_vectors(profiles, indexed.count())


def segment_voters(
    profiles: DataFrame, num_segments: int = 8, num_runs: int = 3
) -> DataFrame:
    """Assign each profile a k-means ``segment``, using the best of several runs to avoid poor local optima."""
    if profiles.isEmpty():
        return create_empty_df(profiles.sparkSession, SEGMENT_SCHEMA)
    models = [
        KMeans(k=num_segments, maxIter=30, tol=0.005, seed=seed).fit(profiles)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).select(
        "user_id", "movie_count", F.col("prediction").alias("segment")
    )
