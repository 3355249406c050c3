"""Recommend movies with cluster-based collaborative filtering.

Active users are clustered by the movies they rated, and all movies are ranked once per cluster. Each
user gets their cluster's top movies, excluding those they already rated, so the cost scales with the
number of votes rather than users times movies.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.models import vectors
from cinetally.operators.ranking import with_row_numbers, top_k_per_group
from cinetally.schemas import VOTE_KEY
from cinetally.session import task_slots
from cinetally.store.scratch import materialize
from cinetally.store.table import create_empty_df

RECOMMENDATION_SCHEMA = "user_id string, place int, movie_id string, score double"
LIKED_RATING = 3.5
# Prior weight, in users, for smoothing a cluster's scores towards the like rate of all active users.
PRIOR_VOTERS = 20
PLACES_PER_ROW = 1_000
CANDIDATES_PER_TASK = 5_000_000


def recommend(
    votes: DataFrame, k: int = 10, min_votes: int = 10, num_clusters: int = 16
) -> DataFrame:
    """Recommend ``k`` unrated movies to each user with at least ``min_votes`` votes.

    ``votes`` must be deduplicated and materialized. ``score`` estimates the fraction of users in the
    same cluster who watched and liked the movie.
    """
    vote_counts = votes.groupBy("user_id").agg(F.count("*").alias("seen"))
    active_users = materialize(
        vote_counts.filter(F.col("seen") >= min_votes), "regulars"
    )
    if active_users.isEmpty():
        return create_empty_df(votes.sparkSession, RECOMMENDATION_SCHEMA)
    user_clusters = materialize(
        _cluster_voters(votes, active_users, num_clusters), "tastes"
    )
    rankings = materialize(_rank_movies_by_cluster(votes, user_clusters), "charts")
    candidates = (
        _generate_candidate_ranks(user_clusters, k)
        .join(rankings, ["taste", "row_no"])
        .join(votes, VOTE_KEY, "left_anti")
    )
    top_k = top_k_per_group(candidates, ["user_id"], ["row_no"], k)
    return top_k.select("user_id", "place", "movie_id", "score")


def _cluster_voters(
    votes: DataFrame, active_users: DataFrame, num_clusters: int
) -> DataFrame:
    """Assign each user a ``taste`` cluster. Movies are IDF-weighted, since rare ones are more informative."""
    active_votes = votes.join(active_users, "user_id")
    movies = vectors.with_dimension_index(
        active_votes.groupBy("movie_id").count(), "movie_id"
    )
    # Always positive, so a user who rated only movies that everyone rated still has a non-zero vector.
    idf = F.log((active_users.count() + 2) / (F.col("count") + 1))
    features = (
        active_votes.join(movies, "movie_id")
        .groupBy("user_id", "seen")
        .agg(vectors.collect_sparse_entries(idf))
    )
    features = vectors.store_vectors(features, movies.count())
    kmeans = KMeans(
        k=num_clusters, initMode="random", maxIter=10, distanceMeasure="cosine", seed=0
    )
    return (
        kmeans.setPredictionCol("taste")
        .fit(features)
        .transform(features)
        .select("user_id", "seen", "taste")
    )


def _generate_candidate_ranks(user_clusters: DataFrame, k: int) -> DataFrame:
    """Generate ranks 1 to ``k + seen`` for each user, enough to cover at least ``k`` unrated movies.

    Rank ranges are repartitioned before being exploded, so a hot user such as a bot is spread across tasks.
    """
    max_rank = F.col("seen") + k
    num_partitions = max(
        task_slots(user_clusters.sparkSession),
        user_clusters.select(F.sum(max_rank)).first()[0] // CANDIDATES_PER_TASK,
    )
    range_end = F.least(F.col("first") + PLACES_PER_ROW - 1, max_rank)
    return (
        user_clusters.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(PLACES_PER_ROW)))
        )
        .repartition(num_partitions, "user_id", "first")
        .select(
            "user_id",
            "taste",
            F.explode(F.sequence("first", range_end)).alias("row_no"),
        )
    )


def _rank_movies_by_cluster(votes: DataFrame, user_clusters: DataFrame) -> DataFrame:
    """Rank every movie that has a vote by descending ``score``, once per cluster."""
    cluster_sizes = dict(user_clusters.groupBy("taste").count().collect())
    is_liked = F.col("rating") >= LIKED_RATING
    global_like_rate = F.count_if(is_liked & F.isnotnull("taste")) / sum(
        cluster_sizes.values()
    )

    def build_cluster_score(cluster_id: int) -> Column:
        like_count = F.count_if(is_liked & (F.col("taste") == cluster_id))
        score = (like_count + PRIOR_VOTERS * global_like_rate) / (
            cluster_sizes[cluster_id] + PRIOR_VOTERS
        )
        return F.struct(F.lit(cluster_id).alias("taste"), score.alias("score"))

    scores = (
        votes.join(user_clusters, "user_id", "left")
        .groupBy("movie_id")
        .agg(F.array(*map(build_cluster_score, cluster_sizes)).alias("entries"))
        .select("movie_id", F.inline("entries"))
    )
    return with_row_numbers(scores, [F.desc("score"), "movie_id"], within=["taste"])
