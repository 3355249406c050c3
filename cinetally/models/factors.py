"""Skew-tolerant alternating least squares (ALS), implemented with joins and aggregations.

Each task computes partial sums of the normal equations for its votes. The sums are then merged and
solved once per id, so the factors do not depend on how the votes are partitioned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.store.scratch import materialize


def fit_als(
    votes: DataFrame,
    rank: int,
    penalty: float,
    penalty_per_vote: float,
    iterations: int,
) -> tuple[DataFrame, DataFrame]:
    """Fit latent ``factors`` for every ``user_id`` and ``movie_id`` whose dot products approximate ``rating``.

    ``votes`` must be materialized. The fixed L2 ``penalty`` shrinks the factors of ids with few votes towards zero.
    """
    initial_factors = F.array(
        [F.hash("movie_id", F.lit(i)) / 2.0**32 for i in range(rank)]
    ).alias("factors")
    # Materialize, because a join that shares its shuffle with an aggregation cannot split skewed partitions.
    movies = materialize(
        votes.select("movie_id").distinct().select("movie_id", initial_factors),
        "movie-factors",
    )
    for _ in range(iterations):
        users = solve_factors(
            votes.join(movies, "movie_id"), "user_id", rank, penalty, penalty_per_vote
        )
        movies = solve_factors(
            votes.join(users, "user_id"), "movie_id", rank, penalty, penalty_per_vote
        )
        movies = materialize(movies, "movie-factors")
    users = solve_factors(
        votes.join(movies, "movie_id"), "user_id", rank, penalty, penalty_per_vote
    )
    return materialize(users, "user-factors"), movies


def solve_factors(
    votes: DataFrame, key: str, rank: int, penalty: float, penalty_per_vote: float
) -> DataFrame:
    """Solve a ridge regression of ``rating`` on ``factors`` for each ``key``."""
    rows, columns = (indices.tolist() for indices in np.triu_indices(rank))
    terms = [f"factors[{i}] * factors[{j}]" for i, j in zip(rows, columns)]
    terms += [f"factors[{i}] * rating" for i in range(rank)]

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array, counts: pa.Array) -> pa.Array:
        gram_entries, rhs = np.hsplit(
            sums.flatten().to_numpy().reshape(len(sums), -1), [len(rows)]
        )
        matrices = np.empty((len(sums), rank, rank))
        matrices[:, rows, columns] = matrices[:, columns, rows] = gram_entries
        matrices += (
            np.eye(rank)
            * (penalty + penalty_per_vote * counts.to_numpy())[:, None, None]
        )
        factors = np.linalg.solve(matrices, rhs[:, :, None]).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(factors) + 1, rank, np.int32), factors
        )

    sums = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    equations = votes.groupBy(key).agg(sums.alias("sums"), F.count("*").alias("votes"))
    return equations.select(key, solve("sums", "votes").alias("factors"))
