"""Predict how a user would rate a movie."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.models.effects import Effects, fit_effects
from cinetally.models.factors import fit_als
from cinetally.store.scratch import materialize

RATING_SCALE = (0.5, 5.0)
EFFECT_ITERATIONS = 2


def split_train_test(
    latest_votes: DataFrame, holdout_modulus: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated votes into train and test sets. Test votes have ``ts`` divisible by ``holdout_modulus``."""
    votes = materialize(latest_votes, "votes")
    is_held_out = F.col("ts") % holdout_modulus == 0
    return votes.filter(~is_held_out), votes.filter(is_held_out)


@dataclass(frozen=True)
class RatingModel:
    """Baseline movie and user effects, plus latent factors fitted to the residuals."""

    effects: Effects
    user_factors: DataFrame
    movie_factors: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted_rating`` clipped to the rating scale, even for unknown users and movies."""
        products = F.zip_with(
            "user_factors", "movie_factors", lambda user, movie: user * movie
        )
        dot_product = F.zeroifnull(
            F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        )
        min_rating, max_rating = map(F.lit, RATING_SCALE)
        predicted = F.greatest(
            min_rating, F.least(max_rating, F.col("expected") + dot_product)
        )
        return (
            self.effects.expect(pairs)
            .join(self.movie_factors, "movie_id", "left")
            .join(self.user_factors, "user_id", "left")
            .select(*pairs.columns, predicted.alias("predicted_rating"))
        )


def fit_rating_model(
    votes: DataFrame,
    rank: int = 8,
    penalty: float = 5.0,
    penalty_per_vote: float = 0.03,
    iterations: int = 5,
) -> RatingModel:
    """Fit the model on all ``votes``, which must be materialized, with one row per movie and user."""
    effects = fit_effects(votes, EFFECT_ITERATIONS)
    effects = replace(effects, users=materialize(effects.users, "user-effects"))
    # Clip residuals to the width of the rating scale to limit the influence of invalid ratings.
    max_residual = RATING_SCALE[1] - RATING_SCALE[0]
    residual = F.greatest(
        F.lit(-max_residual),
        F.least(F.lit(max_residual), F.col("rating") - F.col("expected")),
    )
    residuals = effects.expect(votes).select(
        "user_id", "movie_id", residual.alias("rating")
    )
    residuals = materialize(residuals, "residuals")
    users, movies = fit_als(residuals, rank, penalty, penalty_per_vote, iterations)
    factors = users.toDF("user_id", "user_factors"), movies.toDF(
        "movie_id", "movie_factors"
    )
    return RatingModel(effects, *factors)
