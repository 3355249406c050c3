"""Impute missing budgets in the film catalogue."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.dates import parse_date
from cinetally.models import vectors
from cinetally.operators.credits import DEFAULT_RULES, RankingRules
from cinetally.operators.films import coerce_numeric, parse_json_names
from cinetally.store.scratch import materialize

# Films whose id ends in one of these digits are held out for evaluation.
TEST_ID_ENDINGS = ("0", "5")
# Ridge penalty, expressed as an equivalent number of films. Prevents overfitting on rare tags.
PRIOR_FILMS = 10.0
MAX_BUDGET = 2.0**63


def impute_budgets(films: DataFrame, rules: RankingRules = DEFAULT_RULES) -> DataFrame:
    """Return each film's ``known_budget``, ``estimated_budget`` and ``sample_role``.

    The role is ``missing``, ``test`` or ``train``. A ridge regression fitted on the ``train`` films
    predicts log budget from revenue, audience metrics, runtime, year, genres and companies.
    """
    numeric_features = _numeric_features()
    films = _with_tags(_prepare_samples(films, numeric_features, rules), films)
    is_train = F.col("sample_role") == "train"
    train_stats = (
        films.filter(is_train)
        .select(F.count("*"), *map(F.avg, numeric_features))
        .first()
    )
    train_count = train_stats[0]
    means = dict(zip(numeric_features, train_stats[1:]))

    if train_count == 0:
        predictions = films.withColumn("prediction", F.lit(0.0))
    else:
        features = _build_features(films, means).withColumn(
            "label", F.log("known_budget")
        )
        ridge = LinearRegression(
            regParam=PRIOR_FILMS / train_count, standardization=False, solver="l-bfgs"
        )
        predictions = ridge.fit(features.filter(is_train)).transform(features)
    budget = F.exp(F.least("prediction", F.lit(math.log(MAX_BUDGET))))
    clipped_budget = F.greatest(budget, F.lit(float(rules.min_budget)))
    return predictions.select(
        "id", "sample_role", "known_budget", clipped_budget.alias("estimated_budget")
    )


def _numeric_features() -> dict[str, Column]:
    """Return numeric features on comparable scales; null for zero revenue and missing or out-of-range values."""
    year = F.year(parse_date(F.col("release_date")))
    return {
        "log_revenue": F.log("revenue"),
        "log_votes": F.log1p("vote_count"),
        "log_popularity": F.log1p("popularity"),
        "half_hours": F.when(F.col("runtime").between(1, 600), F.col("runtime") / 30),
        "score": F.when(F.col("vote_average").between(0, 10), F.col("vote_average")),
        "decades": F.when(year.between(1880, 2100), year / 10),
    }


def _prepare_samples(
    films: DataFrame, numeric_features: dict[str, Column], rules: RankingRules
) -> DataFrame:
    deduplicated = (
        coerce_numeric(films)
        .groupBy("id")
        .agg(
            F.max(F.when(rules.has_plausible_budget(), F.col("budget"))).alias(
                "known_budget"
            ),
            *(F.max(feature).alias(name) for name, feature in numeric_features.items()),
        )
    )
    role = (
        F.when(F.isnull("known_budget"), "missing")
        .when(F.right("id", F.lit(1)).isin(*TEST_ID_ENDINGS), "test")
        .otherwise("train")
    )
    return deduplicated.withColumn("sample_role", role)


def _with_tags(samples: DataFrame, films: DataFrame) -> DataFrame:
    """Materialize samples with ``tag_flags``, a multi-hot vector of genres and companies across a film's rows."""
    tag_arrays = [
        F.coalesce(parse_json_names(F.col(c)), F.array())
        for c in ("genres", "production_companies")
    ]
    film_tags = materialize(
        films.select("id", F.explode(F.concat(*tag_arrays)).alias("tag")).distinct(),
        "tags",
    )
    tag_index = vectors.with_dimension_index(film_tags.select("tag").distinct(), "tag")
    flags = (
        film_tags.join(tag_index, "tag")
        .groupBy("id")
        .agg(vectors.collect_sparse_entries(F.lit(1)))
    )
    return vectors.store_vectors(
        samples.join(flags, "id", "left"), max(tag_index.count(), 1), "tag_flags"
    )


def _build_features(films: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Assemble mean-centred features, missing-value indicators and tags into a feature vector.

    Revenue is the strongest predictor, so the other features get interaction terms for when it is missing.
    """
    revenue_missing = F.isnull("log_revenue").cast("double")
    columns = {}
    for name, mean in means.items():
        centred = F.zeroifnull(F.col(name) - F.lit(mean))
        columns[f"{name}_centred"] = centred
        columns[f"{name}_missing"] = F.isnull(name).cast("double")
        columns[f"{name}_without_revenue"] = centred * revenue_missing
    assembler = VectorAssembler(inputCols=[*columns, "tag_flags"], outputCol="features")
    return assembler.transform(films.withColumns(columns))
