"""Rankings of actors and crew by the budgets of their films."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.operators.credits import (
    CREDIT_KEY,
    DEFAULT_RULES,
    RankingRules,
    extract_actor_credits,
    deduplicate_credits,
    explode_cast,
    extract_crew_jobs,
    get_eligible_credits,
    with_budgets,
)
from cinetally.operators.ranking import top_k_per_group
from cinetally.operators.skew import skew_join
from cinetally.store.scratch import materialize

# Gender codes used in the credit files: unknown or non-binary, female, male.
UNKNOWN, FEMALE, MALE = 0, 1, 2


def compute_budget_stats(credits: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate each actor's name, mean budget, film count and gender code from deduplicated credits.

    Credits occasionally conflict. Taking the minimum name keeps the result deterministic, and taking
    the maximum code prefers a stated gender over an unknown one.
    """
    return credits.groupBy(*group_cols, "id").agg(
        F.min("name").alias("a_name"), *budget_aggregates()
    )


def budget_aggregates() -> list[Column]:
    """Return the ``avg_budget``, ``movie_count`` and ``max_gender`` aggregates over an actor's credits."""
    return [
        F.avg("budget").alias("avg_budget"),
        F.count("*").alias("movie_count"),
        F.max("gender").alias("max_gender"),
    ]


def qualifying_actors(
    eligible: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return :func:`compute_budget_stats` for the actors with enough eligible credits."""
    return compute_budget_stats(eligible).filter(rules.has_enough_movies())


def top_actors(eligible: DataFrame, rules: RankingRules = DEFAULT_RULES) -> DataFrame:
    """Return the top actors by mean budget for each gender code, sorted by code and rank."""
    ranked = _rank_by_gender(compute_budget_stats(eligible), F.col("avg_budget"), rules)
    # The limit drops no rows. It lets Spark sort the small result without another shuffle.
    return ranked.orderBy("max_gender", "place").limit(3 * rules.places)


def credits_with_stats(
    eligible: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Join each qualifying actor's eligible credits to that actor's budget statistics."""
    eligible = materialize(eligible, "eligible-credits")
    films = eligible.select(*CREDIT_KEY, "billing_order", "budget")
    return skew_join(films, qualifying_actors(eligible, rules), "id")


def top_actors_by_trimmed_geomean(
    eligible: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Rank actors by geometric mean budget, excluding one lowest and one highest budget.

    Subtracting the two extremes from the sum of logarithms avoids sorting each actor's films.
    """
    if rules.min_movies < 3 or rules.min_budget < 1:
        raise ValueError(
            "a trimmed geometric mean needs at least three positive budgets"
        )
    log_budget = F.log("budget")
    trimmed_sum = F.sum(log_budget) - F.min(log_budget) - F.max(log_budget)
    geomean = F.exp(F.try_divide(trimmed_sum, F.count("*") - 2))
    stats = eligible.groupBy("id").agg(
        geomean.alias("geomean_budget"), *budget_aggregates()
    )
    ranked = _rank_by_gender(stats, F.round("geomean_budget"), rules)
    return ranked.select("max_gender", "place", "id", "geomean_budget", "movie_count")


def billing_sensitivity(
    credits: DataFrame,
    budgets: DataFrame,
    other_cutoff: int = 10,
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank actors at two billing cutoffs. ``other_place`` is the actor's rank at the other cutoff."""
    cutoffs = sorted({rules.billing_cutoff, other_cutoff})
    eligible = (
        get_eligible_credits(
            credits, budgets, replace(rules, billing_cutoff=cutoffs[-1])
        )
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .filter(F.col("billing_order") < F.col("cutoff"))
    )
    ranked = _rank_by_gender(
        compute_budget_stats(eligible, "cutoff"), F.col("avg_budget"), rules, "cutoff"
    )
    actor_window = Window.partitionBy("id").orderBy("cutoff")
    other_place = F.coalesce(
        F.lag("place").over(actor_window), F.lead("place").over(actor_window)
    )
    columns = ["cutoff", "max_gender", "place", "id", "avg_budget", "movie_count"]
    return ranked.select(*columns, other_place.alias("other_place"))


def check_unknown_gender(
    eligible: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Check whether the top actor of unknown gender falls below last place in each other ranking.

    If so, resolving the unknown gender could not change either ranking. ``passes`` is null if a
    ranking is not full or no such actor qualifies.
    """

    def budget_at_rank(gender: int, rank: int) -> Column:
        is_match = (F.col("max_gender") == gender) & (F.col("place") == rank)
        return F.max(F.when(is_match, F.col("avg_budget")))

    comparisons = [
        F.struct(
            F.lit(gender).alias("max_gender"),
            budget_at_rank(gender, rules.places).alias("tenth_budget"),
            budget_at_rank(UNKNOWN, 1).alias("best_unknown_budget"),
        )
        for gender in (FEMALE, MALE)
    ]
    checks = (
        top_actors(eligible, rules)
        .agg(F.array(comparisons).alias("lists"))
        .select(F.inline("lists"))
    )
    return checks.withColumn(
        "passes", F.col("best_unknown_budget") < F.col("tenth_budget")
    )


def unfiltered_top_actors(
    credits: DataFrame, budgets: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Rank actors without the billing and budget filters; ``eligible_count`` counts credits passing both."""
    deduplicated = deduplicate_credits(
        extract_actor_credits(credits, "order", "gender")
    )
    eligible_count = F.count_if(rules.is_top_billed() & rules.has_plausible_budget())
    stats = (
        with_budgets(deduplicated, budgets)
        .filter(F.isnotnull("budget"))
        .groupBy("id")
        .agg(*budget_aggregates(), eligible_count.alias("eligible_count"))
    )
    ranked = _rank_by_gender(stats, F.col("avg_budget"), rules)
    return ranked.select(
        "max_gender", "place", "id", "avg_budget", "movie_count", "eligible_count"
    )


def top_crew(
    credits: DataFrame, budgets: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top crew members by mean budget for each job."""
    stats = (
        with_budgets(extract_crew_jobs(credits), budgets)
        .filter(rules.has_plausible_budget())
        .groupBy("job", "id")
        .agg(F.avg("budget").alias("avg_budget"), F.count("*").alias("movie_count"))
        .filter(rules.has_enough_movies())
    )
    ranked = top_k_per_group(stats, ["job"], [F.desc("avg_budget"), "id"], rules.places)
    return ranked.select("job", "place", "id", "avg_budget", "movie_count")


def find_identity_conflicts(credits: DataFrame) -> DataFrame:
    """Return the actors whose credits have conflicting names or gender codes."""
    actors = (
        extract_actor_credits(credits, "name", "gender")
        .groupBy("id")
        .agg(
            F.count_distinct("name").alias("name_count"),
            F.count_distinct("gender").alias("gender_count"),
            F.min("gender").alias("min_gender"),
            F.max("gender").alias("max_gender"),
            F.count_distinct("movie_id").alias("movie_count"),
        )
    )
    return actors.filter((F.col("name_count") > 1) | (F.col("gender_count") > 1))


def count_credit_exclusions(
    credits: DataFrame, budgets: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Count cast entries and distinct films per exclusion reason, with retained entries under ``kept``."""
    exclusion_reason = (
        F.when(F.isnull("id"), "no_actor")
        .when(F.isnull("is_listed"), "no_film")
        .when(F.isnull("budget"), "no_budget")
        .when(~rules.has_plausible_budget(), "low_budget")
        .when(F.isnull("billing_order") | ~rules.is_top_billed(), "low_billing")
    )
    roles = (
        explode_cast(credits, ["id", "order"])
        .groupBy(CREDIT_KEY)
        .agg(
            F.count("*").alias("entries"), F.min("billing_order").alias("billing_order")
        )
    )
    roles = with_budgets(roles, budgets.withColumn("is_listed", F.lit(True)))
    roles = materialize(
        roles.select(*CREDIT_KEY, "entries", exclusion_reason.alias("removed_by")),
        "roles",
    )
    movie_counts = (
        roles.filter(F.isnull("removed_by"))
        .groupBy("id")
        .agg(F.count("*").alias("movie_count"))
    )

    outcome = F.coalesce(
        "removed_by", F.when(rules.has_enough_movies(), "kept").otherwise("few_films")
    )
    duplicate_count = F.when(F.isnull("id"), 0).otherwise(F.col("entries") - 1)
    outcome_counts = F.array(
        F.struct(
            outcome.alias("outcome"),
            (F.col("entries") - duplicate_count).alias("entries"),
        ),
        F.struct(F.lit("repeated").alias("outcome"), duplicate_count.alias("entries")),
    )
    return (
        skew_join(roles, movie_counts, "id", how="left")
        .select("movie_id", F.inline(outcome_counts))
        .filter(F.col("entries") > 0)
        .groupBy("outcome")
        .agg(
            F.sum("entries").alias("entry_count"),
            F.count_distinct("movie_id").alias("film_count"),
        )
    )


def _rank_by_gender(
    stats: DataFrame, metric: Column, rules: RankingRules, *group_cols: str
) -> DataFrame:
    qualifying = stats.filter(
        rules.has_enough_movies() & F.col("max_gender").isin(UNKNOWN, FEMALE, MALE)
    )
    return top_k_per_group(
        qualifying, [*group_cols, "max_gender"], [metric.desc(), "id"], rules.places
    )
