"""Queries for the film catalogue, credits, budget rankings and co-star graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.jobs.catalogue import CatalogueTables
from cinetally.operators import actors, co_stars, credits, films
from cinetally.sources.tables import read_table
from cinetally.store.scratch import scratch_path


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the catalogue's numeric string columns to numeric types."""
    typed_films = films.coerce_numeric(read_table(spark, data_dir, "films"))
    return typed_films.select("id", *films.NUMERIC_COLUMNS, "bad_fields")


def normalize_film_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write list columns to normalized tables and return each film's genres, keywords and other items."""
    tables = CatalogueTables(spark, scratch_path(spark, "catalogue"))
    tables.load(read_table(spark, data_dir, "films"))
    return tables.film_items()


def join_credits_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit record's title joined with its film's budget."""
    return credits.with_budgets(*_read_credits_and_budgets(spark, data_dir)).drop(
        "cast_json", "crew_json"
    )


def parse_cast_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each record's cast array, or null if it is malformed."""
    return credits.count_cast_entries(read_table(spark, data_dir, "film_credits"))


def flatten_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cast into one row per entry, with the film's title and budget."""
    film_credits, budgets = _read_credits_and_budgets(spark, data_dir)
    cast_entries = credits.explode_cast(film_credits)
    cast_cols = cast_entries.drop("movie_id", "title").columns
    return credits.with_budgets(cast_entries, budgets).select(
        "movie_id", "title", "budget", *cast_cols
    )


def best_billed_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-billed credit for each actor and film."""
    film_credits = read_table(spark, data_dir, "film_credits")
    actor_credits = credits.extract_actor_credits(
        film_credits, "order", "gender", "credit_id"
    )
    deduplicated = credits.deduplicate_credits(actor_credits, "credit_id")
    return deduplicated.select("id", "movie_id", "billing_order", "gender", "credit_id")


def filter_eligible_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to top-billed credits in films that meet the minimum budget."""
    return credits.get_eligible_credits(*_read_credits_and_budgets(spark, data_dir))


def actor_budget_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute budget statistics for each actor with an eligible credit."""
    return actors.compute_budget_stats(filter_eligible_credits(spark, data_dir))


def having_min_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actors with at least five eligible credits, sorted by average budget descending."""
    qualifying_actors = actors.qualifying_actors(
        filter_eligible_credits(spark, data_dir)
    )
    return qualifying_actors.orderBy(F.desc("avg_budget"), "id")


def top_actors_per_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten actors by average budget for each gender code."""
    return actors.top_actors(filter_eligible_credits(spark, data_dir))


def join_actor_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each qualifying actor's eligible credits with their budget statistics."""
    return actors.credits_with_stats(filter_eligible_credits(spark, data_dir))


def trimmed_geomean_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank actors by trimmed geometric mean budget, so a single outlier cannot dominate."""
    return actors.top_actors_by_trimmed_geomean(
        filter_eligible_credits(spark, data_dir)
    )


def billing_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actor rankings using billing cutoffs of five and ten actors per film."""
    return actors.billing_sensitivity(*_read_credits_and_budgets(spark, data_dir))


def unknown_gender_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any actor of unknown gender would rank in the top ten for either known gender."""
    return actors.check_unknown_gender(filter_eligible_credits(spark, data_dir))


def unfiltered_top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank actors without the billing and budget thresholds."""
    return actors.unfiltered_top_actors(*_read_credits_and_budgets(spark, data_dir))


def actor_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actors credited under multiple names or gender codes."""
    return actors.find_identity_conflicts(read_table(spark, data_dir, "film_credits"))


def credit_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cast entries excluded by each ranking rule."""
    return actors.count_credit_exclusions(*_read_credits_and_budgets(spark, data_dir))


def top_crew_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten crew members by average budget for each job."""
    return actors.top_crew(*_read_credits_and_budgets(spark, data_dir))


def co_star_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of lead actors who appear together in multiple films."""
    film_credits, budgets = _read_credits_and_budgets(spark, data_dir)
    return co_stars.find_co_star_pairs(credits.get_lead_actors(film_credits), budgets)


def actor_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lead actor's PageRank centrality in the co-star graph."""
    return co_stars.compute_actor_centrality(_read_leads(spark, data_dir))


def actor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of lead actors in the co-star graph."""
    return co_stars.find_actor_components(_read_leads(spark, data_dir))


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lead actor's degrees of separation from the actor with the most co-stars."""
    return co_stars.compute_degrees_of_separation(_read_leads(spark, data_dir))


def _read_credits_and_budgets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    budgets = films.get_film_budgets(read_table(spark, data_dir, "films"))
    return read_table(spark, data_dir, "film_credits"), budgets


def _read_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.get_lead_actors(read_table(spark, data_dir, "film_credits"))
