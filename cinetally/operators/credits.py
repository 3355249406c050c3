"""Transformations that flatten the JSON lists in credit records to one row per person and film.

After a list is decoded, ``id`` identifies the person and ``movie_id`` the film.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.json_lists import decode_objects, get_object_field
from cinetally.operators.ranking import first_row_per_key
from cinetally.operators.skew import skew_join
from cinetally.schemas import CAST_FIELDS, CREW_FIELDS

# JSON fields whose names are SQL keywords.
FIELD_RENAMES = {"order": "billing_order", "character": "character_name"}
CREDIT_KEY = ["id", "movie_id"]


@dataclass(frozen=True)
class RankingRules:
    """Eligibility thresholds for the credits and actors in a budget ranking.

    Budgets below ``min_budget`` are placeholders or typos. Without the limit to the first
    ``billing_cutoff`` positions, stunt performers and bit players in blockbusters top every ranking.
    """

    min_budget: int = 1000
    billing_cutoff: int = 5
    min_movies: int = 5
    places: int = 10

    def is_top_billed(self) -> Column:
        return F.col("billing_order") < self.billing_cutoff

    def has_plausible_budget(self) -> Column:
        return F.col("budget") >= self.min_budget

    def has_enough_movies(self) -> Column:
        return F.col("movie_count") >= self.min_movies


DEFAULT_RULES = RankingRules()


def explode_cast(
    credits: DataFrame, fields: Sequence[str] = tuple(CAST_FIELDS)
) -> DataFrame:
    """Return one row per cast entry, with ``movie_id`` and ``title``. Only ``fields`` are decoded.

    An invalid list produces no rows, and a field that is missing or has the wrong type is null.
    """
    return _explode_entries(
        credits, "cast_json", {name: CAST_FIELDS[name] for name in fields}
    )


def count_cast_entries(credits: DataFrame) -> DataFrame:
    """Count each record's ``cast_entries``. The count is null if the list cannot be decoded."""
    entries = decode_objects(F.col("cast_json"), {"id": CAST_FIELDS["id"]})
    return credits.select(
        "movie_id", "title", F.array_size(entries).alias("cast_entries")
    )


def extract_actor_credits(credits: DataFrame, *fields: str) -> DataFrame:
    """Return the cast entries that have a non-null actor ``id``, with the requested ``fields``."""
    return (
        explode_cast(credits, ["id", *fields])
        .filter(F.col("id").isNotNull())
        .drop("title")
    )


def with_budgets(df: DataFrame, budgets: DataFrame, how: str = "left") -> DataFrame:
    """Join each row to its film's ``budget``. Unmatched rows get null, or are dropped if ``how`` is ``inner``.

    Both sides are shuffled. Spark greatly underestimates the decoded size of a few columns from a wide,
    compressed table, and would otherwise collect all budgets or all credits on the driver to broadcast them.
    """
    return skew_join(df, budgets.hint("merge"), "movie_id", how=how)


def deduplicate_credits(entries: DataFrame, *tiebreakers: str) -> DataFrame:
    """Keep one credit per actor and film: lowest billing order, then highest gender code, nulls last."""
    sort_order = [F.asc_nulls_last("billing_order"), F.desc_nulls_last("gender")]
    return first_row_per_key(
        entries, CREDIT_KEY, [*sort_order, *map(F.asc_nulls_last, tiebreakers)]
    )


def get_eligible_credits(
    credits: DataFrame, budgets: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated, top-billed actor credits for films with a plausible budget.

    Deduplication keeps a top-billed credit whenever one exists, so the rest of the cast can be filtered
    out before the shuffle.
    """
    top_billed = extract_actor_credits(credits, "order", "gender", "name").filter(
        rules.is_top_billed()
    )
    plausible_budgets = budgets.filter(rules.has_plausible_budget())
    return with_budgets(
        deduplicate_credits(top_billed, "name"), plausible_budgets, how="inner"
    )


def get_lead_actors(
    credits: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct ``id, movie_id`` pairs of top-billed actors, regardless of budget."""
    return (
        extract_actor_credits(credits, "order")
        .filter(rules.is_top_billed())
        .select(CREDIT_KEY)
        .distinct()
    )


def extract_crew_jobs(credits: DataFrame) -> DataFrame:
    """Return the distinct ``job, id, movie_id`` combinations in the crew lists."""
    entries = _explode_entries(credits, "crew_json", CREW_FIELDS)
    return entries.select("job", *CREDIT_KEY).dropna().distinct()


def upsert_credits(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one record per film) by ``movie_id``, replacing all matching existing records.

    ``merge_action`` indicates whether a row was ``inserted``, ``updated`` or left ``unchanged``.
    """
    existing_keys = (
        existing.select("movie_id")
        .distinct()
        .withColumn("merge_action", F.lit("updated"))
    )
    upserted = updates.join(existing_keys, "movie_id", "left").fillna(
        {"merge_action": "inserted"}
    )
    unchanged = skew_join(
        existing, updates.select("movie_id"), "movie_id", how="left_anti"
    )
    return upserted.unionByName(
        unchanged.withColumn("merge_action", F.lit("unchanged"))
    )


def _explode_entries(
    credits: DataFrame, json_col: str, fields: Mapping[str, str]
) -> DataFrame:
    entry = F.explode(decode_objects(F.col(json_col), fields)).alias("entry")
    field_cols = [
        get_object_field(F.col("entry"), name, data_type).alias(
            FIELD_RENAMES.get(name, name)
        )
        for name, data_type in fields.items()
    ]
    return credits.select("movie_id", "title", entry).select(
        "movie_id", "title", *field_cols
    )
