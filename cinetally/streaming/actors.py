"""Streaming job that incrementally updates per-actor budget statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators.actors import budget_aggregates
from cinetally.operators.credits import (
    CREDIT_KEY,
    DEFAULT_RULES,
    RankingRules,
    get_eligible_credits,
)
from cinetally.operators.films import get_film_budgets
from cinetally.store.keyed_table import KeyedTable
from cinetally.store.scratch import materialize
from cinetally.streaming.base import StreamJob

CREDIT_SCHEMA = "id int, movie_id string, billing_order int, gender int, budget bigint"
STATS_SCHEMA = "id int, avg_budget double, movie_count bigint, max_gender int"


class ActorBudgetStream(StreamJob):
    """Maintains statistics for qualifying actors from a credits stream and a static film catalogue.

    All records for a film are considered together. A credit with a lower billing order replaces the
    stored one and can lower the gender code, so statistics for the affected actors are recomputed
    rather than updated with deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        films: DataFrame,
        rules: RankingRules = DEFAULT_RULES,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root, "actor_budgets")
        self._budgets = materialize(get_film_budgets(films), "budgets")
        self._rules = rules
        self._credits = KeyedTable(
            spark, f"{root}/actor_credits", CREDIT_SCHEMA, CREDIT_KEY, buckets
        )
        self._stats = KeyedTable(
            spark, f"{root}/actor_stats", STATS_SCHEMA, ["id"], buckets
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        eligible_credits = get_eligible_credits(batch, self._budgets, self._rules).drop(
            "name"
        )
        self._credits.merge(eligible_credits, _filter_credit_upserts)

        processed_version = self._stats.notes().get("credits_version", 0)
        version = self._credits.version()
        changed_actor_ids = (
            self._credits.changes(processed_version, version).select("id").distinct()
        )
        actor_credits = self._credits.read(version, matching=changed_actor_ids)
        stats = (
            actor_credits.groupBy("id")
            .agg(*budget_aggregates())
            .filter(self._rules.has_enough_movies())
        )
        self._stats.upsert(stats, credits_version=version)

    def read(self) -> DataFrame:
        return self._stats.read()


def _filter_credit_upserts(matched: DataFrame) -> DataFrame:
    order = F.col("billing_order")
    stored_order = F.col("stored.billing_order")
    has_higher_gender_code = F.coalesce(
        F.col("gender") > F.col("stored.gender"), F.isnotnull("gender")
    )
    should_update = (order < stored_order) | (
        (order == stored_order) & has_higher_gender_code
    )
    return matched.filter(F.isnull("stored") | should_update)
