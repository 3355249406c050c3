"""Tests for co-star graph topologies missing from the sample tables: a very large cast and a long chain."""

import pytest
from pyspark.sql import functions as F

from cinetally.operators import co_stars
from cinetally.operators.credits import get_lead_actors
from cinetally.plans import actors_sql
from cinetally.sources.tables import read_table
from tests.builders import frame
from tests.compare import assert_matches_sql, assert_rows

LARGE_CAST_SIZE = 100_000


def create_leads_df(spark, *casts):
    rows = [
        (actor_id, f"film {n}")
        for n, actor_ids in enumerate(casts)
        for actor_id in actor_ids
    ]
    return frame(spark, "id int, movie_id string", rows)


@pytest.fixture
def huge_film(spark):
    """Return a single film's cast that would yield five billion co-star pairs if materialised."""
    return spark.range(LARGE_CAST_SIZE).select(
        F.col("id").cast("int"), F.lit("huge").alias("movie_id")
    )


def test_co_star_pairs_count_large_cast_film_as_shared(spark, huge_film):
    leads_df = huge_film.union(
        create_leads_df(spark, [1, 2, -1], [1, 2, 3], [-1, -2], [-1, -2])
    )
    budget_by_film = {"huge": 4000, "film 0": 2000, "film 1": 5}
    budgets_df = frame(spark, "movie_id string, budget bigint", budget_by_film.items())
    assert_rows(
        co_stars.find_co_star_pairs(leads_df, budgets_df),
        [(1, 2, 3, 3000.0), (1, 3, 2, 4000.0), (2, 3, 2, 4000.0), (-2, -1, 2, None)],
    )


def test_centrality_is_uniform_within_large_cast(spark, huge_film):
    scores_df = co_stars.compute_actor_centrality(
        huge_film.union(create_leads_df(spark, [1, 2], [-1])), iterations=2
    )
    assert_rows(
        scores_df.groupBy("co_stars", F.round("score", 8)).count(),
        [(LARGE_CAST_SIZE - 1, 1.0, LARGE_CAST_SIZE)],
    )


def test_salting_does_not_change_centrality(spark, odd_tables):
    credits_df = read_table(spark, odd_tables, "film_credits")
    scores_df = co_stars.compute_actor_centrality(
        get_lead_actors(credits_df), links_per_shard=3
    )
    assert_matches_sql(scores_df, actors_sql.ACTOR_CENTRALITY, odd_tables)


def test_long_chain_is_single_connected_component(spark):
    chain = [[n, n + 1] for n in range(10, 309)]
    components_df = co_stars.find_actor_components(
        create_leads_df(spark, *chain, [1], [3, 2])
    )
    assert_rows(
        components_df,
        [(1, 1, 1), (2, 2, 2), (3, 2, 2), *((n, 10, 300) for n in range(10, 310))],
    )


def test_separation_starts_from_actor_with_most_co_stars_not_most_films(spark):
    leads_df = create_leads_df(
        spark, [1, 2], [1, 2], [1, 2], [2, 3], [3, 4], [4, 5], [9]
    )
    expected_hops = {1: 1, 2: 0, 3: 1, 4: 2, 5: 3, 9: None}
    assert_rows(
        co_stars.compute_degrees_of_separation(leads_df),
        [(actor_id, 2, hops) for actor_id, hops in expected_hops.items()],
    )
