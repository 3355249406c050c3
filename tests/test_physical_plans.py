"""Test query plan properties that cannot be observed in the results on small datasets."""

import re

import pytest

from cinetally.jobs.history import VoteHistory
from cinetally.operators.votes import select_days, filter_valid_votes
from cinetally.plans import actors, audience, estimates, quality, ratings, storage
from cinetally.sources.tables import read_table
from cinetally.sources.vote_files import read_votes, read_votes_leniently
from tests.builders import write_lines
from tests.compare import get_physical_plan


def get_shuffle_keys(df):
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df)


def test_votes_are_shuffled_once_and_never_by_movie_alone(spark, sample_tables):
    ratings_df = ratings.join_metadata(spark, sample_tables)
    plan = get_physical_plan(ratings_df)

    assert get_shuffle_keys(ratings_df) == ["movie_id", "user_id, movie_id"]
    assert "partial_max" in plan and "partial_avg" in plan
    assert "PushedFilters: [IsNotNull(" in plan and "day_label" not in plan
    assert "BroadcastHashJoin" in plan


def test_lookup_above_threshold_is_not_broadcast(spark, sample_tables, configure):
    configure("autoBroadcastJoinThreshold", 1_000)
    assert "Broadcast" not in get_physical_plan(
        ratings.join_metadata(spark, sample_tables)
    )


def test_day_pattern_prunes_history_partitions(spark, odd_tables, tmp_path):
    history = VoteHistory(spark, tmp_path)
    history.load_votes(read_table(spark, odd_tables, "daily_votes"))
    assert re.search(
        r"PartitionFilters: \[[^\]]*RLIKE",
        get_physical_plan(select_days(history.read(), ".*5")),
    )


@pytest.mark.parametrize("read", [read_votes, read_votes_leniently])
def test_downstream_filters_do_not_duplicate_split_expression(spark, tmp_path, read):
    write_lines(tmp_path / "d/a.csv", "u,m,4.0,1")
    assert (
        get_physical_plan(filter_valid_votes(read(spark, tmp_path))).count("split(")
        == 1
    )


@pytest.mark.parametrize(
    "plan",
    [ratings.latest_vote_row, actors.best_billed_credit, actors.top_crew_by_budget],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_tables, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(plan(spark, sample_tables))
    )


def test_adhoc_queries_reuse_cached_ratings(spark, odd_tables):
    leaves = (
        ratings.filter_adhoc(spark, odd_tables)
        ._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
    )
    assert [leaves.apply(n).nodeName() for n in range(leaves.size())] == [
        "InMemoryRelation"
    ] * 4


def test_bucketed_refresh_avoids_shuffle_and_prunes_buckets(spark, odd_tables):
    table_count = spark.sql("SHOW TABLES").count()
    plan = get_physical_plan(
        storage.refresh_from_clusters(spark, odd_tables, ["1", "2", "1"])
    )

    assert "Exchange" not in plan
    assert re.findall(r"SelectedBucketsCount: (\d+) out of 200", plan) == ["200", "2"]
    assert spark.sql("SHOW TABLES").count() == table_count


def test_actor_ranking_prunes_unused_columns(spark, sample_tables):
    plan = get_physical_plan(actors.top_actors_per_gender(spark, sample_tables))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(schemas) == [
        "id:string,budget:string",
        "movie_id:string,cast_json:string",
    ]


@pytest.mark.parametrize(
    "plan",
    [
        ratings.most_voted_movies,
        storage.replacement_impact,
        quality.daily_feed_quality,
        quality.union_days,
        actors.billing_sensitivity,
        actors.co_star_pairs,
        audience.ratings_as_of_each_day,
        audience.weighted_top_movies,
        estimates.approx_cumulative_reach,
    ],
)
def test_plans_avoid_python_udfs_and_use_only_equi_joins(spark, sample_tables, plan):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_physical_plan(plan(spark, sample_tables))
    )


@pytest.mark.parametrize(
    "plan", [actors.filter_eligible_credits, actors.join_credits_movies]
)
def test_credits_budgets_join_avoids_broadcast(spark, odd_tables, plan):
    assert "Broadcast" not in get_final_plan(plan(spark, odd_tables))


def test_min_movies_filter_avoids_broadcast(spark, odd_tables):
    assert "Broadcast" not in get_final_plan(
        actors.having_min_movies(spark, odd_tables)
    )


def test_billing_sensitivity_avoids_broadcast(spark, odd_tables):
    assert "Broadcast" not in get_final_plan(
        actors.billing_sensitivity(spark, odd_tables)
    )
