"""Test every exact built-in query against its reference SQL, on both sample and edge-case tables."""

import pytest

from cinetally.plans import (
    actors,
    actors_sql,
    audience,
    audience_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
    storage,
    storage_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    ratings.latest_vote: ratings_sql.LATEST_VOTES,
    ratings.latest_vote_row: ratings_sql.LATEST_VOTE_ROWS,
    ratings.movie_averages: ratings_sql.MOVIE_AVERAGES,
    ratings.join_metadata: ratings_sql.MOVIE_RATINGS,
    ratings.filter_rating_thresholds: ratings_sql.WELL_RATED_MOVIES,
    ratings.like_title: ratings_sql.S_TITLES,
    ratings.order_by_measure: ratings_sql.MOVIE_AVERAGES,
    ratings.publish_view: ratings_sql.MOVIE_RATINGS,
    ratings.refresh_averages: ratings_sql.MOVIE_AVERAGES,
    ratings.write_ratings_table: ratings_sql.MOVIE_RATINGS,
    ratings.query_ratings: ratings_sql.WELL_RATED_S_TITLES,
    ratings.filter_adhoc: ratings_sql.EXAMPLE_ANSWERS,
    ratings.select_days: ratings_sql.AVERAGES_BY_DAY_PATTERN,
    ratings.flexible_metadata: ratings_sql.RATINGS_BY_LOOKUP,
    ratings.most_voted_movies: ratings_sql.MOST_VOTED_MOVIES,
    storage.store_day: storage_sql.STORED_DAYS,
    storage.replace_day: storage_sql.VOTES_AFTER_RESENDS,
    storage.incremental_refresh: storage_sql.AVERAGES_AFTER_RESENDS,
    storage.refresh_during_load: storage_sql.RATINGS_AFTER_RESENDS,
    storage.replacement_impact: storage_sql.REPLACEMENT_IMPACT,
    storage.latest_vote_changes: storage_sql.LATEST_VOTE_CHANGES,
    storage.compact_vote_days: storage_sql.DAILY_LATEST_VOTES,
    storage.refresh_from_clusters: storage_sql.AVERAGES_BY_SCOPE,
    storage.release_replaced_days: storage_sql.DELIVERIES_AFTER_RELEASE,
    storage.erase_voters: storage_sql.AVERAGES_WITHOUT_ERASED_VOTERS,
    storage.compact_small_table: storage_sql.NUMBERED_LOOKUP,
    quality.filter_complete_votes: quality_sql.COMPLETE_VOTES,
    quality.drop_malformed_votes: quality_sql.WELL_FORMED_VOTES,
    quality.quarantine_malformed_votes: quality_sql.MALFORMED_LINES,
    quality.union_days: quality_sql.VOTES_OF_ALL_DELIVERIES,
    quality.votes_per_key: quality_sql.VOTES_PER_KEY,
    quality.most_repeated_keys: quality_sql.MOST_REPEATED_KEYS,
    quality.stage_row_counts: quality_sql.STAGE_ROW_COUNTS,
    quality.distinct_movies: quality_sql.DISTINCT_MOVIES,
    quality.user_vote_history: quality_sql.EXAMPLE_USER_HISTORY,
    quality.daily_feed_quality: quality_sql.DAILY_FEED_QUALITY,
    quality.metadata_coverage: quality_sql.LOOKUP_PROBLEMS,
    quality.metadata_changes: quality_sql.LOOKUP_CHANGES,
    actors.coerce_numeric: actors_sql.TYPED_FILMS,
    actors.normalize_film_catalog: actors_sql.FILM_ITEMS,
    actors.join_credits_movies: actors_sql.RECORD_BUDGETS,
    actors.parse_cast_json: actors_sql.CAST_SIZES,
    actors.flatten_cast: actors_sql.CAST_ENTRIES,
    actors.best_billed_credit: actors_sql.BEST_BILLED_CREDITS,
    actors.filter_eligible_credits: actors_sql.ELIGIBLE_CREDITS,
    actors.actor_budget_stats: actors_sql.ACTOR_BUDGET_STATS,
    actors.having_min_movies: actors_sql.QUALIFYING_ACTORS,
    actors.top_actors_per_gender: actors_sql.TOP_ACTORS,
    actors.join_actor_credits: actors_sql.QUALIFYING_ACTORS_FILMS,
    actors.trimmed_geomean_budget: actors_sql.TOP_ACTORS_BY_TRIMMED_GEOMEAN,
    actors.billing_sensitivity: actors_sql.TOP_ACTORS_BY_CUTOFF,
    actors.unknown_gender_check: actors_sql.UNKNOWN_GENDER_CHECK,
    actors.unfiltered_top_actors: actors_sql.UNFILTERED_TOP_ACTORS,
    actors.actor_identity_conflicts: actors_sql.IDENTITY_CONFLICTS,
    actors.credit_exclusions: actors_sql.CREDIT_EXCLUSIONS,
    actors.top_crew_by_budget: actors_sql.TOP_CREW,
    actors.co_star_pairs: actors_sql.CO_STAR_PAIRS,
    actors.actor_centrality: actors_sql.ACTOR_CENTRALITY,
    actors.actor_components: actors_sql.ACTOR_CIRCLES,
    actors.actor_separation: actors_sql.ACTOR_SEPARATION,
    audience.ratings_as_of_each_day: audience_sql.AVERAGES_AS_OF_EACH_DAY,
    audience.vote_validity_intervals: audience_sql.VOTE_VALIDITY_INTERVALS,
    audience.revote_effect: audience_sql.REVOTE_EFFECT,
    audience.rating_bursts: audience_sql.RATING_BURSTS,
    audience.rating_distribution: audience_sql.RATING_DISTRIBUTION,
    audience.weighted_top_movies: audience_sql.WEIGHTED_TOP_MOVIES,
    audience.voter_profiles: audience_sql.VOTER_PROFILES,
    audience.similar_movies: audience_sql.SIMILAR_MOVIES,
    audience.debiased_movie_ratings: audience_sql.DEBIASED_RATINGS,
    audience.genre_decade_ratings: audience_sql.GENRE_DECADE_RATINGS,
    audience.actor_audience_ratings: audience_sql.ACTOR_AUDIENCE_RATINGS,
}

# These queries either must return fixed rows on empty input or branch on row counts.
SENSITIVE_TO_EMPTY_INPUT = [
    ratings.query_ratings,
    storage.incremental_refresh,
    storage.compact_small_table,
    storage.release_replaced_days,
    quality.stage_row_counts,
    quality.distinct_movies,
    quality.user_vote_history,
    quality.metadata_changes,
    actors.unknown_gender_check,
    actors.actor_components,
    actors.actor_separation,
    audience.ratings_as_of_each_day,
    audience.weighted_top_movies,
    audience.similar_movies,
]


@pytest.mark.parametrize("plan", SQL_BY_QUERY)
def test_result_equals_sql(spark, tables, plan):
    assert_matches_sql(plan(spark, tables), SQL_BY_QUERY[plan], tables)


@pytest.mark.parametrize("plan", SENSITIVE_TO_EMPTY_INPUT)
def test_result_equals_sql_on_empty_input(spark, empty_tables, plan):
    assert_matches_sql(plan(spark, empty_tables), SQL_BY_QUERY[plan], empty_tables)


@pytest.mark.parametrize(
    ("plan", "measure", "key"),
    [
        (ratings.order_by_measure, "avg_movie_rating", "movie_id"),
        (ratings.filter_rating_thresholds, "avg_movie_rating", "movie_id"),
        (actors.having_min_movies, "avg_budget", "id"),
    ],
)
def test_rankings_sort_descending_and_break_ties_by_id(
    spark, sample_tables, plan, measure, key
):
    sort_keys = [
        (-row[measure], row[key]) for row in plan(spark, sample_tables).collect()
    ]
    assert len(sort_keys) > 10 and sort_keys == sorted(sort_keys)
