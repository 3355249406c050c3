"""Tests that compare approximate aggregations with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from cinetally.operators import sketches
from cinetally.plans import estimates
from cinetally.plans.common_sql import LATEST_VALID, REPLACED, VALID
from cinetally.sources.tables import read_table
from tests.compare import assert_rows, connect

DATED_CTE = rf"""{VALID},
dated AS (
    SELECT *, epoch(try_strptime(day_label, '%Y%m%d'))::BIGINT // 86400 AS day FROM valid
    WHERE regexp_full_match(day_label, '\d{{8}}') AND day IS NOT NULL)"""


def run_reference_query(tables, sql):
    return connect(tables).sql(sql).fetchall()


@pytest.fixture
def crowd(spark):
    """Return skewed votes with far more users than a sketch can hold.

    One user and one movie each account for a third of the rows.
    """
    row_id = F.col("id")
    return spark.range(300_000).select(
        F.when(row_id % 3 == 0, "bot")
        .otherwise(row_id.cast("string"))
        .alias("user_id"),
        F.when(row_id % 3 == 1, "hit")
        .otherwise((row_id % 50_000).cast("string"))
        .alias("movie_id"),
        F.lit(3.0).alias("rating"),
        row_id.alias("ts"),
        F.lit("19700101").alias("day_label"),
    )


def test_approx_movie_voters_is_within_tolerance_after_resends(spark, tables):
    sql = f"WITH {REPLACED} SELECT movie_id, count(DISTINCT user_id) FROM replaced GROUP BY ALL"
    estimated = dict(estimates.approx_movie_voters(spark, tables).collect())
    assert estimated == pytest.approx(
        dict(run_reference_query(tables, sql)), rel=0.05, abs=2
    )


def test_voter_sketch_size_is_bounded_at_high_cardinality(crowd):
    sketches_df = sketches.build_daily_voter_sketches(crowd.filter("movie_id = 'hit'"))
    assert len(sketches_df.first().voters) < 17_000
    assert sketches.estimate_voters(sketches_df).first().approx_voters == pytest.approx(
        100_000, rel=0.05
    )


def test_approx_cumulative_reach_is_within_tolerance(spark, tables):
    sql = f"""
    WITH {DATED_CTE}
    SELECT d.day_label, count(DISTINCT user_id) FILTER (v.day = d.day),
           count(DISTINCT user_id) FILTER (v.day > d.day - 7),
           count(DISTINCT user_id), count(DISTINCT movie_id)
    FROM (SELECT DISTINCT day_label, day FROM dated) d JOIN dated v ON v.day <= d.day
    GROUP BY ALL ORDER BY ALL"""
    rows = sorted(estimates.approx_cumulative_reach(spark, tables).collect())
    for row, expected in zip(rows, run_reference_query(tables, sql), strict=True):
        assert row.day_label == expected[0]
        assert row[1:] == pytest.approx(expected[1:], rel=0.05, abs=3)


def test_approx_lateness_quantiles_are_within_rank_tolerance(spark, tables):
    sql = f"WITH {DATED_CTE} SELECT day_label, list_sort(list((day + 1) * 86400 - ts)) FROM dated GROUP BY ALL"
    ages_by_day = dict(run_reference_query(tables, sql))
    rows = estimates.approx_lateness_quantiles(spark, tables).collect()

    assert sorted(row.day_label for row in rows) == sorted(ages_by_day)
    for day, count, *quantiles in rows:
        assert count == len(ages_by_day[day])
        for probability, age in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(ages_by_day[day], age) + 1
            max_rank = bisect_right(ages_by_day[day], age)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_heavy_keys_are_within_tolerance(spark, tables):
    sql = f"""
    WITH {VALID}
    SELECT 'movie', movie_id, count(*) FROM valid GROUP BY ALL
    UNION ALL SELECT 'user', user_id, count(*) FROM valid GROUP BY ALL"""
    exact = {
        (kind, key): count for kind, key, count in run_reference_query(tables, sql)
    }
    total_votes = sum(exact.values()) / 2
    estimated = {
        (kind, key): n
        for kind, key, n in estimates.approx_heavy_keys(spark, tables).collect()
    }

    assert {
        key for key, count in exact.items() if count >= 0.004 * total_votes
    } <= estimated.keys()
    assert all(exact[key] >= 0.002 * total_votes for key in estimated)
    assert estimated == pytest.approx(
        {key: exact[key] for key in estimated}, abs=0.001 * total_votes
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(crowd):
    estimated = {
        (kind, key): count
        for kind, key, count in sketches.find_heavy_hitters(crowd).collect()
    }
    assert estimated == pytest.approx(
        {("user", "bot"): 100_000, ("movie", "hit"): 100_000}, abs=300
    )


def test_ten_percent_sample_approximates_movie_averages(spark, sample_tables):
    sql = f"""
    WITH {LATEST_VALID} SELECT movie_id, count(*), avg(rating), stddev_pop(rating) FROM counted GROUP BY ALL"""
    sample_stats = {
        row[0]: row[1:]
        for row in estimates.sampled_movie_averages(spark, sample_tables).collect()
    }
    for movie, vote_count, mean, stddev in run_reference_query(sample_tables, sql):
        sample_size, sample_mean = sample_stats.get(movie, (0, None))
        assert abs(sample_size - vote_count / 10) <= 2 * math.sqrt(vote_count) + 3
        assert sample_size < 30 or abs(sample_mean - mean) <= 4 * stddev / math.sqrt(
            sample_size
        )


def test_sampling_is_independent_of_row_order(spark, odd_tables):
    votes_df = read_table(spark, odd_tables, "daily_votes")
    assert_rows(
        sketches.compute_sampled_averages(votes_df.repartition(5), 0.5),
        sketches.compute_sampled_averages(votes_df, 0.5),
    )


@pytest.mark.parametrize(
    "plan",
    [
        estimates.approx_movie_voters,
        estimates.approx_cumulative_reach,
        estimates.approx_lateness_quantiles,
        estimates.approx_heavy_keys,
        estimates.approx_audience_overlap,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, plan):
    assert plan(spark, empty_tables).collect() == []
