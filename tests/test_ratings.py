"""Test vote deduplication and aggregation, lookup joins, and predicate queries."""

import math

import pytest

from cinetally.operators.lookup import join_lookup, prefix_columns
from cinetally.operators.queries import PredicateError, run_ratings_query
from cinetally.operators.votes import (
    get_latest_valid_votes,
    get_latest_vote_rows,
    compute_movie_averages,
)
from cinetally.schemas import AVERAGES_SCHEMA, DAILY_VOTE_SCHEMA
from tests.builders import LOOKUP_SCHEMA, frame
from tests.compare import assert_rows


@pytest.fixture
def averages(spark):
    return frame(spark, AVERAGES_SCHEMA, [("1", 4.0, 3), ("01", 2.0, 1), ("2", 4.5, 9)])


@pytest.mark.parametrize(
    ("votes", "winner"),
    [
        pytest.param(
            [(5.0, 10, "1"), (3.0, 12, "1"), (4.0, 11, "1")],
            (3.0, 12, "1"),
            id="by time",
        ),
        pytest.param([(2.0, 20, "1"), (5.0, 10, "2")], (2.0, 20, "1"), id="not by day"),
        pytest.param(
            [(2.0, 10, "1"), (4.0, 10, "2")], (4.0, 10, "2"), id="then by rating"
        ),
        pytest.param([(4.0, 10, "2"), (4.0, 10, "1")], (4.0, 10, "1"), id="first copy"),
        pytest.param(
            [
                (9.0, -1, "1"),
                (math.nan, 5, "1"),
                (math.inf, 6, "1"),
                (None, 7, "1"),
                (3.0, None, "1"),
            ],
            (9.0, -1, "1"),
            id="only valid ones, of any size",
        ),
    ],
)
def test_deduplication_keeps_latest_valid_vote(spark, votes, winner):
    votes_df = frame(spark, DAILY_VOTE_SCHEMA, [("u", "m", *vote) for vote in votes])
    assert_rows(get_latest_valid_votes(votes_df), [("m", "u", *winner[:2])])
    assert_rows(get_latest_vote_rows(votes_df), [("u", "m", *winner)])


def test_averages_compare_ids_as_strings_and_count_each_voter_once(spark):
    votes = [
        ("1", "1", 5.0, 1),
        ("1", "1", 3.0, 2),
        ("01", "1", 4.0, 1),
        ("2", "1", 1.0, 1),
    ]
    votes += [("1", "01", 2.0, 1), (None, "1", 5.0, 1), ("1", None, 5.0, 1)]
    votes_df = frame(spark, DAILY_VOTE_SCHEMA, votes)
    assert_rows(
        compute_movie_averages(get_latest_valid_votes(votes_df)),
        [("1", 8 / 3, 3), ("01", 2.0, 1)],
    )


def test_lookup_join_keeps_unmatched_movies_and_fans_out_on_duplicate_keys(
    spark, averages
):
    lookup_rows = [
        ("1", "A", "90"),
        ("1", "B", None),
        ("2", None, "n/a"),
        ("3", "Unrated", "1"),
    ]
    assert_rows(
        join_lookup(averages, frame(spark, LOOKUP_SCHEMA, lookup_rows)),
        [
            ("1", "A", "90", 4.0, 3),
            ("1", "B", None, 4.0, 3),
            ("01", None, None, 2.0, 1),
            ("2", None, "n/a", 4.5, 9),
        ],
    )


def test_lookup_join_passes_through_arbitrary_columns_in_any_order(spark, averages):
    lookup_df = spark.createDataFrame(
        [("PG", "90", "1", "A")], ["u.s. rating", "runtime", "movie_id", "title"]
    )
    assert join_lookup(averages, lookup_df).filter(
        "movie_id = '1'"
    ).first().asDict() == {
        "movie_id": "1",
        "movie_title": "A",
        "movie_runtime": "90",
        "movie_u.s. rating": "PG",
        "avg_movie_rating": 4.0,
        "number_of_votes": 3,
    }


@pytest.mark.parametrize("schema", ["title string", "id string, movie_id string"])
def test_lookup_requires_exactly_one_id_column(spark, schema):
    with pytest.raises(ValueError, match="lookup"):
        prefix_columns(frame(spark, schema, []))


def test_query_results_are_sorted_by_rating_descending(averages):
    rows = run_ratings_query(
        averages, "number_of_votes >= 3 -- enough to trust"
    ).collect()
    assert [row.movie_id for row in rows] == ["2", "1"]


@pytest.mark.parametrize(
    "predicate",
    [
        "",
        "1=1 UNION SELECT 1, 2, 3",
        "true) OR (true",
        "true; SELECT 1",
        "true ORDER BY 1",
        "number_of_votes > 1 votes",
        "no_such_column = 1",
        "number_of_votes",
    ],
)
def test_predicate_must_be_single_boolean_expression(averages, predicate):
    with pytest.raises(PredicateError):
        run_ratings_query(averages, predicate)
