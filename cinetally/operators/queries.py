"""Queries over the published ratings."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.ranking import top_k


class PredicateError(ValueError):
    """Raised when a predicate is not a single boolean expression over the available columns."""


def filter_by_predicate(df: DataFrame, predicate: str) -> DataFrame:
    """Return the rows that satisfy a SQL predicate.

    The predicate is parsed as one expression and never interpolated into a statement, so it cannot
    inject clauses. It can still contain a subquery or call any function: accept it only from callers
    who are allowed to run SQL in this session.
    """
    try:
        # Parsing the bare predicate rejects unmatched closing parentheses. Parsing it in parentheses
        # rejects a trailing word that the parser would otherwise treat as an alias.
        df.filter(predicate)
        return df.filter(f"({predicate}\n)")
    except AnalysisException as error:
        raise PredicateError(
            f"unusable predicate {predicate!r}: {error.getMessage()}"
        ) from error


def rating_sort_order() -> list[Column]:
    """Return the sort order for query results, with the movie id as a deterministic tiebreaker."""
    return [F.desc("avg_movie_rating"), F.asc("movie_id")]


def run_ratings_query(ratings: DataFrame, predicate: str) -> DataFrame:
    """Return all ratings that satisfy a SQL predicate, highest-rated first."""
    return filter_by_predicate(ratings, predicate).orderBy(rating_sort_order())


def filter_well_rated(
    ratings: DataFrame, min_average: float = 3.5, min_votes: int = 3
) -> DataFrame:
    """Return the movies that meet both the minimum average rating and the minimum vote count."""
    return ratings.filter(
        (F.col("avg_movie_rating") >= min_average)
        & (F.col("number_of_votes") >= min_votes)
    )


def filter_by_title(ratings: DataFrame, pattern: str) -> DataFrame:
    """Filter movie titles by a case-insensitive SQL ``LIKE`` pattern. Null titles never match."""
    return ratings.filter(F.lower("movie_title").like(pattern.lower()))


def get_most_voted(ratings: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` rows by vote count, breaking ties by higher rating and then lower id."""
    order = [
        F.desc("number_of_votes"),
        *rating_sort_order(),
        "movie_title",
        "movie_runtime",
    ]
    return top_k(ratings, order, k)
