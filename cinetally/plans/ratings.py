"""Plans for computing, publishing and querying average movie ratings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.numbers import DECIMAL_PATTERN
from cinetally.jobs.publishing import RatingsTable
from cinetally.jobs.ratings import RatingsJob
from cinetally.operators import queries, votes
from cinetally.operators.lookup import join_lookup, get_latest_edition
from cinetally.schemas import AVERAGE_COLUMNS
from cinetally.sources.json_output import with_json, write_json_array
from cinetally.sources.tables import read_table
from cinetally.store.scratch import scratch_path

WELL_RATED_S_TITLES = (
    "avg_movie_rating >= 3.5 AND number_of_votes >= 3 AND lower(movie_title) LIKE 's%'"
)
WELL_KNOWN_S_TITLES = (
    "avg_movie_rating >= 3.5 AND number_of_votes >= 5 AND lower(movie_title) LIKE 's%'"
)
EXAMPLE_PREDICATES = (
    f"movie_runtime RLIKE r'{DECIMAL_PATTERN}' AND try_cast(movie_runtime AS DOUBLE) >= 120",
    "movie_title IS NULL",
    "avg_movie_rating < 2.5 AND number_of_votes >= 3",
    "contains(lower(movie_title), ': ii')",
)
EXAMPLE_DAY_PATTERNS = (".*[12]", "202403(0|1)5", "2024")


def latest_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid vote per (movie, user) key."""
    return votes.get_latest_valid_votes(read_table(spark, data_dir, "daily_votes"))


def latest_vote_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest vote per (movie, user) key with the day it was first delivered."""
    latest_votes = votes.get_latest_vote_rows(
        read_table(spark, data_dir, "daily_votes")
    )
    return latest_votes.select("movie_id", "user_id", "rating", "ts", "day_label")


def movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's average rating and vote count without writing to storage."""
    return votes.compute_movie_averages(latest_vote(spark, data_dir))


def join_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the movie averages to the lookup to add titles and runtimes."""
    lookup = read_table(spark, data_dir, "movie_lookup")
    return join_lookup(movie_averages(spark, data_dir), lookup)


def order_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie averages sorted by rating descending."""
    return movie_averages(spark, data_dir).orderBy(queries.rating_sort_order())


def result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each rated movie as a JSON object for a JSON Lines feed."""
    return with_json(join_metadata(spark, data_dir)).select("json_text")


def filter_rating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies averaging at least 3.5 from three or more voters, sorted by rating descending."""
    return queries.filter_well_rated(join_metadata(spark, data_dir)).orderBy(
        queries.rating_sort_order()
    )


def like_title(spark: SparkSession, data_dir: str, pattern: str = "s%") -> DataFrame:
    """Return rated movies whose title matches a case-insensitive ``LIKE`` pattern."""
    return queries.filter_by_title(join_metadata(spark, data_dir), pattern)


def refresh_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute, store and publish the averages, then return the published values."""
    return (
        _build_ratings_table(spark, data_dir)
        .publish()
        .select("movie_id", *AVERAGE_COLUMNS)
    )


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ratings as a global temporary view and return its contents."""
    _publish_ratings(spark, data_dir)
    return spark.sql("SELECT * FROM global_temp.ratings")


def write_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the averages, then read them back joined to the lookup."""
    return _build_ratings_table(spark, data_dir).with_lookup(
        read_table(spark, data_dir, "movie_lookup")
    )


def query_ratings(
    spark: SparkSession, data_dir: str, predicate: str = WELL_RATED_S_TITLES
) -> DataFrame:
    """Load all days, refresh, publish, and return rows matching a SQL predicate, highest rating first."""
    job = RatingsJob(spark, scratch_path(spark, "ratings"))
    job.history.load_votes(read_table(spark, data_dir, "daily_votes"))
    job.refresh()
    job.publish(read_table(spark, data_dir, "movie_lookup"))
    return job.query(predicate)


def query_ratings_json(
    spark: SparkSession,
    data_dir: str,
    predicate: str = WELL_KNOWN_S_TITLES,
    output: str | None = None,
) -> DataFrame:
    """Write the rows matching a predicate as a JSON array and return them with a ``json_text`` column."""
    ratings = _publish_ratings(spark, data_dir)
    matches = queries.filter_by_predicate(ratings, predicate)
    write_json_array(
        matches, queries.rating_sort_order(), output or scratch_path(spark, "answer")
    )
    return with_json(matches).orderBy(queries.rating_sort_order())


def filter_adhoc(
    spark: SparkSession, data_dir: str, predicates: Sequence[str] = EXAMPLE_PREDICATES
) -> DataFrame:
    """Filter the cached ratings view by each predicate and union the results, tagged by ``predicate_no``."""
    ratings = _publish_ratings(spark, data_dir, cache=True)
    results = [
        queries.filter_by_predicate(ratings, predicate).select(
            F.lit(index).alias("predicate_no"), "*"
        )
        for index, predicate in enumerate(predicates, start=1)
    ]
    return reduce(DataFrame.union, results)


def select_days(
    spark: SparkSession,
    data_dir: str,
    day_patterns: Sequence[str] = EXAMPLE_DAY_PATTERNS,
) -> DataFrame:
    """For each regex, compute movie averages over the days whose label fully matches it."""
    history = read_table(spark, data_dir, "daily_votes")

    def compute_averages(pattern: str) -> DataFrame:
        latest_votes = votes.get_latest_valid_votes(votes.select_days(history, pattern))
        return votes.compute_movie_averages(latest_votes).select(
            F.lit(pattern).alias("day_pattern"), "*"
        )

    return reduce(DataFrame.union, map(compute_averages, day_patterns))


def flexible_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the averages to the original and latest lookups, whose schemas differ, and union the results."""
    table = _build_ratings_table(spark, data_dir)
    lookups = {
        "lookup_editions": get_latest_edition(
            read_table(spark, data_dir, "lookup_editions")
        ),
        "movie_lookup": read_table(spark, data_dir, "movie_lookup"),
    }
    with_latest_lookup, with_original_lookup = (
        table.with_lookup(lookup).select(F.lit(name).alias("lookup_name"), "*")
        for name, lookup in lookups.items()
    )
    return with_latest_lookup.unionByName(
        with_original_lookup, allowMissingColumns=True
    )


def most_voted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 movies by vote count."""
    return queries.get_most_voted(join_metadata(spark, data_dir))


def _build_ratings_table(spark: SparkSession, data_dir: str) -> RatingsTable:
    table = RatingsTable(spark, scratch_path(spark, "ratings"))
    table.store(movie_averages(spark, data_dir))
    return table


def _publish_ratings(
    spark: SparkSession, data_dir: str, cache: bool = False
) -> DataFrame:
    return _build_ratings_table(spark, data_dir).publish(
        read_table(spark, data_dir, "movie_lookup"), cache
    )
