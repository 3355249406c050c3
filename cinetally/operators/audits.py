"""Data quality audits for the daily vote batches and for deduplication.

The deduplication audits use the lenient filter so that they include rows without an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.dates import SECONDS_PER_DAY, label_day
from cinetally.functions.numbers import floor_div
from cinetally.operators.lookup import prefix_columns
from cinetally.operators.ranking import with_row_numbers, top_k
from cinetally.operators.skew import split_hot_keys
from cinetally.operators.votes import complete_votes, is_valid, get_latest_votes
from cinetally.schemas import VOTE_COLUMNS, VOTE_KEY
from cinetally.session import estimate_shuffle_partitions, task_slots

ALL_DAYS = "ALL"
EXPECTED_RATING_RANGE = (1.0, 5.0)


def count_votes_per_key(votes: DataFrame) -> DataFrame:
    """Count ``raw_rows``, ``distinct_votes`` and deduplicated ``kept_rows`` per movie and user."""
    distinct_votes = (
        complete_votes(votes).groupBy(*VOTE_COLUMNS).agg(F.count("*").alias("copies"))
    )
    return distinct_votes.groupBy("movie_id", "user_id").agg(
        F.sum("copies").alias("raw_rows"),
        F.count("*").alias("distinct_votes"),
        # Distinct votes differ in timestamp or rating, so exactly one of them is the latest.
        F.lit(1).cast("bigint").alias("kept_rows"),
    )


def top_duplicate_keys(votes: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` movie and user pairs with the most raw rows."""
    return top_k(
        _count_raw_rows_per_key(votes), [F.desc("raw_rows"), "movie_id", "user_id"], k
    )


def stage_row_counts(votes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count rows at the ``raw``, ``deduplicated`` and ``joined`` stages in one pass over the votes."""
    vote_counts = (
        _count_raw_rows_per_key(votes)
        .groupBy("movie_id")
        .agg(F.sum("raw_rows").alias("raw"), F.count("*").alias("deduplicated"))
    )
    lookup_counts = (
        prefix_columns(lookup).groupBy("movie_id").agg(F.count("*").alias("joined"))
    )
    per_movie = vote_counts.join(lookup_counts, "movie_id", "left").fillna(
        {"joined": 1}
    )
    stages = ["raw", "deduplicated", "joined"]
    totals = per_movie.select(
        [F.zeroifnull(F.sum(stage)).alias(stage) for stage in stages]
    )
    return totals.unpivot([], stages, "stage", "row_count")


def count_distinct_movies(votes: DataFrame) -> DataFrame:
    """Return the exact distinct ``movie_count`` per day, plus an overall ``ALL`` row even for empty input."""
    daily_movies = complete_votes(votes).select("day_label", "movie_id").distinct()
    labelled = daily_movies.withColumn(
        "day_label", F.explode(F.array("day_label", F.lit(ALL_DAYS)))
    )
    total_placeholder = votes.sparkSession.range(1).select(
        F.lit(ALL_DAYS).alias("day_label")
    )
    return (
        labelled.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("day_label")
        .agg(F.count_distinct("movie_id").alias("movie_count"))
    )


def get_user_votes(votes: DataFrame, user_id: str) -> DataFrame:
    """Return one user's votes. Ids are compared as strings, so ``"01"`` does not match ``"1"``."""
    return votes.filter(F.col("user_id") == F.lit(str(user_id)))


def get_user_vote_history(votes: DataFrame, user_id: str) -> DataFrame:
    """Return one user's ``raw`` and ``deduplicated`` votes, numbered per stage by movie, time and rating."""
    raw = complete_votes(get_user_votes(votes, user_id))
    columns = ["movie_id", "ts", "rating"]
    stages = raw.select(F.lit("raw").alias("stage"), *columns).union(
        get_latest_votes(raw).select(F.lit("deduplicated"), *columns)
    )
    numbered = with_row_numbers(stages, columns, within=["stage"])
    return numbered.select("stage", "row_no", "movie_id", "rating", "ts")


def compute_feed_quality(votes: DataFrame) -> DataFrame:
    """Count the invalid rows and the valid but anomalous rows in each daily batch.

    The anomalies are ``out_of_range`` ratings, duplicates within the batch (``repeated_rows``) or of an
    earlier batch (``seen_earlier``), and votes timestamped before (``late_rows``) or after
    (``future_rows``) the labelled UTC day.
    """
    # Aggregate duplicates first so that each vote's window partition has at most one row per day.
    daily_counts = _count_daily_copies(votes)
    delivery_no = F.row_number().over(
        Window.partitionBy("ts", *VOTE_KEY, "rating").orderBy("day_label")
    )
    category_counts = (
        daily_counts.withColumn("redelivered", delivery_no > 1)
        .groupBy(
            "day_label",
            "redelivered",
            is_valid().alias("valid"),
            F.col("rating").between(*EXPECTED_RATING_RANGE).alias("in_range"),
            floor_div(F.col("ts"), SECONDS_PER_DAY).alias("vote_day"),
        )
        .agg(
            F.sum("copies").alias("copies"), F.sum(F.col("copies") - 1).alias("repeats")
        )
    )
    valid = F.col("valid")
    delay_days = label_day(F.col("day_label")) - F.col("vote_day")
    return category_counts.groupBy("day_label").agg(
        F.sum("copies").alias("row_count"),
        _sum_where(~valid).alias("invalid_rows"),
        _sum_where(valid & ~F.col("in_range")).alias("out_of_range"),
        _sum_where(valid, "repeats").alias("repeated_rows"),
        _sum_where(valid & F.col("redelivered")).alias("seen_earlier"),
        _sum_where(valid & (delay_days > 0)).alias("late_rows"),
        _sum_where(valid & (delay_days < 0)).alias("future_rows"),
    )


def _count_daily_copies(votes: DataFrame) -> DataFrame:
    """Count each vote's ``copies`` per day, co-locating all its days in one partition of bounded size.

    Most votes are unique, so map-side aggregation would just buffer them all in memory. Only hot keys
    are therefore pre-aggregated before the shuffle.
    """
    columns = [*VOTE_COLUMNS, "day_label"]
    cold, hot = split_hot_keys(
        votes.select(*columns, F.xxhash64(*VOTE_COLUMNS).alias("vote")), ["vote"]
    )
    counts = cold.select(*columns, F.lit(1).alias("count")).union(
        hot.groupBy(columns).count()
    )
    partitions = max(task_slots(votes.sparkSession), estimate_shuffle_partitions(votes))
    return (
        counts.repartition(partitions, "ts", *VOTE_KEY)
        .groupBy(columns)
        .agg(F.sum("count").alias("copies"))
    )


def _sum_where(condition: Column, count_col: str = "copies") -> Column:
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def _count_raw_rows_per_key(votes: DataFrame) -> DataFrame:
    return (
        complete_votes(votes)
        .groupBy("movie_id", "user_id")
        .agg(F.count("*").alias("raw_rows"))
    )
