"""Time-based analysis of votes and average ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.dates import SECONDS_PER_DAY
from cinetally.functions.numbers import floor_div
from cinetally.operators import skew
from cinetally.operators.votes import (
    averages_from_histogram,
    collect_day_labels,
    get_latest_votes,
    compute_histogram_deltas,
    filter_valid_votes,
    vote_order,
)
from cinetally.schemas import VOTE_KEY


def compute_as_of_averages(votes: DataFrame) -> DataFrame:
    """Compute point-in-time movie averages after each daily batch, labelled by ``as_of_day``.

    To avoid re-aggregating the history for every day, each vote that supersedes the user's earlier
    batches becomes a delta to the movie's rating histogram, and the counts are forward-filled.
    Partitions of both windows hold at most one row per day.
    """
    day_labels = collect_day_labels(votes)
    calendar = F.lit(day_labels).cast("array<string>")

    vote_window = Window.partitionBy(*VOTE_KEY).orderBy("day_label")
    previous_vote = F.max(vote_order()).over(
        vote_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = (
        get_latest_votes(filter_valid_votes(votes), "day_label")
        .withColumn("standing", previous_vote)
        .filter(F.isnull("standing") | (vote_order() > F.col("standing")))
        .withColumn("previous_rating", F.col("standing.rating"))
    )
    daily_deltas = (
        compute_histogram_deltas(changes, "day_label")
        .groupBy("movie_id", "rating", "day_label")
        .agg(F.sum("votes").alias("step"))
        .withColumn(
            "day_no", F.array_position(calendar, F.col("day_label")).cast("int")
        )
    )
    rating_window = Window.partitionBy("movie_id", "rating").orderBy("day_no")
    intervals = daily_deltas.withColumns(
        {
            "votes": F.sum("step").over(rating_window),
            "days": F.lead("day_no", default=len(day_labels) + 1).over(rating_window)
            - F.col("day_no"),
        }
    ).filter(F.col("votes") > 0)
    histograms = intervals.withColumn(
        "as_of_day", F.explode(F.slice(calendar, "day_no", "days"))
    )
    return averages_from_histogram(histograms, "as_of_day")


def build_validity_intervals(
    votes: DataFrame, hot_key_rows: int = skew.HOT_KEY_ROWS
) -> DataFrame:
    """Build the rating history of each user and movie with validity intervals (SCD Type 2).

    ``valid_to`` is exclusive, and null for the current vote. User-movie pairs with more than about
    ``hot_key_rows`` votes, such as those from bots, are partitioned across tasks by time.
    """
    votes = filter_valid_votes(votes).select(*VOTE_KEY, "ts", "rating")
    regular_votes, hot_votes = skew.split_hot_keys(votes, VOTE_KEY, hot_key_rows)

    def deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy(*VOTE_KEY, "ts").agg(F.max("rating").alias("rating"))

    # Repartition regular keys so the aggregation and the window share one shuffle.
    regular_votes = deduplicate_by_timestamp(regular_votes.repartition(*VOTE_KEY))
    hot_votes = deduplicate_by_timestamp(hot_votes)
    history = skew.with_neighbours(
        regular_votes, VOTE_KEY, "ts", vote_order()
    ).unionByName(
        skew.with_neighbours_blockwise(hot_votes, VOTE_KEY, "ts", vote_order())
    )
    return history.select(
        "movie_id",
        "user_id",
        F.col("ts").alias("valid_from"),
        F.col("next.ts").alias("valid_to"),
        "rating",
        F.col("previous.rating").alias("previous_rating"),
    )


def compute_revote_effect(votes: DataFrame) -> DataFrame:
    """Compute each movie's average rating over all, first and latest votes.

    Also counts the voters who raised or lowered their rating.
    """
    voter_stats = (
        filter_valid_votes(votes)
        .groupBy(VOTE_KEY)
        .agg(
            F.sum("rating").alias("raw_sum"),
            F.count("*").alias("raw_rows"),
            F.min(vote_order())["rating"].alias("first"),
            F.max(vote_order())["rating"].alias("latest"),
        )
    )
    return voter_stats.groupBy("movie_id").agg(
        (F.sum("raw_sum") / F.sum("raw_rows")).alias("raw_avg"),
        F.avg("first").alias("first_avg"),
        F.avg("latest").alias("latest_avg"),
        F.count("*").alias("voters"),
        F.count_if(F.col("latest") > F.col("first")).alias("raised"),
        F.count_if(F.col("latest") < F.col("first")).alias("lowered"),
    )


def detect_rating_bursts(
    votes: DataFrame, min_voters: int = 10, factor: int = 5, lookback_days: int = 7
) -> DataFrame:
    """Find event-time days when a movie's voter count reached ``factor`` times its trailing average."""
    dated_votes = filter_valid_votes(votes).withColumn(
        "epoch_day", floor_div(F.col("ts"), SECONDS_PER_DAY)
    )
    daily = (
        get_latest_votes(dated_votes, "epoch_day")
        .groupBy("movie_id", "epoch_day")
        .agg(F.count("*").alias("voters"), F.avg("rating").alias("avg_rating"))
    )
    daily = skew.with_trailing_sum(
        daily, "movie_id", "epoch_day", "voters", lookback_days, "prior_voters"
    )
    voters = F.col("voters")
    return daily.filter(
        (voters >= min_voters)
        & (lookback_days * voters >= factor * F.col("prior_voters"))
    )
