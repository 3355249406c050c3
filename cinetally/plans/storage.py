"""Plans for storing votes and the movie lookup, and for reprocessing resent days."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.jobs.history import Redelivery, VoteHistory, list_redeliveries
from cinetally.jobs.ratings import RatingsJob
from cinetally.jobs.side_tables import CompactHistory
from cinetally.operators import resends
from cinetally.operators.lookup import LOOKUP_COLUMNS, prefix_columns
from cinetally.operators.queries import filter_well_rated
from cinetally.operators.votes import (
    get_latest_votes,
    compute_movie_averages,
    filter_valid_votes,
)
from cinetally.sources import layout
from cinetally.sources.tables import read_table
from cinetally.store.scratch import materialize, scratch_path

logger = logging.getLogger(__name__)

EXAMPLE_MOVIES = ("417305", "0417305", "0", "417305")
EXAMPLE_ERASED_ENDING = "17"


def store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid votes partitioned by day and return each day's vote count and rating sum."""
    history = VoteHistory(spark, scratch_path(spark, "history"))
    history.load_votes(read_table(spark, data_dir, "daily_votes"))
    return history.summary().select("day_label", "stored_votes", "rating_sum")


def replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each resent day and return the updated vote history."""
    history = VoteHistory(spark, scratch_path(spark, "history"))
    history.load_votes(read_table(spark, data_dir, "daily_votes"))
    history.apply_resends(*_read_resends(spark, data_dir))
    return history.read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply resends sequentially, refreshing incrementally after each, and return the stored averages."""
    job = RatingsJob(spark, scratch_path(spark, "ratings"), incremental=True)
    job.history.load_votes(read_table(spark, data_dir, "daily_votes"))
    job.refresh()
    redeliveries, resent_votes = _read_resends(spark, data_dir)
    job.reprocess(redeliveries, resent_votes)
    return job.ratings.averages.read()


def refresh_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply resends concurrently while refreshing, publishing and querying; return the final ratings."""
    job = RatingsJob(spark, scratch_path(spark, "ratings"))
    job.history.load_votes(read_table(spark, data_dir, "daily_votes"))
    redeliveries, resent_votes = _read_resends(spark, data_dir)
    loads = [
        partial(job.history.apply_resends, [redelivery], resent_votes)
        for redelivery in redeliveries
    ]
    for ratings in job.publish_during(
        loads, read_table(spark, data_dir, "movie_lookup")
    ):
        logger.info(
            "published ratings with %d well-rated movies",
            filter_well_rated(ratings).count(),
        )
    return job.ratings.published()


def release_replaced_days(
    spark: SparkSession, data_dir: str, keep_versions: int = 2
) -> DataFrame:
    """Vacuum old versions while a refresh is pending and report the votes retained per delivery.

    The only refresh runs after the first resend. ``version_no`` is the number of resends applied up to
    and including a delivery.
    """
    job = RatingsJob(spark, scratch_path(spark, "ratings"), incremental=True)
    job.history.load_votes(read_table(spark, data_dir, "daily_votes"))
    redeliveries, resent_votes = _read_resends(spark, data_dir)
    for redelivery in redeliveries:
        job.history.apply_resends([redelivery], resent_votes)
        if redelivery == redeliveries[0]:
            job.refresh()
    before_vacuum = materialize(
        job.history.stored_deliveries().drop("rating_sum"), "deliveries"
    )
    job.release(keep_versions)
    after_vacuum = job.history.stored_deliveries().withColumnRenamed(
        "stored_votes", "remaining_votes"
    )
    return before_vacuum.join(after_vacuum, ["day_label", "version"], "left").select(
        "day_label",
        (F.col("version") - 1).alias("version_no"),
        "stored_votes",
        F.isnull("remaining_votes").alias("released"),
        *(F.zeroifnull(name).alias(name) for name in ("remaining_votes", "rating_sum")),
    )


def erase_voters(
    spark: SparkSession, data_dir: str, id_ending: str = EXAMPLE_ERASED_ENDING
) -> DataFrame:
    """Erase users whose ID ends with ``id_ending`` and return the stored averages at two stages.

    Stage 1 follows the erasure. Stage 2 follows resends that still contain the erased users' votes.
    """
    job = RatingsJob(spark, scratch_path(spark, "ratings"), incremental=True)
    votes = read_table(spark, data_dir, "daily_votes")
    job.history.load_votes(votes)
    job.refresh()
    redeliveries, resent_votes = _read_resends(spark, data_dir)
    user_ids = votes.select("user_id").union(resent_votes.select("user_id"))

    job.erase(user_ids.filter(F.col("user_id").endswith(id_ending)))
    averages_after_erasure = job.ratings.averages.read().select(
        F.lit(1).alias("stage"), "*"
    )
    job.history.apply_resends(redeliveries, resent_votes)
    job.refresh()
    return averages_after_erasure.union(
        job.ratings.averages.read().select(F.lit(2), "*")
    )


def replacement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose ratings would change if the resends were applied."""
    return resends.compute_replacement_impact(_load_vote_lifetimes(spark, data_dir))


def latest_vote_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change data feed of the latest votes for each resend, for downstream replication."""
    return resends.compute_latest_vote_changes(_load_vote_lifetimes(spark, data_dir))


def compact_vote_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the history compacted to the latest vote per day, movie and user."""
    history = CompactHistory(spark, scratch_path(spark, "compact-history"))
    history.load_votes(read_table(spark, data_dir, "daily_votes"))
    return history.read().select(
        "day_label", "movie_id", "user_id", "rating", "ts", "merged_rows"
    )


def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid votes bucketed by movie and return them with their bucket IDs."""
    return _store_bucketed_votes(spark, data_dir).withColumn(
        "bucket_no", layout.file_bucket_id()
    )


def refresh_from_clusters(
    spark: SparkSession, data_dir: str, movie_ids: Sequence[str] = EXAMPLE_MOVIES
) -> DataFrame:
    """Compute averages from bucketed votes for every movie (``all``) and for ``movie_ids`` (``chosen``).

    Neither query shuffles the votes, and the second uses bucket pruning. Each bucket is read by a single
    task, so prefer the regular refresh when a very popular movie skews the data.
    """
    bucketed = _store_bucketed_votes(spark, data_dir)
    all_averages, selected_averages = (
        compute_movie_averages(get_latest_votes(votes)).select(
            F.lit(scope).alias("scope"), "*"
        )
        for scope, votes in (
            ("all", bucketed),
            ("chosen", bucketed.filter(F.col("movie_id").isin(*movie_ids))),
        )
    )
    return all_averages.union(selected_averages)


def compact_small_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup with prefixed columns as one sorted file and read it back with row numbers."""
    path = scratch_path(spark, "lookup")
    lookup = prefix_columns(read_table(spark, data_dir, "movie_lookup")).select(
        LOOKUP_COLUMNS
    )
    layout.write_compact(lookup, LOOKUP_COLUMNS, path)
    return layout.read_with_row_numbers(spark, path)


def _store_bucketed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    votes = filter_valid_votes(read_table(spark, data_dir, "daily_votes"))
    return layout.materialize_bucketed_by_movie(
        votes, scratch_path(spark, "votes-by-movie")
    )


def _read_resends(
    spark: SparkSession, data_dir: str
) -> tuple[list[Redelivery], DataFrame]:
    redeliveries = list_redeliveries(read_table(spark, data_dir, "resend_log"))
    return redeliveries, read_table(spark, data_dir, "resent_votes")


def _load_vote_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("daily_votes", "resend_log", "resent_votes")
    return resends.build_vote_lifetimes(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
