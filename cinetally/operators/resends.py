"""Compute the effect of resends on votes without modifying any stored table.

A resend is a redelivery that fully replaces one day's votes, even if it is empty. ``resend_log``
contains ``resend_id`` and ``day_label``; later resends have higher IDs. ``resent_votes`` contains
the votes tagged with their ``resend_id``; votes whose resend is missing from the log are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cinetally.operators.skew import skew_join
from cinetally.operators.votes import filter_valid_votes, vote_order
from cinetally.schemas import VOTE_COLUMNS, VOTE_KEY
from cinetally.store.scratch import materialize


def build_vote_lifetimes(
    votes: DataFrame, resend_log: DataFrame, resent_votes: DataFrame
) -> DataFrame:
    """Return every valid vote ever delivered, with the IDs of the resends that added and removed it.

    ``added_by`` is null for original deliveries, and ``removed_by`` is null for active votes.
    """
    first_resends = resend_log.groupBy("day_label").agg(
        F.min("resend_id").alias("removed_by")
    )
    original_lifetimes = filter_valid_votes(votes).join(
        first_resends, "day_label", "left"
    )
    next_resend_id = F.lead("resend_id").over(
        Window.partitionBy("day_label").orderBy("resend_id")
    )
    deliveries = resend_log.select(
        "resend_id", "day_label", next_resend_id.alias("removed_by")
    )
    resent_lifetimes = filter_valid_votes(resent_votes).join(deliveries, "resend_id")
    lifetimes = original_lifetimes.unionByName(
        resent_lifetimes, allowMissingColumns=True
    )
    return lifetimes.select(
        *VOTE_COLUMNS, "day_label", F.col("resend_id").alias("added_by"), "removed_by"
    )


def compare_latest_votes(
    pairs: GroupedData, in_old: Column, in_new: Column
) -> DataFrame:
    """Return each group's latest votes matching ``in_old`` and ``in_new``, as ``old`` and ``new``."""
    return pairs.agg(
        F.max(F.when(in_old, vote_order())).alias("old"),
        F.max(F.when(in_new, vote_order())).alias("new"),
    )


def changed_winners(pairs: GroupedData, in_old: Column, in_new: Column) -> DataFrame:
    """Return the rows of :func:`compare_latest_votes` where ``old`` and ``new`` differ."""
    return compare_latest_votes(pairs, in_old, in_new).filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def compute_replacement_impact(lifetimes: DataFrame) -> DataFrame:
    """Return before and after statistics for movies where resends change any user's latest rating."""
    latest_votes = compare_latest_votes(
        lifetimes.groupBy(VOTE_KEY), F.isnull("added_by"), F.isnull("removed_by")
    )
    old_rating = F.col("old.rating")
    new_rating = F.col("new.rating")
    impact = latest_votes.groupBy("movie_id").agg(
        F.count_if(~old_rating.eqNullSafe(new_rating)).alias("changed_voters"),
        F.avg(old_rating).alias("avg_before"),
        F.count(old_rating).alias("votes_before"),
        F.avg(new_rating).alias("avg_after"),
        F.count(new_rating).alias("votes_after"),
    )
    return impact.filter(F.col("changed_voters") > 0)


def compute_latest_vote_changes(lifetimes: DataFrame) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` changes each resend makes to the latest votes.

    A resend mostly duplicates the delivery it replaces. Diffing the two identifies the few
    user-movie keys that may have changed, so only their history needs to be aggregated.
    """
    added_by = F.col("added_by")
    removed_by = F.col("removed_by")
    resend_id = F.col("resend_id")
    exploded_votes = lifetimes.withColumn(
        "resend_id", F.explode(F.array(added_by, removed_by))
    )
    group_keys = [*VOTE_KEY, "resend_id"]
    grouped_deliveries = exploded_votes.filter(resend_id.isNotNull()).groupBy(
        group_keys
    )
    delivery_diffs = changed_winners(
        grouped_deliveries, removed_by == resend_id, added_by == resend_id
    )
    candidate_keys = materialize(delivery_diffs.select(group_keys), "touched-pairs")

    active_before = (added_by.isNull() | (added_by < resend_id)) & (
        removed_by.isNull() | (removed_by >= resend_id)
    )
    active_after = (added_by.isNull() | (added_by <= resend_id)) & (
        removed_by.isNull() | (removed_by > resend_id)
    )
    grouped_history = skew_join(lifetimes, candidate_keys, *VOTE_KEY).groupBy(
        group_keys
    )
    changes = changed_winners(grouped_history, active_before, active_after)
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return changes.select(
        "resend_id",
        "movie_id",
        "user_id",
        change_type.alias("change_type"),
        F.col("old.rating").alias("old_rating"),
        F.col("old.ts").alias("old_ts"),
        F.col("new.rating").alias("new_rating"),
        F.col("new.ts").alias("new_ts"),
    )
