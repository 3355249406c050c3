"""Sessionization: split each user's votes into sessions wherever inactivity exceeds the session gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cinetally.functions.numbers import floor_div
from cinetally.schemas import VOTE_COLUMNS

SESSION_GAP_SECONDS = 1_800
SLOTS_PER_BLOCK = 4_096
SLOT_SCHEMA = "user_id string, slot bigint, start_ts bigint, end_ts bigint, vote_count bigint, rating_sum double"


def aggregate_vote_slots(votes: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Aggregate each user's votes into time slots of ``gap`` seconds. Supports out-of-order streams.

    All votes in a slot belong to the same session, so sessions can be built from slots alone.
    """
    return _aggregate_votes(
        votes.groupBy("user_id", floor_div(F.col("ts"), gap).alias("slot"))
    )


def updated_slots(
    existing: DataFrame, incoming: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Recompute the slots affected by ``incoming`` votes, deduplicated together with ``existing`` votes."""
    slot = floor_div(F.col("ts"), gap).alias("slot")
    keys = ["user_id", "slot"]
    existing, incoming = (
        votes.select(*VOTE_COLUMNS, slot) for votes in (existing, incoming)
    )
    affected = existing.join(incoming.select(keys), keys, "left_semi")
    # Partition both inputs by the join keys so neither aggregation needs an extra shuffle.
    votes = affected.repartition(*keys).unionByName(incoming.repartition(*keys))
    return _aggregate_votes(votes.distinct().groupBy(keys))


def sessions_from_slots(
    slots: DataFrame,
    gap: int = SESSION_GAP_SECONDS,
    slots_per_block: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    """Return each user's sessions with their start time, end time, vote count and average rating.

    Slots are first merged within each block, which distributes a bot's history across tasks. Only
    intervals at a block boundary can continue into another block, so only those are merged across blocks.
    """
    block_seconds = gap * slots_per_block
    intervals = _merge_intervals(
        slots.withColumn("block", floor_div(F.col("slot"), slots_per_block)), gap
    )
    at_boundary = (F.pmod("start_ts", F.lit(block_seconds)) < gap) | (
        F.pmod("end_ts", F.lit(block_seconds)) >= block_seconds - gap
    )
    # Interior intervals keep their block and pass through unchanged. Filtering them into a separate
    # branch would compute ``slots`` and ``intervals`` twice.
    sessions = _merge_intervals(
        intervals.withColumn("block", F.when(~at_boundary, F.col("block"))), gap
    )
    avg_rating = (F.col("rating_sum") / F.col("vote_count")).alias("avg_rating")
    return sessions.select("user_id", "start_ts", "end_ts", "vote_count", avg_rating)


def _aggregate_votes(grouped_votes: GroupedData) -> DataFrame:
    return grouped_votes.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("vote_count"),
        F.sum("rating").alias("rating_sum"),
    )


def _merge_intervals(intervals: DataFrame, gap: int) -> DataFrame:
    """Merge disjoint intervals that are at most ``gap`` seconds apart, per user and ``block``."""
    window = Window.partitionBy("user_id", "block").orderBy("start_ts")
    idle_seconds = F.try_subtract("start_ts", F.lag("end_ts").over(window))
    is_session_start = F.when(idle_seconds <= gap, 0).otherwise(1)
    return (
        intervals.withColumn("chain", F.sum(is_session_start).over(window))
        .groupBy("user_id", "block", "chain")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("vote_count").alias("vote_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .drop("chain")
    )
