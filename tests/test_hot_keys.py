"""Test blockwise operators against plain Python, using small blocks to exercise many block boundaries."""

from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from cinetally.operators import skew
from cinetally.operators.candidates import generate_candidate_pairs
from cinetally.operators.ranking import with_row_numbers
from cinetally.operators.sessions import sessions_from_slots, aggregate_vote_slots
from cinetally.operators.timeline import build_validity_intervals
from cinetally.schemas import VOTE_KEY, VOTE_SCHEMA
from tests import brute_force
from tests.builders import frame
from tests.compare import assert_rows, get_physical_plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure("autoBroadcastJoinThreshold", -1)
    configure("adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 9 > 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()

    def collect_with_skew_flag(joined_df):
        result_df = joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
        return sorted(result_df.collect()), "skew=true" in get_physical_plan(result_df)

    expected, baseline_was_split = collect_with_skew_flag(df.join(counts_df, "key"))
    assert not baseline_was_split
    assert collect_with_skew_flag(skew.skew_join(df, counts_df, "key")) == (
        expected,
        True,
    )


def test_split_hot_keys_handles_many_hot_keys(spark):
    df = spark.range(45_500).selectExpr("if(id < 45000, id % 15000, id) AS key")
    assert [
        split_df.count() for split_df in skew.split_hot_keys(df, ["key"], min_rows=3)
    ] == [500, 45_000]


def test_blockwise_validity_intervals_match_reference_for_hot_key(spark):
    rng = Random(1)
    timestamps = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 22, 44, 63)
        for _ in range(100)
    }
    history = [(ts, float(rng.randrange(5))) for ts in sorted(timestamps)]
    bot_votes = [
        ("bot", "m", rating - offset, ts) for ts, rating in history for offset in (0, 1)
    ]
    votes_df = frame(
        spark, VOTE_SCHEMA, [*bot_votes, ("u", "m", 1.0, 5), ("u", "m", 2.0, 9)]
    )

    assert skew.split_hot_keys(votes_df, VOTE_KEY, 100)[1].count() == len(bot_votes)
    padded = [(None, None), *history, (None, None)]
    expected = [
        ("m", "bot", ts, next_vote[0], rating, prev_vote[1])
        for prev_vote, (ts, rating), next_vote in zip(padded, history, padded[2:])
    ]
    expected += [("m", "u", 5, 9, 1.0, None), ("m", "u", 9, None, 2.0, 1.0)]
    assert_rows(build_validity_intervals(votes_df, hot_key_rows=100), expected)


@pytest.mark.parametrize("slots_per_block", [1, 3, 4_096])
def test_sessions_do_not_depend_on_the_block_size(spark, slots_per_block):
    rng = Random(2)
    gaps = [rng.choice([1, 900, 1_800, 1_801, 4_000]) for _ in range(300)]
    timestamps = [*accumulate(gaps, initial=-100_000), 2**63 - 1, -(2**63)]
    votes = [(rng.choice("aab"), "m", float(rng.randrange(5)), ts) for ts in timestamps]
    slots_df = aggregate_vote_slots(frame(spark, VOTE_SCHEMA, votes))
    assert_rows(
        sessions_from_slots(slots_df, slots_per_block=slots_per_block),
        brute_force.sessions(votes),
    )


def test_trailing_sums_span_block_boundaries(spark):
    days = [
        boundary + offset
        for boundary in (-3_072, 0, 3_072)
        for offset in (-4, -3, -1, 0, 1, 2, 9)
    ]
    df = frame(
        spark, "key string, day bigint, n bigint", [("k", day, 1) for day in days]
    )
    expected = [
        ("k", day, 1, sum(day - 3 <= other_day < day for other_day in days))
        for day in days
    ]
    assert_rows(skew.with_trailing_sum(df, "key", "day", "n", 3, "before"), expected)


def test_running_totals_span_block_boundaries(spark):
    df = frame(
        spark,
        "key string, at int, n int",
        [(key, n, n) for key in "ab" for n in range(20)],
    )
    totals_df = skew.with_running_total(df, "key", "at", "n", F.floor(F.col("at") / 6))
    assert_rows(
        totals_df, [(key, n, n, sum(range(n)), 190) for key in "ab" for n in range(20)]
    )


def test_row_numbers_are_consecutive_across_files_and_duplicates(spark, configure):
    rng = Random(3)
    rows = [
        (rng.choice(["a", "b", None]), max(0, rng.randrange(-500, 500)))
        for _ in range(900)
    ]
    configure("adaptive.coalescePartitions.enabled", False)
    numbered_df = with_row_numbers(
        frame(spark, "part string, n int", rows), [F.desc("n")], ["part"]
    )

    assert len(numbered_df.inputFiles()) > 4
    groups = [
        sorted((row for row in rows if row[0] == group), reverse=True)
        for group in ("a", "b", None)
    ]
    assert_rows(
        numbered_df,
        [(i, *row) for group in groups for i, row in enumerate(group, start=1)],
    )


def test_tiling_generates_each_candidate_pair_once(spark):
    members = [("big", n, 23) for n in range(23)] + [
        ("small", 50, 2),
        ("small", 51, 2),
        ("lone", 9, 1),
    ]
    df = frame(spark, "key string, item int, size int", members)
    pairs_df = generate_candidate_pairs(df, "key", "item", "size", tile_members=5)
    assert_rows(
        pairs_df.select("a.item", "b.item"), [*combinations(range(23), 2), (50, 51)]
    )
