"""Approximate aggregations using small, mergeable sketches. None of them shuffles the full vote data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cinetally.functions.dates import SECONDS_PER_DAY, label_day
from cinetally.operators.votes import get_latest_valid_votes, filter_valid_votes

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
VOTER_SKETCH_SCHEMA = "movie_id string, voters binary"

AGE_QUANTILES = {"p50_age": 0.5, "p90_age": 0.9, "p99_age": 0.99}
# A KLL quantile sketch of about 200 KB, with a rank error of about 0.04%.
QUANTILE_PRECISION = 8_192

# Per-task sketches are pre-merged in this many groups before the final merge in a single task.
MERGE_GROUPS = 256


def build_daily_voter_sketches(votes: DataFrame) -> DataFrame:
    """Build an HLL sketch of ``voters`` per day and movie. Any set of days can be merged later."""
    return (
        filter_valid_votes(votes)
        .groupBy("movie_id", "day_label")
        .agg(_build_hll_sketch("user_id").alias("voters"))
    )


def estimate_voters(sketches: DataFrame) -> DataFrame:
    """Estimate each movie's distinct voters (``approx_voters``) across all days in ``sketches``."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("voters"))
    return sketches.groupBy("movie_id").agg(estimate.alias("approx_voters"))


def estimate_cumulative_reach(votes: DataFrame) -> DataFrame:
    """Estimate daily, 7-day and cumulative distinct voters, and cumulative movies, per delivery date.

    The windows run over one row of sketches per calendar day.
    """
    daily = _aggregate_by_delivery_date(
        votes, voters=_build_hll_sketch("user_id"), movies=_build_hll_sketch("movie_id")
    )
    day_window = Window.orderBy("day")

    def estimate_distinct(sketch_column: str, window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column).over(window))

    return daily.select(
        "day_label",
        F.hll_sketch_estimate("voters").alias("day_voters"),
        estimate_distinct("voters", day_window.rangeBetween(-6, 0)).alias(
            "week_voters"
        ),
        estimate_distinct("voters", day_window).alias("total_voters"),
        estimate_distinct("movies", day_window).alias("total_movies"),
    )


def estimate_lateness_quantiles(votes: DataFrame) -> DataFrame:
    """Estimate quantiles of vote age per delivery date, in seconds from the vote to the end of that day."""
    # ~ts equals -1 - ts, which sorts like the age, needs no per-vote date, and cannot overflow.
    inverted_ts_sketch = F.kll_sketch_agg_bigint(
        F.bitwise_not("ts"), QUANTILE_PRECISION
    )
    daily = _aggregate_by_delivery_date(
        votes, vote_count=F.count("*"), mirrored=inverted_ts_sketch
    )
    day_end = (F.col("day") + 1) * SECONDS_PER_DAY
    age_columns = [
        F.try_add(
            day_end + 1, F.kll_sketch_get_quantile_bigint("mirrored", F.lit(quantile))
        ).alias(name)
        for name, quantile in AGE_QUANTILES.items()
    ]
    return daily.select("day_label", "vote_count", *age_columns)


def find_heavy_hitters(
    votes: DataFrame, min_share: float = 0.003, max_error: float = 0.0005
) -> DataFrame:
    """Return the movies and users that account for about ``min_share`` or more of the valid rows.

    Each task keeps a fixed-size frequent-items sketch. The error in ``approx_rows`` is at most
    ``max_error`` times the total row count.
    """
    sketch_size = math.ceil(3.5 / max_error)
    max_candidates = math.ceil(1 / (min_share - max_error))
    ids = filter_valid_votes(votes).select(
        F.col("movie_id").alias("movie"), F.col("user_id").alias("user")
    )
    partial_sketches = (
        ids.withColumn(
            "merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.expr(f"approx_top_k_accumulate(`{kind}`, {sketch_size})").alias(kind)
                for kind in ids.columns
            ),
        )
        .unpivot("rows", ids.columns, "key_kind", "sketch")
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {max_candidates})"
    return (
        partial_sketches.groupBy("key_kind")
        .agg(F.sum("rows").alias("rows"), F.expr(top_k_expr).alias("top"))
        .select("key_kind", "rows", F.inline("top"))
        .filter(F.col("count") >= min_share * F.col("rows"))
        .select(
            "key_kind",
            F.col("item").alias("key_id"),
            F.col("count").alias("approx_rows"),
        )
    )


def compute_sampled_averages(
    votes: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate average movie ratings from a ``fraction`` of users, using all of each sampled user's votes.

    Users are sampled by id hash, so the sample is deterministic and is taken before the shuffle.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64("user_id", F.lit(seed)), 11) / 2.0**53
    )
    return (
        get_latest_valid_votes(votes.filter(normalized_hash < fraction))
        .groupBy("movie_id")
        .agg(F.count("*").alias("sampled_votes"), F.avg("rating").alias("approx_avg"))
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(column), HLL_PRECISION)


def _aggregate_by_delivery_date(votes: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate valid votes per delivery, adding the parsed ``day`` and dropping non-date labels."""
    # Read the label through an aggregate to stop Spark from pushing the date filter down to every vote.
    day = label_day(F.any_value("day_label")).alias("day")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        filter_valid_votes(votes)
        .groupBy("day_label")
        .agg(day, *agg_exprs)
        .filter(F.isnotnull("day"))
    )
