"""Movie similarity by rating correlation (Pearson) and audience overlap (Jaccard)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.operators import kernels
from cinetally.operators.ranking import with_row_numbers, top_k_per_group
from cinetally.operators.skew import skew_join
from cinetally.operators.votes import filter_valid_votes
from cinetally.session import task_slots
from cinetally.store.scratch import materialize, materialize_steps

GroupKey = tuple[pa.Scalar, ...]
Batches = Iterator[pa.RecordBatch]

# A tile stores eight values per movie pair across its two blocks: 270 MB at the maximum block size.
MAX_BLOCK_MOVIES = 2_048
VOTES_PER_CHUNK = 200_000
VOTES_PER_TASK = 20_000_000
# Every pair emitted by an unsharded tile passes the filters, and is sorted once for each of its movies.
PAIRS_PER_TASK = 500_000

AUDIENCE_BINS = 2_048
# Four standard errors of an overlap estimated from AUDIENCE_BINS bins.
ESTIMATE_TOLERANCE = 0.045
# Pairs this many percentage points below the threshold miss it even with the tolerance plus an equal error.
HOPELESS_PERCENT = 9
# Lower the prefix threshold by this many more percentage points so a single chance match is not enough.
EVIDENCE_PERCENT = 3
PROBES_PER_TASK = 512


def similar_movies(
    latest: DataFrame,
    k: int = 10,
    min_common: int = 5,
    votes_per_task: int = VOTES_PER_TASK,
) -> DataFrame:
    """Return each movie's top ``k`` similar movies by positive Pearson correlation over common voters.

    The result is exact and includes every voter, however many movies they rated.
    """
    steps = partial(_find_most_similar, latest, k, min_common, votes_per_task)
    return materialize_steps(latest.sparkSession, steps, "similar-movies")


def _find_most_similar(
    latest: DataFrame, k: int, min_common: int, votes_per_task: int
) -> DataFrame:
    votes = materialize(latest.select("user_id", "movie_id", "rating"), "votes")
    eligible_movies = (
        votes.groupBy("movie_id")
        .agg(
            F.count("*").alias("votes"),
            (F.min("rating") < F.max("rating")).alias("varies"),
        )
        .filter((F.col("votes") >= min_common) & F.col("varies"))
    )
    numbered = with_row_numbers(eligible_movies, ["movie_id"]).withColumn(
        "movie_no", F.col("row_no") - 1
    )
    movies = materialize(numbered.select("movie_no", "movie_id", "votes"), "movies")

    tiling = _choose_tiling(movies, votes_per_task)
    bands = _compute_tiled_moments(
        votes.join(movies, "movie_id"), tiling, min_common, k
    )
    pairs = (
        _compute_correlations(bands, tiling, min_common)
        .withColumn(
            "strength", F.rint(F.col("similarity") * kernels.RANKING_SCORE_SCALE)
        )
        .filter((F.col("strength") > 0) & ~F.isnan("strength"))
    )
    directed_pairs = pairs.withColumn(
        "movie_no", F.explode(F.array("left_no", "right_no"))
    ).withColumn("similar_no", F.col("left_no") + F.col("right_no") - F.col("movie_no"))
    # Movies are numbered in id order, so breaking ties by number is equivalent to breaking them by id.
    order = [F.desc("strength"), F.desc("common_voters"), "similar_no"]
    movie_ids = movies.select("movie_no", "movie_id")
    return (
        top_k_per_group(directed_pairs, ["movie_no"], order, k)
        .join(movie_ids, "movie_no")
        .join(movie_ids.toDF("similar_no", "similar_id"), "similar_no")
        .select("movie_id", "place", "similar_id", "common_voters", "similarity")
    )


@dataclass(frozen=True)
class _Tiling:
    """Partitioning of the movie-pair matrix. ``shards`` holds the shard count for each block of movies."""

    block_movies: int
    voter_chunks: int
    shards: list[int]
    tasks: int


def _choose_tiling(movies: DataFrame, votes_per_task: int) -> _Tiling:
    """Choose enough tiles to use all cores, and enough shards to bound the votes per task."""
    cores = task_slots(movies.sparkSession)
    block_size = min(
        MAX_BLOCK_MOVIES, movies.count() // math.ceil(math.sqrt(4 * cores)) + 1
    )
    totals = movies.groupBy(F.floor(F.col("movie_no") / block_size)).agg(F.sum("votes"))
    block_votes = [votes for _, votes in sorted(totals.collect())]

    voter_chunks = sum(block_votes) // min(VOTES_PER_CHUNK, votes_per_task) + 1
    shards = [votes // votes_per_task + 1 for votes in block_votes]
    # Each block's votes go to one tile per block. Tiles are hash-partitioned, so allow for several per task.
    min_tasks = sum(block_votes) * len(block_votes) // votes_per_task
    num_tasks = max(2 * cores, min(4 * min_tasks, sum(shards) * len(shards)))
    return _Tiling(block_size, voter_chunks, shards, num_tasks)


def _compute_tiled_moments(
    votes: DataFrame, tiling: _Tiling, min_common: int, k: int
) -> DataFrame:
    """Compute moments over each movie pair's common voters as a blocked sparse matrix product.

    A voter's movie pairs are never expanded into rows. Movies are split into blocks, and each tile (a
    pair of blocks) accumulates packed votes in place, which distributes even the most active voter
    across all tiles. A tile with too many votes, such as one with a blockbuster, is sharded by voter.
    Unsharded tiles hold final moments, so they emit only pairs that can be in a movie's top ``k``.
    """
    block_size = tiling.block_movies
    shards = tiling.shards

    def pack_chunk(key: GroupKey, batches: Batches) -> Batches:
        yield from kernels.pack_strips(
            key[0].as_py(), pa.Table.from_batches(batches), block_size
        )

    def aggregate_tile(key: GroupKey, batches: Batches) -> Batches:
        left, right, _ = (part.as_py() for part in key)
        is_unsharded = shards[left] == shards[right] == 1
        tile_min_common, tile_k = (min_common, k) if is_unsharded else (1, None)
        yield from kernels.compute_tile_moments(
            (left, right), batches, block_size, tile_min_common, tile_k
        )

    chunk = F.pmod(F.xxhash64("user_id"), F.lit(tiling.voter_chunks)).alias("chunk")
    block_shards = F.lit(shards).cast("array<int>")
    tile_shards = F.greatest(
        block_shards[F.col("left_block")], block_shards[F.col("right_block")]
    )
    task_keys = ["left_block", "right_block", "shard"]
    return (
        votes.select("user_id", "movie_no", "rating", chunk)
        .groupBy("chunk")
        .applyInArrow(pack_chunk, kernels.STRIP_SCHEMA)
        .withColumn("shard", F.pmod("chunk", tile_shards))
        .repartition(tiling.tasks, *task_keys)
        .groupBy(task_keys)
        .applyInArrow(aggregate_tile, kernels.BAND_SCHEMA)
    )


def _compute_correlations(
    bands: DataFrame, tiling: _Tiling, min_common: int
) -> DataFrame:
    """Merge partial moments into correlations, emitting only pairs with at least ``min_common`` voters.

    The number of pairs can grow much faster than the votes, so they are counted before repartitioning.
    """
    block_size = tiling.block_movies
    band_keys = ["left_block", "right_block", "band"]

    def correlate_band(key: GroupKey, batches: Batches) -> Batches:
        yield kernels.compute_band_correlations(
            tuple(part.as_py() for part in key), batches, block_size, min_common
        )

    bands = materialize(bands, "bands")
    # Each pair's cell index takes two bytes.
    num_pairs = bands.select(F.zeroifnull(F.sum(F.length("cells")))).first()[0] // 2
    num_tasks = max(
        task_slots(bands.sparkSession), math.ceil(num_pairs / PAIRS_PER_TASK)
    )
    by_band = bands.repartition(num_tasks, *band_keys).groupBy(band_keys)
    return by_band.applyInArrow(correlate_band, kernels.PAIR_SCHEMA)


def estimate_audience_overlap(
    votes: DataFrame, min_voters: int = 10, min_percent: int = 40
) -> DataFrame:
    """Return movie pairs whose audiences have a Jaccard similarity of about ``min_percent`` or more.

    Only pairs from :func:`find_overlap_candidates` are compared. Their overlap is estimated from a
    bounded sample of each audience, taken by one-permutation hashing (Li, Owen and Zhang, 2012).
    """
    steps = partial(_estimate_overlaps, votes, min_voters, min_percent)
    return materialize_steps(votes.sparkSession, steps, "overlaps")


def _estimate_overlaps(
    votes: DataFrame, min_voters: int, min_percent: int
) -> DataFrame:
    voters = (
        filter_valid_votes(votes)
        .select("movie_id", F.xxhash64("user_id").alias("voter"))
        .distinct()
    )
    voters = materialize(voters, "voters")
    sketches = materialize(_build_audience_sketches(voters, min_voters), "audiences")
    movie_voters = voters.join(sketches.select("movie_id", "voters"), "movie_id")
    samples = sketches.select("movie_id", "bins", "sample")
    jaccard = F.size(F.array_intersect("sample_a", "sample_b")) / F.size(
        F.array_union("bins_a", "bins_b")
    )
    return (
        find_overlap_candidates(movie_voters, min_percent)
        .join(samples.toDF("movie_a", "bins_a", "sample_a"), "movie_a")
        .join(samples.toDF("movie_b", "bins_b", "sample_b"), "movie_b")
        .select("movie_a", "movie_b", jaccard.alias("approx_overlap"))
        .filter(F.col("approx_overlap") >= min_percent / 100 - ESTIMATE_TOLERANCE)
    )


def find_overlap_candidates(movie_voters: DataFrame, percent: int) -> DataFrame:
    """Return a superset of the ``movie_a, movie_b`` pairs whose audiences overlap by at least ``percent``.

    ``movie_voters`` has one row per ``movie_id`` and ``voter``, with the audience size in ``voters``.
    Prefix filtering (Xiao et al., 2008) joins two movies only on a voter who could be their least active
    common voter, so accounts that vote on everything generate no candidates unless they alone make up
    the overlap.

    A pair must also match on a number of voters proportional to its audience sizes. Verifying the
    candidates therefore costs at most a constant multiple of generating them, regardless of audience size.
    """
    prune_percent = max(0, percent - HOPELESS_PERCENT)
    prefix_percent = max(0, prune_percent - EVIDENCE_PERCENT)
    prefixes = materialize(
        _select_prefix_voters(movie_voters, prefix_percent), "rarest-voters"
    )

    def min_intersection(jaccard_percent: int, combined_size: Column) -> Column:
        return F.ceil(jaccard_percent * combined_size / (100 + jaccard_percent))

    # Salt the join key to distribute a very active voter's movies across several tasks.
    num_salts = F.ceil(F.col("activity") / PROBES_PER_TASK)
    columns = ["voters", "movie_id", "at_most"]
    smaller = prefixes.filter(
        F.col("at_most") >= min_intersection(prefix_percent, 2 * F.col("voters"))
    )
    smaller = smaller.select(
        "voter", F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane"), *columns
    )
    larger = prefixes.select(
        "voter", F.pmod(F.xxhash64("movie_id"), num_salts).alias("lane"), *columns
    )
    size_a, size_b, id_a, id_b = map(
        F.col, ("a.voters", "b.voters", "a.movie_id", "b.movie_id")
    )
    total_size = F.col("sizes")
    upper_bound = F.col("at_most")
    matches = (
        smaller.alias("a")
        .join(larger.alias("b"), ["voter", "lane"])
        .filter((size_a < size_b) | ((size_a == size_b) & (id_a < id_b)))
        .select(
            F.least(id_a, id_b).alias("movie_a"),
            F.greatest(id_a, id_b).alias("movie_b"),
            (size_a + size_b).alias("sizes"),
            F.least("a.at_most", "b.at_most").alias("at_most"),
        )
        .filter(upper_bound >= min_intersection(prefix_percent, total_size))
    )
    max_uncounted = F.greatest(
        min_intersection(prefix_percent, total_size) - 1, F.lit(0)
    )
    return (
        matches.groupBy("movie_a", "movie_b", "sizes")
        .agg(F.max(upper_bound).alias("at_most"), F.count("*").alias("met"))
        .filter(upper_bound >= min_intersection(percent, total_size))
        .filter(
            F.col("met") + max_uncounted >= min_intersection(prune_percent, total_size)
        )
        .select("movie_a", "movie_b")
    )


def _select_prefix_voters(movie_voters: DataFrame, percent: int) -> DataFrame:
    """Select each movie's least active voters for prefix filtering, ignoring single-movie voters.

    ``at_most`` counts the movie's voters who are at least as active as the given voter. It must cover
    at least ``percent`` of the audience for that voter to be kept.
    """
    activity = (
        movie_voters.groupBy("voter")
        .agg(F.count("*").alias("activity"))
        .filter(F.col("activity") > 1)
    )
    shared_voters = materialize(
        skew_join(movie_voters, activity, "voter"), "shared-voters"
    )
    # The window processes one row per activity level, regardless of audience size.
    cumulative_voters = F.sum("count").over(
        Window.partitionBy("movie_id").orderBy(F.desc("activity"))
    )
    levels = (
        shared_voters.groupBy("movie_id", "voters", "activity")
        .count()
        .withColumn("at_most", cumulative_voters)
        .filter(100 * F.col("at_most") >= percent * F.col("voters"))
    )
    return shared_voters.join(
        levels.select("movie_id", "activity", "at_most"), ["movie_id", "activity"]
    )


def _build_audience_sketches(voters: DataFrame, min_voters: int) -> DataFrame:
    """Return each movie's ``voters`` count, non-empty ``bins`` and minimum hash per bin as ``sample``."""
    return (
        voters.groupBy(
            "movie_id", F.pmod("voter", F.lit(AUDIENCE_BINS)).cast("int").alias("bin")
        )
        .agg(F.min("voter").alias("least"), F.count("*").alias("voters"))
        .groupBy("movie_id")
        .agg(
            F.sum("voters").alias("voters"),
            F.collect_list("bin").alias("bins"),
            F.collect_list("least").alias("sample"),
        )
        .filter(F.col("voters") >= min_voters)
    )
