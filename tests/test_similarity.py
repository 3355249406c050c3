from itertools import permutations
from random import Random

import pyarrow as pa
import pytest

from cinetally.operators import kernels, similarity
from cinetally.operators.similarity import find_overlap_candidates, similar_movies
from cinetally.plans import audience_sql, estimates, ratings
from cinetally.plans.common_sql import LATEST_VALID
from cinetally.schemas import DAILY_VOTE_SCHEMA, VOTE_SCHEMA
from tests.builders import frame
from tests.compare import assert_matches_sql, assert_rows, connect

EXACT_OVERLAPS_SQL = f"""
WITH {LATEST_VALID},
audiences AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM counted QUALIFY n >= 10)
SELECT a.movie_id, b.movie_id, count(*) / (a.n + b.n - count(*)) AS overlap
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING overlap >= 0.2"""


def test_splitting_tiles_across_tasks_preserves_result(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(kernels, "PRODUCTS_PER_STEP", 3)
    similar_df = similar_movies(
        ratings.latest_vote(spark, odd_tables), votes_per_task=60
    )
    assert_matches_sql(similar_df, audience_sql.SIMILAR_MOVIES, odd_tables)


def test_excludes_pairs_with_zero_variance_negative_correlation_or_few_common_voters(
    spark,
):
    ratings_by_movie = {
        "base": [1, 2, 3, 4, 5, 1, 2],
        "alike": [2, 4, 6, 8, 10, 2, 4],
        "opposed": [5, 4, 3, 2, 1, 5, 4],
        "constant where shared": [3.3] * 7 + [1],
        "four voters": [1, 2, 3, 4],
    }
    votes = [
        (str(user), movie, r, 1)
        for movie in ratings_by_movie
        for user, r in enumerate(ratings_by_movie[movie])
    ]
    assert_rows(
        similar_movies(frame(spark, VOTE_SCHEMA, votes)),
        [("base", 1, "alike", 7, 1.0), ("alike", 1, "base", 7, 1.0)],
    )


@pytest.mark.parametrize(
    "votes_per_task", [1_000, 3], ids=["whole tiles", "shared tiles"]
)
def test_correlation_is_numerically_stable_for_large_offsets_and_low_variance(
    spark, votes_per_task
):
    transforms = {
        "plain": (0, 1),
        "shifted": (1e7, 1),
        "faint": (4, 1e-6),
        "constant where shared": (0.1, 0),
    }
    user_ratings = list(enumerate([1, 2, 3, 4, 5, 1, 2]))
    votes = [
        (str(u), movie, offset + r * scale, 1)
        for movie, (offset, scale) in transforms.items()
        for u, r in user_ratings
    ]
    votes.append(("outsider", "constant where shared", 5.0, 1))

    similar_df = similar_movies(
        frame(spark, VOTE_SCHEMA, votes), votes_per_task=votes_per_task
    )

    assert_rows(
        similar_df.drop("place"),
        [(*pair, 7, 1.0) for pair in permutations(list(transforms)[:3], 2)],
    )


def test_ranking_partition_count_scales_with_pair_count(spark, monkeypatch):
    partition_counts = []
    original_top_k = similarity.top_k_per_group

    def top_k_spy(pairs_df, *args):
        partition_counts.append(pairs_df.rdd.getNumPartitions())
        return original_top_k(pairs_df, *args)

    monkeypatch.setattr(similarity, "top_k_per_group", top_k_spy)
    monkeypatch.setattr(similarity, "task_slots", lambda _: 1)
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 5, raising=False)
    votes = [
        (str(user), str(movie), float(user), 1)
        for user in range(5)
        for movie in range(10)
    ]

    assert similar_movies(frame(spark, VOTE_SCHEMA, votes)).count() == 90
    assert partition_counts == [45 // 5]


def test_split_tile_emits_packed_bands_and_drops_pairs_below_min_common():
    def compute_partial_moments(users, num_movies):
        votes = [
            {"user_id": str(u), "movie_no": m, "rating": float(u)}
            for u in users
            for m in range(num_movies)
        ]
        strips = kernels.pack_strips(0, pa.Table.from_pylist(votes), 200)
        return list(kernels.compute_tile_moments((0, 0), strips, 200, min_common=1))

    partial_moments = compute_partial_moments([1, 2, 3], 200) + compute_partial_moments(
        [4, 5], 2
    )

    assert sum(batch.num_rows for batch in partial_moments) == 2
    pairs = kernels.compute_band_correlations(
        (0, 0, 0), partial_moments, 200, min_common=5
    )
    assert_rows(map(dict.values, pairs.to_pylist()), [(0, 1, 5, 1.0)])


def test_strips_store_per_user_vote_counts_instead_of_user_ids():
    movies_by_user = {
        "both": [0, 1, 2],
        "left only": [0, 1],
        "once": [3],
        "both too": [1, 2, 3],
    }
    votes = [
        {"user_id": u, "movie_no": m, "rating": m + 0.5}
        for u in movies_by_user
        for m in movies_by_user[u]
    ]
    strips = pa.Table.from_batches(
        kernels.pack_strips(7, pa.Table.from_pylist(votes), 2)
    )

    assert [tuple(strip.values()) for strip in strips.to_pylist()] == [
        (0, 0, 7, [], [], [], [2, 2], [0, 1, 0, 1], [0.5, 1.5, 0.5, 1.5]),
        (
            0,
            1,
            7,
            [2, 1],
            [0, 1, 1],
            [0.5, 1.5, 1.5],
            [1, 2],
            [0, 0, 1],
            [2.5, 2.5, 3.5],
        ),
        (1, 1, 7, [], [], [], [2], [0, 1], [2.5, 3.5]),
    ]


def test_per_tile_top_k_prunes_pairs_and_keeps_ties(spark, tmp_path, monkeypatch):
    pair_counts = []
    original_top_k = similarity.top_k_per_group
    rng = Random(4)

    def top_k_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_top_k(pairs_df, *args)

    monkeypatch.setattr(similarity, "top_k_per_group", top_k_spy)
    monkeypatch.setattr(similarity, "task_slots", lambda _: 1)
    # Use few voters and distinct ratings to produce many tied correlations.
    pairs = [
        (str(user), str(movie))
        for user in range(9)
        for movie in range(600)
        if rng.random() < 0.9
    ]
    votes = [(*pair, float(rng.randrange(3)), 1, "d") for pair in pairs]
    votes += [
        *votes[:50],
        (None, "1", 1.0, 2, "d"),
        ("1", None, 1.0, 2, "d"),
        ("1", "1", None, 2, "d"),
    ]
    frame(spark, DAILY_VOTE_SCHEMA, votes).write.parquet(
        str(tmp_path / "daily_votes.parquet")
    )

    similar_df = similar_movies(ratings.latest_vote(spark, tmp_path))

    assert_matches_sql(similar_df, audience_sql.SIMILAR_MOVIES, tmp_path)
    assert pair_counts[0] < 600 * 599 / 8


@pytest.mark.parametrize(("bots", "movies"), [(3, 1_000), (5, 2_000)])
def test_bots_voting_on_every_movie_add_no_candidate_pairs(spark, bots, movies):
    # Besides the bots, each movie shares eleven voters with exactly one other movie.
    audience_rows = [
        (f"{movie:04}", voter, bots + 11)
        for movie in range(movies)
        for voter in (*range(-bots, 0), *range(movie // 2 * 11, movie // 2 * 11 + 11))
    ]
    candidates_df = find_overlap_candidates(
        frame(spark, "movie_id string, voter bigint, voters bigint", audience_rows), 40
    )
    assert_rows(
        candidates_df,
        [(f"{movie:04}", f"{movie + 1:04}") for movie in range(0, movies, 2)],
    )


def test_low_overlap_pairs_are_not_candidates(spark):
    # Each pair of movies shares two voters unique to that pair. Only "remake" and "00" share more:
    # exactly 40% of their combined audience (Jaccard similarity).
    audiences = {f"{movie:02}": [] for movie in range(36)}
    for voter, pair in enumerate(permutations(audiences, 2)):
        for movie in pair:
            audiences[movie].append(voter)
    audiences["remake"] = [*audiences["00"][:40], *range(-30, 0)]
    audience_rows = [
        (movie, voter, len(voters))
        for movie, voters in audiences.items()
        for voter in voters
    ]
    candidates_df = find_overlap_candidates(
        frame(spark, "movie_id string, voter bigint, voters bigint", audience_rows), 40
    )
    assert_rows(candidates_df, [("00", "remake")])


def test_approx_audience_overlap_finds_high_overlaps_and_excludes_low_overlaps(
    spark, tables
):
    exact = {
        (a, b): overlap
        for a, b, overlap in connect(tables).sql(EXACT_OVERLAPS_SQL).fetchall()
    }
    rows = estimates.approx_audience_overlap(spark, tables).collect()
    estimated = {(a, b): overlap for a, b, overlap in rows}

    assert len(estimated) == len(rows) and estimated.keys() <= exact.keys()
    assert estimated == pytest.approx(
        {pair: exact[pair] for pair in estimated}, abs=0.15
    )
    high_overlap_pairs = {pair for pair, overlap in exact.items() if overlap >= 0.4}
    assert (
        len(high_overlap_pairs & estimated.keys()) >= 0.9 * len(high_overlap_pairs) > 0
    )
