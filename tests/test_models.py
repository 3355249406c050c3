"""Test model accuracy on held-out data and output validity on edge-case input."""

from random import Random

import numpy as np
import pytest

from cinetally.models import budgets, prediction, recommendation, rings, segments
from cinetally.models.effects import fit_effects
from cinetally.models.factors import fit_als
from cinetally.models.recommendation import recommend
from cinetally.plans import estimates, ratings
from cinetally.plans.common_sql import BUDGETS, LATEST_VALID, json_entries, json_text
from cinetally.schemas import VOTE_SCHEMA
from cinetally.sources.tables import read_table
from tests import brute_force
from tests.builders import frame
from tests.compare import assert_rows, connect

USER_MOVIE_KEY = ["user_id", "movie_id"]


def split_votes(tables):
    votes = connect(tables).sql(f"WITH {LATEST_VALID} SELECT * FROM counted").df()
    return votes[votes.ts % 10 != 0], votes[votes.ts % 10 == 0]


def genre_profiles(tables):
    sql = f"""
    WITH {LATEST_VALID},
    genres AS (
        SELECT DISTINCT id AS movie_id, {json_text("name")} AS genre
        FROM (SELECT id, {json_entries("genres")} AS entry FROM films))
    SELECT user_id, movie_id, genre FROM counted JOIN genres USING (movie_id) WHERE genre NOTNULL"""
    genre_votes = connect(tables).sql(sql).df()
    movie_counts = genre_votes.groupby("user_id").movie_id.nunique()
    shares = (
        genre_votes.groupby(["user_id", "genre"])
        .size()
        .unstack(fill_value=0)
        .div(movie_counts, axis=0)
    )
    return movie_counts[movie_counts >= 10], shares[movie_counts >= 10]


def test_movie_effects_do_not_depend_on_hot_key_threshold(spark, odd_tables):
    votes_df = ratings.latest_vote(spark, odd_tables)
    assert_rows(
        fit_effects(votes_df, 3, hot_key_rows=24).movies,
        fit_effects(votes_df, 3).movies,
    )


def test_als_fits_each_id_once_using_votes_from_all_partitions(spark):
    rng = Random(5)
    votes = [("bot", str(movie), rng.uniform(-2, 2), 1) for movie in range(60)] + [
        ("once", "7", 1.0, 1)
    ]
    model = fit_als(
        frame(spark, VOTE_SCHEMA, votes).repartition(6), 2, 0.1, 0.01, iterations=1
    )

    user_factors, movie_factors = (dict(factors_df.collect()) for factors_df in model)
    assert len(movie_factors) == 60
    for user in ("bot", "once"):
        x, y = map(
            np.array,
            zip(
                *(
                    (movie_factors[movie], r)
                    for voter, movie, r, _ in votes
                    if voter == user
                )
            ),
        )
        regularization = (0.1 + 0.01 * len(y)) * np.eye(2)
        assert user_factors[user] == pytest.approx(
            np.linalg.solve(x.T @ x + regularization, x.T @ y)
        )


def test_predictions_outperform_movie_mean_baseline(spark, sample_tables):
    training, held_out = split_votes(sample_tables)
    preds = estimates.predict_ratings(spark, sample_tables).toPandas()

    assert len(preds) == len(held_out)
    baseline = preds.movie_id.map(training.groupby("movie_id").rating.mean()).fillna(
        training.rating.mean()
    )
    is_active_user = preds.user_id.map(training.user_id.value_counts()) >= 10
    errors = (preds.predicted_rating - preds.rating) ** 2
    baseline_errors = (baseline - preds.rating) ** 2
    assert errors.mean() <= baseline_errors.mean()
    assert (
        errors[is_active_user].mean() <= 0.9**2 * baseline_errors[is_active_user].mean()
    )


def test_every_held_out_vote_gets_prediction_within_rating_range(spark, odd_tables):
    rows = estimates.predict_ratings(spark, odd_tables).collect()
    assert_rows(
        [row[:3] for row in rows],
        split_votes(odd_tables)[1][[*USER_MOVIE_KEY, "rating"]].values,
    )
    assert all(0.5 <= row.predicted_rating <= 5 for row in rows)


def test_cold_start_prediction_falls_back_to_global_mean(spark):
    model = prediction.fit_rating_model(
        frame(spark, VOTE_SCHEMA, [("u", "m", 4.0, 1), ("v", "n", 3.0, 1)])
    )
    cold_start_df = frame(spark, "user_id string, movie_id string", [("new", "unseen")])
    assert_rows(model.predict(cold_start_df), [("new", "unseen", 3.5)])


def check_recommendations(recs, training):
    seen = training.groupby("user_id").movie_id.agg(set)
    movies = set(training.movie_id)
    eligible_users = {
        user
        for user, user_items in seen.items()
        if len(user_items) >= 10 and user_items != movies
    }
    assert set(recs.user_id) == eligible_users
    for user, user_items in recs.sort_values("place").groupby("user_id"):
        candidates = movies - seen[user]
        assert list(user_items.place) == list(range(1, min(10, len(candidates)) + 1))
        assert user_items.movie_id.is_unique and set(user_items.movie_id) <= candidates
        assert (
            np.isfinite(user_items.score).all()
            and user_items.score.is_monotonic_decreasing
        )


def test_recommendations_outperform_popularity_baseline(spark, sample_tables):
    training, held_out = split_votes(sample_tables)
    recs = estimates.recommend_movies(spark, sample_tables).toPandas()
    check_recommendations(recs, training)

    relevant = set(map(tuple, held_out[held_out.rating >= 3.5][USER_MOVIE_KEY].values))
    popular = (
        training.groupby("movie_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    seen = training.groupby("user_id").movie_id.agg(set)
    baseline = {
        (user, movie)
        for user in set(recs.user_id)
        for movie in popular.drop(seen[user])[:10]
    }
    assert len(relevant & set(map(tuple, recs[USER_MOVIE_KEY].values))) > 1.3 * len(
        relevant & baseline
    )


def test_recommends_all_candidates_when_fewer_than_limit(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(recommendation, "PLACES_PER_ROW", 3)
    recs = estimates.recommend_movies(spark, odd_tables).toPandas()
    check_recommendations(recs, split_votes(odd_tables)[0])


def test_active_users_with_identical_histories_get_recommendations(spark):
    votes = [(user, str(movie), 4.0, 1) for user in "ab" for movie in range(10)] + [
        ("c", "new", 1.0, 1)
    ]
    assert_rows(
        recommend(frame(spark, VOTE_SCHEMA, votes)),
        [(user, 1, "new", 0.0) for user in "ab"],
    )


def test_budget_estimates_outperform_geometric_mean_baseline(spark, sample_tables):
    films = estimates.impute_budgets(spark, sample_tables).toPandas()
    train, test = (films[films.sample_role == role] for role in ("train", "test"))
    log_mae = np.abs(np.log(test.estimated_budget / test.known_budget)).mean()
    assert (
        log_mae
        <= 0.85
        * np.abs(np.log(test.known_budget) - np.log(train.known_budget).mean()).mean()
    )


def test_budget_imputation_covers_every_film_without_test_set_leakage(
    spark, odd_tables
):
    sql = f"""
    WITH {BUDGETS}
    SELECT movie_id, CASE WHEN coalesce(budget, 0) <= 999 THEN 'missing'
                          WHEN movie_id[-1] IN ('0', '5') THEN 'test' ELSE 'train' END,
           CASE WHEN budget > 999 THEN budget END
    FROM budgets"""
    rows = estimates.impute_budgets(spark, odd_tables).collect()
    assert_rows([row[:3] for row in rows], connect(odd_tables).sql(sql).fetchall())
    assert all(1000 <= row.estimated_budget < np.inf for row in rows)

    films_df = read_table(spark, odd_tables, "films")
    altered_df = films_df.selectExpr(
        "* EXCEPT (budget)", "if(id RLIKE '[05]$', '123456', budget) AS budget"
    )
    rerun_df = budgets.impute_budgets(altered_df).select("id", "estimated_budget")
    assert_rows(rerun_df, [(row.id, row.estimated_budget) for row in rows])


def test_budget_imputation_uses_tags_from_all_rows_of_a_film(spark):
    rows = [
        (f"{n}1", str(10**8 if n % 2 else 10**4), f'[{{"name": "studio{n % 2}"}}]')
        for n in range(400)
    ]
    rows += [
        ("new", None, '[{"name": "studio1"}]'),
        ("new", None, '[{"name": "unheard of"}]'),
    ]
    null_cols = [
        "genres",
        "release_date",
        "revenue",
        "vote_count",
        "runtime",
        "popularity",
        "vote_average",
    ]
    films_df = frame(
        spark, "id string, budget string, production_companies string", rows
    )
    films_df = films_df.selectExpr(
        "*", *(f"string(NULL) AS {name}" for name in null_cols)
    )
    assert (
        budgets.impute_budgets(films_df).where("id = 'new'").first().estimated_budget
        > 5e7
    )


def test_segments_converge_with_low_within_cluster_variance(spark, sample_tables):
    movie_counts, profiles = genre_profiles(sample_tables)
    assignments = (
        estimates.voter_segments(spark, sample_tables).toPandas().set_index("user_id")
    )

    assert assignments.movie_count.to_dict() == movie_counts.to_dict()
    centroids = profiles.groupby(assignments.segment).mean()
    assert list(centroids.index) == list(range(8))
    distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(profiles)), assignments.segment[profiles.index]
    ]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).values.sum()
    )


def test_segmentation_separates_audiences_differing_only_in_rare_genres(spark):
    genres = [
        (f"unseen{n}", f"common{genre}") for genre in range(300) for n in range(11)
    ]
    genres += [
        (f"{audience}-{n}", f"rare{audience}")
        for audience in range(8)
        for n in range(10)
    ]
    votes = [
        (f"{user % 8}:{user}", f"{user % 8}-{n}", 3.0, 1)
        for user in range(800)
        for n in range(10)
    ]
    profiles = segments.build_genre_profiles(
        frame(spark, VOTE_SCHEMA, votes),
        frame(spark, "movie_id string, genre string", genres),
    )

    assignments = {
        (row.user_id[0], row.segment)
        for row in segments.segment_voters(profiles).collect()
    }
    assert len(assignments) == len({segment for _, segment in assignments}) == 8


def test_every_active_user_is_assigned_a_segment(spark, odd_tables):
    rows = estimates.voter_segments(spark, odd_tables).collect()
    assert_rows(
        [row[:2] for row in rows], genre_profiles(odd_tables)[0].to_dict().items()
    )
    assert {row.segment for row in rows} <= set(range(8))


def test_detects_injected_rings_separately_without_flagging_fans(spark):
    rng = Random(4)
    day = 86_400
    organic_votes = [
        (
            f"user{user}",
            f"movie{movie}",
            rng.choice([2.0, 3.0, 3.5, 4.0, 5.0]),
            rng.randrange(30 * day),
        )
        for user in range(300)
        for movie in rng.sample(range(20), 6)
    ]
    organic_votes += [
        (f"fan{n}", movie, 5.0, n % 10 * day)
        for n in range(200)
        for movie in ("hit", "sequel")
    ]
    organic_votes += [("passer-by", "movie1", 5.0, day)]
    # Both vote rings are synthetic test data.
    ring_upvotes = [
        (f"up{n:02}", f"movie{m}", 5.0, m * day + n)
        for n in range(30)
        for m in (1, 2, 3)
    ]
    ring_downvotes = [
        (f"down{n:02}", f"movie{m}", 0.5, m * day + n)
        for n in range(12)
        for m in (7, 8)
    ]
    filler_votes = [("up00", "movie9", 3.0, 0)]
    votes_df = frame(
        spark, VOTE_SCHEMA, organic_votes + ring_upvotes + ring_downvotes + filler_votes
    )

    members_df = rings.find_rings(votes_df)
    report_df = rings.averages_without_rings(votes_df, members_df)

    expected = [(f"up{n:02}", "up00", 30, 3) for n in range(30)]
    assert_rows(
        members_df, expected + [(f"down{n:02}", "down00", 12, 2) for n in range(12)]
    )
    assert_rows(
        report_df.select("movie_id", "clean_avg_rating", "clean_votes"),
        brute_force.averages(organic_votes),
    )
    targeted_df = report_df.where("ring_votes > 1").select("movie_id", "ring_id")
    assert_rows(
        targeted_df,
        [(f"movie{m}", "up00" if m < 7 else "down00") for m in (1, 2, 3, 7, 8)],
    )


def test_ring_detection_flags_few_sample_users_and_excludes_only_their_votes(
    spark, sample_tables
):
    member_ids = {
        row.user_id
        for row in estimates.vote_ring_members(spark, sample_tables).collect()
    }
    sql = f"WITH {LATEST_VALID} SELECT user_id, movie_id, rating, ts FROM counted"
    votes = connect(sample_tables).sql(sql).fetchall()
    assert 0 < len(member_ids) < 0.03 * len({vote[0] for vote in votes})

    report_df = estimates.detect_vote_rings(spark, sample_tables).where(
        "clean_votes > 0"
    )
    expected = brute_force.averages(vote for vote in votes if vote[0] not in member_ids)
    assert_rows(
        report_df.select("movie_id", "clean_avg_rating", "clean_votes"), expected
    )


@pytest.mark.parametrize(
    "plan",
    [
        estimates.predict_ratings,
        estimates.recommend_movies,
        estimates.impute_budgets,
        estimates.voter_segments,
        estimates.detect_vote_rings,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, plan):
    assert plan(spark, empty_tables).collect() == []
