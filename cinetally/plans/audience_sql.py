"""DuckDB reference queries for :mod:`cinetally.plans.audience`."""

from cinetally.plans.common_sql import (
    AVERAGES,
    LATEST_VALID,
    LEADS,
    MEASURES,
    VALID,
    json_entries,
    json_text,
    latest,
)

AVERAGES_AS_OF_EACH_DAY = f"""
WITH {VALID},
known AS (
    SELECT * FROM valid
    JOIN (SELECT DISTINCT day_label AS as_of_day FROM daily_votes) ON day_label <= as_of_day)
SELECT as_of_day, movie_id, {MEASURES}
FROM ({latest("known", "as_of_day, movie_id, user_id")}) GROUP BY ALL"""

VOTE_VALIDITY_INTERVALS = f"""
WITH {VALID}
SELECT movie_id, user_id, ts AS valid_from, lead(ts) OVER in_time AS valid_to,
       rating, lag(rating) OVER in_time AS previous_rating
FROM ({latest("valid", "movie_id, user_id, ts")})
WINDOW in_time AS (PARTITION BY movie_id, user_id ORDER BY ts)"""

REVOTE_EFFECT = f"""
WITH {VALID},
voters AS (
    SELECT movie_id, first(rating ORDER BY ts, rating) AS oldest,
           last(rating ORDER BY ts, rating) AS newest
    FROM valid GROUP BY movie_id, user_id)
SELECT movie_id, raw_avg, avg(oldest) AS first_avg, avg(newest) AS latest_avg, count(*) AS voters,
       count(*) FILTER (newest > oldest) AS raised, count(*) FILTER (newest < oldest) AS lowered
FROM voters JOIN (SELECT movie_id, avg(rating) AS raw_avg FROM valid GROUP BY ALL) USING (movie_id)
GROUP BY movie_id, raw_avg"""

RATING_BURSTS = f"""
WITH {VALID},
dated AS (SELECT *, ts // 86400 - (ts % 86400 < 0)::INTEGER AS epoch_day FROM valid),
daily AS (
    SELECT movie_id, epoch_day, count(*) AS voters, avg(rating) AS avg_rating
    FROM ({latest("dated", "movie_id, user_id, epoch_day")}) GROUP BY ALL)
SELECT *, coalesce(sum(voters) OVER (PARTITION BY movie_id ORDER BY epoch_day
              RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_voters
FROM daily QUALIFY voters >= 10 AND 7 * voters >= 5 * prior_voters"""

RATING_DISTRIBUTION = f"""
WITH {LATEST_VALID}
SELECT movie_id, count(*) AS number_of_votes, quantile_cont(rating, 0.25) AS q1_rating,
       quantile_cont(rating, 0.5) AS median_rating, quantile_cont(rating, 0.75) AS q3_rating,
       stddev_samp(rating) AS stddev_rating
FROM counted GROUP BY movie_id"""

WEIGHTED_TOP_MOVIES = f"""
WITH {LATEST_VALID},
scored AS (
    SELECT movie_id, {MEASURES},
           (sum(rating) + 25 * (SELECT avg(rating) FROM counted)) / (count(*) + 25) AS score
    FROM counted GROUP BY movie_id)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS place, *
FROM scored QUALIFY place <= 100"""

VOTER_PROFILES = f"""
WITH {AVERAGES},
activity AS (
    SELECT user_id, count(*) AS raw_rows, min(ts) AS first_ts, max(ts) AS last_ts
    FROM valid GROUP BY user_id),
opinions AS (
    SELECT user_id, count(*) AS movie_count, avg(rating) AS avg_rating,
           avg(abs(rating - avg_movie_rating)) AS avg_distance
    FROM counted JOIN averages USING (movie_id) GROUP BY user_id)
SELECT * FROM activity JOIN opinions USING (user_id)"""

SIMILAR_MOVIES = f"""
WITH {LATEST_VALID},
compared AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_voters,
           corr(a.rating, b.rating) AS similarity
    FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
    HAVING count(*) >= 5 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating))
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id
           ORDER BY round(similarity, 9) DESC, common_voters DESC, similar_id)::INTEGER AS place,
       similar_id, common_voters, similarity
FROM compared WHERE round(similarity, 9) > 0 QUALIFY place <= 10"""

_EFFECT_ITERATIONS = ", ".join(
    f"""
movies_{i} AS MATERIALIZED (
    SELECT movie_id, sum(centred - effect) / (count(*) + 5) AS effect
    FROM residuals JOIN users_{i - 1} USING (user_id) GROUP BY movie_id),
users_{i} AS MATERIALIZED (
    SELECT user_id, sum(centred - effect) / (count(*) + 5) AS effect
    FROM residuals JOIN movies_{i} USING (movie_id) GROUP BY user_id)"""
    for i in range(1, 11)
)

DEBIASED_RATINGS = f"""
WITH {AVERAGES},
residuals AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS centred FROM counted),
users_0 AS (SELECT DISTINCT user_id, 0 AS effect FROM counted),
{_EFFECT_ITERATIONS}
SELECT averages.*, (SELECT avg(rating) FROM counted) + effect AS adjusted_rating
FROM averages JOIN movies_10 USING (movie_id)"""

GENRE_DECADE_RATINGS = rf"""
WITH {LATEST_VALID},
genres AS (
    SELECT id AS movie_id, {json_text("name")} AS genre,
           CASE WHEN regexp_full_match(release_date, '\d{{4}}-\d\d-\d\d')
                THEN year(try_cast(release_date AS DATE)) // 10 * 10 END AS decade
    FROM (SELECT id, release_date, {json_entries("genres")} AS entry FROM films)),
cells AS (
    SELECT movie_id, genre, coalesce(decade::VARCHAR, 'unknown') AS decade FROM genres
    UNION SELECT movie_id, genre, 'ALL' FROM genres)
SELECT genre, decade, count(DISTINCT movie_id) AS movie_count, count(*) AS number_of_votes,
       avg(rating) AS avg_rating
FROM cells JOIN counted USING (movie_id) WHERE genre IS NOT NULL GROUP BY genre, decade"""

ACTOR_AUDIENCE_RATINGS = f"""
WITH {LATEST_VALID}, {LEADS},
totals AS (SELECT movie_id, sum(rating) AS total, count(*) AS votes FROM counted GROUP BY movie_id)
SELECT id, count(*) AS movie_count, sum(votes)::BIGINT AS number_of_votes,
       avg(total / votes) AS avg_film_rating, sum(total) / sum(votes) AS avg_vote_rating
FROM leads JOIN totals USING (movie_id) GROUP BY id HAVING count(*) >= 5"""
