"""DuckDB SQL equivalents of the plans in :mod:`cinetally.plans.ratings`."""

from cinetally.plans.common_sql import (
    AVERAGES,
    LATEST_VALID,
    MEASURES,
    RATINGS,
    VALID,
    decimal_sql,
    latest,
)

LATEST_VOTES = f"WITH {LATEST_VALID} SELECT movie_id, user_id, rating, ts FROM counted"

LATEST_VOTE_ROWS = f"""
WITH {LATEST_VALID}
SELECT movie_id, user_id, rating, ts, min(valid.day_label) AS day_label
FROM counted JOIN valid USING (movie_id, user_id, rating, ts) GROUP BY ALL"""

MOVIE_AVERAGES = f"WITH {AVERAGES} SELECT * FROM averages"

MOVIE_RATINGS = f"WITH {RATINGS} SELECT * FROM ratings"

WELL_RATED_MOVIES = (
    f"{MOVIE_RATINGS} WHERE avg_movie_rating >= 3.5 AND number_of_votes >= 3"
)

S_TITLES = f"{MOVIE_RATINGS} WHERE lower(movie_title) LIKE 's%'"

WELL_RATED_S_TITLES = f"{WELL_RATED_MOVIES} AND lower(movie_title) LIKE 's%'"

EXAMPLE_ANSWERS = f"""
WITH {RATINGS}
SELECT 1 AS predicate_no, * FROM ratings WHERE {decimal_sql("movie_runtime")} >= 120
UNION ALL SELECT 2, * FROM ratings WHERE movie_title IS NULL
UNION ALL SELECT 3, * FROM ratings WHERE avg_movie_rating < 2.5 AND number_of_votes >= 3
UNION ALL SELECT 4, * FROM ratings WHERE lower(movie_title) LIKE '%: ii%'"""

AVERAGES_BY_DAY_PATTERN = f"""
WITH {VALID},
selected AS (
    SELECT * FROM (SELECT *, unnest(['.*[12]', '202403(0|1)5', '2024']) AS day_pattern FROM valid)
    WHERE regexp_full_match(day_label, day_pattern))
SELECT day_pattern, movie_id, {MEASURES}
FROM ({latest("selected", "day_pattern, movie_id, user_id")}) GROUP BY ALL"""

RATINGS_BY_LOOKUP = f"""
WITH {RATINGS},
newest AS (SELECT * FROM lookup_editions QUALIFY edition = max(edition) OVER ())
SELECT 'lookup_editions' AS lookup_name, movie_id, movie_title, movie_runtime,
       release_year AS movie_release_year, avg_movie_rating, number_of_votes
FROM averages LEFT JOIN newest USING (movie_id)
UNION ALL BY NAME
SELECT 'movie_lookup' AS lookup_name, * FROM ratings"""

MOST_VOTED_MOVIES = f"""
WITH {RATINGS}
SELECT row_number() OVER (ORDER BY number_of_votes DESC, avg_movie_rating DESC, movie_id,
           movie_title NULLS FIRST, movie_runtime NULLS FIRST)::INTEGER AS place, *
FROM ratings QUALIFY place <= 20"""
