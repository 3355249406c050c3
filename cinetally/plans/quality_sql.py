"""DuckDB SQL equivalents of the plans in :mod:`cinetally.plans.quality`."""

from cinetally.plans.common_sql import (
    AVERAGES,
    COMPLETE,
    IS_VALID,
    LINE_VOTES,
    TAB_VOTES,
    VALID,
    decimal_sql,
    latest,
)

COMPLETE_VOTES = f"WITH {COMPLETE} SELECT * FROM complete"

WELL_FORMED_VOTES = f"""
WITH {LINE_VOTES} SELECT user_id, movie_id, rating, ts, day_label, file_no, line_no FROM line_votes"""

MALFORMED_LINES = f"""
WITH {LINE_VOTES}
SELECT day_label, file_no, line_no, line_text, reason FROM parsed WHERE reason IS NOT NULL"""

VOTES_OF_ALL_DELIVERIES = f"""
WITH {VALID}, {LINE_VOTES}, {TAB_VOTES}
SELECT user_id, movie_id, rating, ts, day_label FROM valid
UNION ALL SELECT user_id, movie_id, rating, ts, day_label FROM line_votes
UNION ALL SELECT user_id, movie_id, rating, ts, day_label FROM tab_votes"""

VOTES_PER_KEY = f"""
WITH {COMPLETE}
SELECT movie_id, user_id, count(*) AS raw_rows, count(DISTINCT (ts, rating)) AS distinct_votes,
       1::BIGINT AS kept_rows
FROM complete GROUP BY movie_id, user_id"""

MOST_REPEATED_KEYS = f"""
SELECT row_number() OVER (
           ORDER BY raw_rows DESC, movie_id NULLS FIRST, user_id NULLS FIRST)::INTEGER AS place,
       movie_id, user_id, raw_rows
FROM ({VOTES_PER_KEY}) QUALIFY place <= 5"""

STAGE_ROW_COUNTS = f"""
WITH {COMPLETE}
SELECT 'raw' AS stage, count(*) AS row_count FROM complete
UNION ALL SELECT 'deduplicated', count(*) FROM ({latest("complete")})
UNION ALL SELECT 'joined', count(*)
FROM (SELECT DISTINCT movie_id FROM complete) LEFT JOIN movie_lookup ON id = movie_id"""

DISTINCT_MOVIES = f"""
WITH {COMPLETE}
SELECT day_label, count(DISTINCT movie_id) AS movie_count FROM complete GROUP BY day_label
UNION ALL SELECT 'ALL', count(DISTINCT movie_id) FROM complete"""

EXAMPLE_USER_HISTORY = f"""
WITH {COMPLETE},
own AS (SELECT * FROM complete WHERE user_id = '9400117'),
stages AS (
    SELECT 'raw' AS stage, * FROM own UNION ALL SELECT 'deduplicated', * FROM ({latest("own")}))
SELECT stage,
       row_number() OVER (PARTITION BY stage ORDER BY movie_id NULLS FIRST, ts, rating) AS row_no,
       movie_id, rating, ts
FROM stages"""

DAILY_FEED_QUALITY = rf"""
WITH marked AS (
    SELECT *, coalesce({IS_VALID}, false) AS ok,
           row_number() OVER (PARTITION BY day_label, user_id, movie_id, rating, ts) AS copy_no,
           min(day_label) OVER (PARTITION BY user_id, movie_id, rating, ts) AS first_day,
           CASE WHEN regexp_full_match(day_label, '\d{{8}}')
                THEN epoch(try_strptime(day_label, '%Y%m%d'))::BIGINT END AS midnight
    FROM daily_votes)
SELECT day_label, count(*) AS row_count, count(*) FILTER (NOT ok) AS invalid_rows,
       count(*) FILTER (ok AND (rating < 1 OR rating > 5)) AS out_of_range,
       count(*) FILTER (ok AND copy_no > 1) AS repeated_rows,
       count(*) FILTER (ok AND first_day < day_label) AS seen_earlier,
       count(*) FILTER (ok AND ts < midnight) AS late_rows,
       count(*) FILTER (ok AND ts >= midnight + 86400) AS future_rows
FROM marked GROUP BY day_label"""

LOOKUP_PROBLEMS = f"""
WITH {AVERAGES}
SELECT movie_id, CASE
           WHEN count(id) = 0 THEN 'unlisted'
           WHEN count(id) > 1 THEN 'repeated'
           WHEN coalesce(trim(max(title), ' '), '') = '' THEN 'no_title'
           WHEN coalesce(max({decimal_sql("runtime")}), 0) <= 0 THEN 'no_runtime' END AS problem,
       count(id) AS lookup_rows, number_of_votes
FROM averages LEFT JOIN movie_lookup ON id = movie_id
GROUP BY movie_id, number_of_votes HAVING problem IS NOT NULL"""

LOOKUP_CHANGES = f"""
WITH {AVERAGES},
steps AS (
    SELECT edition, row_number() OVER (ORDER BY edition) AS step
    FROM (SELECT DISTINCT edition FROM lookup_editions)),
listings AS (
    SELECT step, movie_id, list_sort(list(DISTINCT to_json([title, runtime])::VARCHAR)) AS entry
    FROM (
        SELECT 0 AS step, id AS movie_id, title, runtime FROM movie_lookup
        UNION ALL
        SELECT step, movie_id, movie_title, movie_runtime
        FROM lookup_editions JOIN steps USING (edition))
    GROUP BY ALL)
SELECT edition, movie_id,
       CASE WHEN b.entry IS NULL THEN 'added' WHEN a.entry IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       number_of_votes
FROM (SELECT step + 1 AS step, movie_id, entry FROM listings) b
FULL JOIN listings a USING (step, movie_id)
JOIN steps USING (step) JOIN averages USING (movie_id)
WHERE b.entry IS DISTINCT FROM a.entry"""
