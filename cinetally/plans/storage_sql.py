"""DuckDB SQL equivalents of the plans in :mod:`cinetally.plans.storage`."""

from cinetally.plans.common_sql import (
    AVERAGES,
    IS_VALID,
    MEASURES,
    RATING_COLUMNS,
    REPLACED,
    VALID,
    latest,
)

STORED_DAYS = f"""
SELECT day_label, count(*) FILTER ({IS_VALID}) AS stored_votes,
       coalesce(sum(rating) FILTER ({IS_VALID}), 0) AS rating_sum
FROM daily_votes GROUP BY day_label"""

VOTES_AFTER_RESENDS = f"WITH {REPLACED} SELECT * FROM replaced"

AVERAGES_AFTER_RESENDS = f"""
WITH {REPLACED} SELECT movie_id, {MEASURES} FROM ({latest("replaced")}) GROUP BY movie_id"""

RATINGS_AFTER_RESENDS = f"""
SELECT {RATING_COLUMNS} FROM ({AVERAGES_AFTER_RESENDS}) LEFT JOIN movie_lookup ON id = movie_id"""

REPLACEMENT_IMPACT = f"""
WITH {REPLACED}
SELECT movie_id, count(*) FILTER (b.rating IS DISTINCT FROM a.rating) AS changed_voters,
       avg(b.rating) AS avg_before, count(b.rating) AS votes_before,
       avg(a.rating) AS avg_after, count(a.rating) AS votes_after
FROM ({latest("valid")}) b FULL JOIN ({latest("replaced")}) a USING (movie_id, user_id)
GROUP BY ALL HAVING changed_voters > 0"""

LATEST_VOTE_CHANGES = f"""
WITH {VALID},
moments AS (SELECT resend_id AS moment, unnest([false, true]) AS applied FROM resend_log),
in_force AS (
    SELECT moment, applied, day_label, max(resend_id) AS resend_id
    FROM moments JOIN resend_log ON resend_id < moment OR (applied AND resend_id = moment)
    GROUP BY ALL),
originals AS (SELECT *, unnest((SELECT list(moments) FROM moments), recursive := true) FROM valid),
held AS (
    SELECT moment, applied, movie_id, user_id, rating, ts
    FROM originals ANTI JOIN in_force USING (moment, applied, day_label)
    UNION ALL
    SELECT moment, applied, movie_id, user_id, rating, ts
    FROM resent_votes JOIN in_force USING (resend_id) WHERE {IS_VALID}),
counted AS ({latest("held", "moment, applied, movie_id, user_id")})
SELECT moment AS resend_id, movie_id, user_id,
       CASE WHEN b.ts IS NULL THEN 'insert' WHEN a.ts IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       b.rating AS old_rating, b.ts AS old_ts, a.rating AS new_rating, a.ts AS new_ts
FROM (SELECT * FROM counted WHERE NOT applied) b
FULL JOIN (SELECT * FROM counted WHERE applied) a USING (moment, movie_id, user_id)
WHERE b.ts IS DISTINCT FROM a.ts OR b.rating IS DISTINCT FROM a.rating"""

DAILY_LATEST_VOTES = f"""
WITH {VALID}
SELECT day_label, movie_id, user_id, first(rating ORDER BY ts DESC, rating DESC) AS rating,
       max(ts) AS ts, count(*) AS merged_rows
FROM valid GROUP BY day_label, movie_id, user_id"""

NUMBERED_LOOKUP = """
SELECT row_number() OVER (ORDER BY id, title NULLS FIRST, runtime NULLS FIRST) AS row_no,
       id AS movie_id, title AS movie_title, runtime AS movie_runtime
FROM movie_lookup"""

AVERAGES_BY_SCOPE = f"""
WITH {AVERAGES}
SELECT 'all' AS scope, * FROM averages
UNION ALL SELECT 'chosen', * FROM averages WHERE movie_id IN ('417305', '0417305', '0')"""

DELIVERIES_AFTER_RELEASE = f"""
WITH {VALID},
resends AS (SELECT *, row_number() OVER (ORDER BY resend_id)::INTEGER AS version_no FROM resend_log),
delivered AS (
    SELECT day_label, 0 AS version_no, rating FROM valid
    UNION ALL
    SELECT day_label, version_no, rating FROM resent_votes JOIN resends USING (resend_id) WHERE {IS_VALID}),
deliveries AS (
    SELECT day_label, version_no, count(*) AS stored_votes, sum(rating) AS total FROM delivered GROUP BY ALL),
lifetimes AS (
    SELECT *, (SELECT min(r.version_no) FROM resends r
               WHERE r.day_label = d.day_label AND r.version_no > d.version_no) AS replaced_in
    FROM deliveries d),
decided AS (
    SELECT *, coalesce(replaced_in < (SELECT count(*) FROM resends)
                       AND NOT (version_no <= 1 AND replaced_in > 1), false) AS released
    FROM lifetimes)
SELECT day_label, version_no, stored_votes, released, if(released, 0, stored_votes) AS remaining_votes,
       if(released, 0, total) AS rating_sum
FROM decided"""

AVERAGES_WITHOUT_ERASED_VOTERS = f"""
WITH {REPLACED},
staged AS (SELECT 1 AS stage, * FROM valid UNION ALL BY NAME SELECT 2 AS stage, * FROM replaced)
SELECT stage, movie_id, {MEASURES}
FROM ({latest("staged", "stage, movie_id, user_id")}) WHERE NOT ends_with(user_id, '17') GROUP BY ALL"""
