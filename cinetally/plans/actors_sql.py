"""DuckDB reference queries for :mod:`cinetally.plans.actors`."""

from cinetally.plans.common_sql import (
    ACTOR_STATS,
    BEST_CREDITS,
    BUDGET_MEASURES,
    BUDGETS,
    ENTRIES,
    LEADS,
    decimal_sql,
    integer_sql,
    json_entries,
    json_int,
    json_text,
)

_RANK_COLUMN = "row_number() OVER (PARTITION BY max_gender ORDER BY avg_budget DESC, id)::INTEGER AS place"
_TOP_ACTORS_FILTER = (
    "WHERE movie_count >= 5 AND max_gender IN (0, 1, 2) QUALIFY place <= 10"
)
_NEIGHBOURS = f"""{LEADS},
neighbours AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS other FROM leads a JOIN leads b USING (movie_id)
    WHERE a.id <> b.id),
degrees AS MATERIALIZED (
    SELECT id, count(other) AS co_stars
    FROM (SELECT DISTINCT id FROM leads) LEFT JOIN neighbours USING (id) GROUP BY id)"""

TYPED_FILMS = f"""
WITH typed AS (
    SELECT id, {integer_sql("f.budget")} AS budget, {integer_sql("f.revenue")} AS revenue,
           {integer_sql("f.vote_count")} AS vote_count, {decimal_sql("f.runtime")} AS runtime,
           {decimal_sql("f.popularity")} AS popularity, {decimal_sql("f.vote_average")} AS vote_average,
           list_count([f.budget, f.revenue, f.vote_count, f.runtime, f.popularity, f.vote_average])
               AS filled
    FROM films f)
SELECT * EXCLUDE (filled),
       (filled - list_count([budget, revenue, vote_count, runtime, popularity, vote_average]))
           ::INTEGER AS bad_fields
FROM typed"""

RECORD_BUDGETS = f"""
WITH {BUDGETS} SELECT movie_id, title, budget FROM film_credits LEFT JOIN budgets USING (movie_id)"""

CAST_SIZES = """
SELECT movie_id, title,
       CASE WHEN json_type(list) = 'ARRAY' THEN json_array_length(list)::INTEGER END AS cast_entries
FROM (SELECT *, CASE WHEN json_valid(cast_json) THEN cast_json END AS list FROM film_credits)"""

CAST_ENTRIES = f"""
WITH {ENTRIES}, {BUDGETS}
SELECT movie_id, title, budget, billing_order, cast_id, id, gender, name, character_name, credit_id
FROM entries LEFT JOIN budgets USING (movie_id)"""

BEST_BILLED_CREDITS = f"""
WITH {ENTRIES}
SELECT id, movie_id, billing_order, gender, credit_id FROM entries WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, movie_id
    ORDER BY billing_order NULLS LAST, gender DESC NULLS LAST, credit_id NULLS LAST) = 1"""

ELIGIBLE_CREDITS = f"""
WITH {ACTOR_STATS} SELECT movie_id, id, billing_order, gender, name, budget FROM eligible"""

ACTOR_BUDGET_STATS = f"WITH {ACTOR_STATS} SELECT * FROM stats"

QUALIFYING_ACTORS = f"{ACTOR_BUDGET_STATS} WHERE movie_count >= 5"

TOP_ACTORS = (
    f"WITH {ACTOR_STATS} SELECT *, {_RANK_COLUMN} FROM stats {_TOP_ACTORS_FILTER}"
)

QUALIFYING_ACTORS_FILMS = f"""
WITH {ACTOR_STATS}
SELECT id, movie_id, billing_order, budget, a_name, avg_budget, movie_count, max_gender
FROM eligible JOIN stats USING (id) WHERE movie_count >= 5"""

TOP_ACTORS_BY_TRIMMED_GEOMEAN = f"""
WITH {ACTOR_STATS},
trimmed AS (
    SELECT id, exp(list_avg(list(ln(budget) ORDER BY budget)[2:-2])) AS geomean_budget
    FROM eligible GROUP BY id)
SELECT max_gender,
       row_number() OVER (
           PARTITION BY max_gender ORDER BY round(geomean_budget) DESC, id)::INTEGER AS place,
       id, geomean_budget, movie_count
FROM stats JOIN trimmed USING (id) {_TOP_ACTORS_FILTER}"""

TOP_ACTORS_BY_CUTOFF = f"""
WITH {BEST_CREDITS},
stats AS (
    SELECT cutoff, id, {BUDGET_MEASURES} FROM (SELECT *, unnest([5, 10]) AS cutoff FROM best)
    WHERE billing_order < cutoff AND budget > 999 GROUP BY cutoff, id),
ranked AS (
    SELECT cutoff, max_gender,
           row_number() OVER (
               PARTITION BY cutoff, max_gender ORDER BY avg_budget DESC, id)::INTEGER AS place,
           id, avg_budget, movie_count
    FROM stats {_TOP_ACTORS_FILTER})
SELECT a.*, b.place AS other_place
FROM ranked a LEFT JOIN ranked b ON a.id = b.id AND a.cutoff <> b.cutoff"""

UNKNOWN_GENDER_CHECK = f"""
WITH ranked AS ({TOP_ACTORS})
SELECT max_gender, avg_budget AS tenth_budget,
       (SELECT max(avg_budget) FROM ranked WHERE max_gender = 0) AS best_unknown_budget,
       (SELECT max(avg_budget) FROM ranked WHERE max_gender = 0) < avg_budget AS passes
FROM (VALUES (1), (2)) codes(max_gender)
LEFT JOIN (SELECT * FROM ranked WHERE place = 10) USING (max_gender)"""

UNFILTERED_TOP_ACTORS = f"""
WITH {BEST_CREDITS},
stats AS (
    SELECT id, {BUDGET_MEASURES},
           count(*) FILTER (billing_order < 5 AND budget > 999) AS eligible_count
    FROM best WHERE budget IS NOT NULL GROUP BY id)
SELECT max_gender, {_RANK_COLUMN}, id, avg_budget, movie_count, eligible_count FROM stats {_TOP_ACTORS_FILTER}"""

IDENTITY_CONFLICTS = f"""
WITH {ENTRIES}
SELECT id, count(DISTINCT name) AS name_count, count(DISTINCT gender) AS gender_count,
       min(gender) AS min_gender, max(gender) AS max_gender, count(DISTINCT movie_id) AS movie_count
FROM entries WHERE id IS NOT NULL GROUP BY id HAVING name_count > 1 OR gender_count > 1"""

CREDIT_EXCLUSIONS = f"""
WITH {ENTRIES}, {BUDGETS},
screened AS (
    SELECT id, movie_id, CASE
        WHEN id IS NULL THEN 'no_actor'
        WHEN row_number() OVER (PARTITION BY id, movie_id ORDER BY billing_order NULLS LAST) > 1
            THEN 'repeated'
        WHEN budgets.movie_id IS NULL THEN 'no_film'
        WHEN budget IS NULL THEN 'no_budget'
        WHEN budget <= 999 THEN 'low_budget'
        WHEN billing_order IS NULL OR billing_order >= 5 THEN 'low_billing' END AS removed_by
    FROM entries LEFT JOIN budgets USING (movie_id)),
decided AS (
    SELECT movie_id, coalesce(removed_by, CASE
        WHEN count(*) OVER (PARTITION BY id, removed_by) < 5 THEN 'few_films'
        ELSE 'kept' END) AS outcome
    FROM screened)
SELECT outcome, count(*) AS entry_count, count(DISTINCT movie_id) AS film_count
FROM decided GROUP BY outcome"""

TOP_CREW = f"""
WITH {BUDGETS},
jobs AS (
    SELECT DISTINCT {json_text("job")} AS job, {json_int("id")} AS id, movie_id
    FROM (SELECT movie_id, {json_entries("crew_json")} AS entry FROM film_credits)),
stats AS (
    SELECT job, id, avg(budget) AS avg_budget, count(*) AS movie_count
    FROM jobs JOIN budgets USING (movie_id)
    WHERE job IS NOT NULL AND id IS NOT NULL AND budget > 999 GROUP BY job, id)
SELECT job, row_number() OVER (PARTITION BY job ORDER BY avg_budget DESC, id)::INTEGER AS place,
       id, avg_budget, movie_count
FROM stats WHERE movie_count >= 5 QUALIFY place <= 10"""

CO_STAR_PAIRS = f"""
WITH {LEADS}, {BUDGETS}
SELECT a.id AS id_a, b.id AS id_b, count(*) AS movie_count,
       avg(budget) FILTER (budget > 999) AS avg_budget
FROM leads a JOIN leads b USING (movie_id) LEFT JOIN budgets USING (movie_id)
WHERE a.id < b.id GROUP BY a.id, b.id HAVING count(*) >= 2"""

ACTOR_CENTRALITY = f"""
WITH RECURSIVE {_NEIGHBOURS},
scores(iteration, id, score) AS (
    SELECT 0, id, 1::DOUBLE FROM degrees
    UNION ALL
    SELECT iteration + 1, other, 0.15 + 0.85 * sum(score / co_stars)
    FROM scores JOIN neighbours USING (id) JOIN degrees USING (id)
    WHERE iteration < 20 GROUP BY iteration, other)
SELECT id, co_stars, score FROM scores JOIN degrees USING (id) WHERE iteration = 20"""

ACTOR_CIRCLES = f"""
WITH RECURSIVE {_NEIGHBOURS},
reached(id, origin) AS (
    SELECT id, id FROM degrees ANTI JOIN (SELECT id FROM neighbours WHERE other < id) USING (id)
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (id) WHERE other > origin)
SELECT *, count(*) OVER (PARTITION BY circle_id) AS circle_size
FROM (SELECT id, min(origin) AS circle_id FROM reached GROUP BY id)"""

ACTOR_SEPARATION = f"""
WITH RECURSIVE {_NEIGHBOURS},
source AS (SELECT id FROM degrees ORDER BY co_stars DESC, id LIMIT 1),
reached(id, hops) USING KEY (id) AS (
    SELECT id, 0 FROM source
    UNION ALL
    SELECT DISTINCT other, hops + 1 FROM reached JOIN neighbours USING (id)
    WHERE other NOT IN (SELECT id FROM recurring.reached))
SELECT id, (SELECT id FROM source) AS source_id, hops FROM degrees LEFT JOIN reached USING (id)"""

FILM_ITEMS = f"""
WITH lists AS (
    UNPIVOT (SELECT id AS movie_id, genres, keywords, production_companies, production_countries,
                    spoken_languages FROM films)
    ON COLUMNS(* EXCLUDE (movie_id)) INTO NAME list_name VALUE text),
entries AS (
    SELECT movie_id, list_name, {json_text("name")} AS name,
           CASE WHEN list_name = 'production_countries' THEN {json_text("iso_3166_1")}
                WHEN list_name = 'spoken_languages' THEN {json_text("iso_639_1")}
                WHEN json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(entry ->> '$.id' AS BIGINT)::VARCHAR END AS item_code
    FROM (SELECT movie_id, list_name, {json_entries("text")} AS entry FROM lists))
SELECT movie_id, list_name, item_code, min(min(name)) OVER item AS item_name, count(*) OVER item AS film_count
FROM entries WHERE item_code IS NOT NULL GROUP BY movie_id, list_name, item_code
WINDOW item AS (PARTITION BY list_name, item_code)"""
