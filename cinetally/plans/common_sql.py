"""Common table expressions (CTEs) and SQL helpers shared by the DuckDB reference queries."""

INTEGER = r"'[+-]?\d+'"
DECIMAL = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def integer_sql(expr: str) -> str:
    """Build SQL that parses trimmed ``expr`` as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match(trim({expr}), {INTEGER}) THEN try_cast({expr} AS BIGINT) END"


def decimal_sql(expr: str) -> str:
    """Build SQL that parses trimmed ``expr`` as a finite double, or null if invalid."""
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    is_decimal = f"regexp_full_match(trim({expr}), {DECIMAL})"
    return f"CASE WHEN {is_decimal} AND isfinite({cast_expr}) THEN {cast_expr} END"


def json_entries(expr: str) -> str:
    """Build SQL that unnests a JSON array into one row per element. Other input yields no rows."""
    is_array = f"CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'ARRAY' END"
    return f"unnest(json_extract(CASE WHEN {is_array} THEN {expr} END, '$[*]'))"


def json_int(field: str) -> str:
    """Build SQL that extracts a 32-bit integer field from ``entry``, or null if missing or invalid."""
    is_integer = f"json_type(entry, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(entry ->> '$.{field}' AS INTEGER) END"


def json_text(field: str) -> str:
    """Build SQL that extracts a string field from ``entry``, or null if missing or not a string."""
    return f"CASE WHEN json_type(entry, '$.{field}') = 'VARCHAR' THEN entry ->> '$.{field}' END"


def latest(source: str, partition_by: str = "movie_id, user_id") -> str:
    """Build a query that selects the latest vote in ``source`` for each ``partition_by`` key."""
    row_number = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY ts DESC, rating DESC)"
    )
    return f"SELECT * FROM {source} QUALIFY {row_number} = 1"


def parse_lines_sql(table: str, separator: str) -> str:
    """Build a query that parses the lines of ``table`` into vote fields and a rejection reason, if any."""
    return rf"""
    SELECT *, CASE
        WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
        WHEN len(fields) <> 4 THEN 'field_count'
        WHEN list_contains(fields, '') THEN 'empty_field'
        WHEN rating IS NULL THEN 'bad_rating'
        WHEN ts IS NULL THEN 'bad_ts' END AS reason
    FROM (
        SELECT *, fields[1] AS user_id, fields[2] AS movie_id,
               {decimal_sql("fields[3]")} AS rating, {integer_sql("fields[4]")} AS ts
        FROM (
            SELECT *, [
                CASE WHEN trim(field) LIKE '"%"' THEN replace(trim(field)[2:-2], '""', '"')
                     ELSE trim(field) END
                FOR field IN regexp_extract_all(
                    '{separator}' || line_text, '{separator}( *(?:"[^"]*"?)*[^{separator}]*)', 1)
            ] AS fields
            FROM {table}))"""


IS_COMPLETE = "ts IS NOT NULL AND isfinite(rating)"
IS_VALID = f"user_id IS NOT NULL AND movie_id IS NOT NULL AND {IS_COMPLETE}"
MEASURES = "avg(rating) AS avg_movie_rating, count(*) AS number_of_votes"
RATING_COLUMNS = "movie_id, title AS movie_title, runtime AS movie_runtime, avg_movie_rating, number_of_votes"

COMPLETE = f"complete AS (SELECT * FROM daily_votes WHERE {IS_COMPLETE})"
VALID = f"valid AS (SELECT * FROM daily_votes WHERE {IS_VALID})"
LATEST_VALID = f"{VALID}, counted AS ({latest('valid')})"
AVERAGES = f"{LATEST_VALID}, averages AS (SELECT movie_id, {MEASURES} FROM counted GROUP BY movie_id)"
RATINGS = f"""{AVERAGES},
ratings AS (SELECT {RATING_COLUMNS} FROM averages LEFT JOIN movie_lookup ON id = movie_id)"""

REPLACED = f"""{VALID},
in_force AS (SELECT day_label, max(resend_id) AS resend_id FROM resend_log GROUP BY day_label),
replaced AS (
    SELECT user_id, movie_id, rating, ts, day_label FROM valid ANTI JOIN in_force USING (day_label)
    UNION ALL
    SELECT user_id, movie_id, rating, ts, day_label
    FROM resent_votes JOIN in_force USING (resend_id) WHERE {IS_VALID})"""

LINE_VOTES = f"""parsed AS ({parse_lines_sql("vote_lines", ",")}),
line_votes AS (SELECT * FROM parsed WHERE reason IS NULL)"""
TAB_VOTES = f"""parsed_tabs AS ({parse_lines_sql("tab_vote_lines", chr(9))}),
tab_votes AS (SELECT * FROM parsed_tabs WHERE reason IS NULL)"""

BUDGETS = f"""budgets AS (
    SELECT id AS movie_id, max({integer_sql("budget")}) AS budget FROM films GROUP BY id)"""
ENTRIES = f"""entries AS (
    SELECT movie_id, title, {json_int("order")} AS billing_order, {json_int("cast_id")} AS cast_id,
           {json_int("id")} AS id, {json_int("gender")} AS gender, {json_text("name")} AS name,
           {json_text("character")} AS character_name, {json_text("credit_id")} AS credit_id
    FROM (SELECT movie_id, title, {json_entries("cast_json")} AS entry FROM film_credits))"""
LEADS = f"""{ENTRIES},
leads AS (SELECT DISTINCT movie_id, id FROM entries WHERE id IS NOT NULL AND billing_order < 5)"""
BEST_CREDITS = f"""{ENTRIES}, {BUDGETS},
best AS (
    SELECT * FROM entries LEFT JOIN budgets USING (movie_id) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, movie_id
        ORDER BY billing_order NULLS LAST, gender DESC NULLS LAST, name NULLS LAST) = 1)"""
BUDGET_MEASURES = (
    "avg(budget) AS avg_budget, count(*) AS movie_count, max(gender) AS max_gender"
)
ACTOR_STATS = f"""{BEST_CREDITS},
eligible AS (SELECT * FROM best WHERE billing_order < 5 AND budget > 999),
stats AS (SELECT id, min(name) AS a_name, {BUDGET_MEASURES} FROM eligible GROUP BY id)"""
