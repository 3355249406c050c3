"""DuckDB equivalents of the :mod:`cinetally.llm.queries` that can be expressed in SQL."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(width: int) -> str:
    """Build SQL that unnests ``words`` into n-grams of size ``width``. A shorter, non-empty list yields one n-gram."""
    starts = (
        f"generate_series(1, greatest(len(words) - {width - 1}, least(len(words), 1)))"
    )
    return f"unnest([array_to_string(words[i:i + {width - 1}], ' ') FOR i IN {starts}])"


BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
phrases AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS width, {_ngrams_sql(13)} AS phrase
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark)),
passages AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM phrases)) AS width FROM texts)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word
          FROM passages JOIN phrases USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

CLOSE_COPY_CLASSES = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, {_ngrams_sql(3)} AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS reached, b.doc_id AS onward
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
walks AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, onward FROM walks JOIN links USING (reached))
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM walks JOIN sizes USING (doc_id) GROUP BY doc_id, n"""
