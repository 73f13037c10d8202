"""DuckDB reference implementations of corpus queries, used to cross-check results."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER ranked = 1 AS kept, text_sha256
FROM digests
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY length DESC, doc_id NULLS LAST)
"""

_LOWERCASE_TEXT_SQL = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

BENCHMARK_CONTAMINATION = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, least(len(words), 13) AS width, words
    FROM (
        SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM benchmark
    )
    WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, width, words[start:start + width - 1] AS passage
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts (start)
), text_words AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), text_windows AS (
    SELECT serial, start, list(word) OVER (
        PARTITION BY serial ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM text_words
), hits AS (
    SELECT serial, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT serial, item_id, unnest(range(start, start + width)) AS place
        FROM (
            SELECT serial, start, width, ahead[1:width] AS passage
            FROM text_windows, (SELECT DISTINCT width FROM items)
        ) JOIN item_windows USING (width, passage)
    )
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (serial)
"""
