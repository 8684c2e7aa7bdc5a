"""DuckDB SQL for the corpus query that can be expressed entirely in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT CAST(id AS VARCHAR) AS item, least(len(words), 10) AS width,
        unnest([array_to_string(words[n : n + 9], ' ')
            FOR n IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM words WHERE side = 'item' AND len(words) > 0
), placed AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words WHERE side = 'document'
), ahead AS (
    SELECT id, place, list(word) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), document_windows AS (
    SELECT id, place, width, array_to_string(words[1 : width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
), hits AS (
    SELECT id, item, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (width, passage)
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN totals USING (id)
WHERE side = 'document'
"""
