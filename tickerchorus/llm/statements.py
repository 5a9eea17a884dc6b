"""Reference queries in DuckDB SQL, kept as simple as possible, that compute expected results for the tests."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT *, least(len(words), 10) AS span FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, span, unnest(starts) AS start,
           unnest([array_to_string(words[n:n + span - 1], ' ') FOR n IN starts]) AS phrase
    FROM (
        SELECT *, range(1, len(words) - span + 2) AS starts
        FROM (FROM items UNION ALL FROM split, (SELECT DISTINCT span FROM items) WHERE item_id IS NULL)
    )
), hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.start, d.start + d.span)) AS word
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.item_id IS NULL AND i.item_id IS NOT NULL
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS ids FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE item_id IS NULL
"""
