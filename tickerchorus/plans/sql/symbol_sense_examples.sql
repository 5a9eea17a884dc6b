-- uses: candidate_lists
WITH listed AS (
    WITH excluded_symbols AS (SELECT '' AS ticker) FROM (@symbol_universe)
), votes AS (
    SELECT comment_id, symbol, nullif(avg(is_stock::INT), 0.5) > 0.5 AS label
    FROM (SELECT DISTINCT * FROM annotations) GROUP BY ALL
)
SELECT DISTINCT comment_id, symbol, label, (year, month) >= (2024, 7) AS held_out
FROM (SELECT *, unnest(candidates) AS symbol FROM candidate_lists) LEFT JOIN votes USING (comment_id, symbol)
WHERE symbol IN (SELECT ticker FROM listed INTERSECT SELECT ticker FROM excluded_symbols)
