-- uses: clean_comments ticker_mentions
WITH votes AS (
    SELECT comment_id, symbol, nullif(avg(is_stock::INT), 0.5) > 0.5 AS label
    FROM (SELECT DISTINCT * FROM annotations) GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (FROM ticker_mentions m WHERE m.comment_id = votes.comment_id AND m.ticker = symbol) AS found,
           symbol IN (SELECT ticker FROM excluded_symbols) AS is_excluded
    FROM votes
    WHERE label IS NOT NULL AND comment_id IN (SELECT comment_id FROM clean_comments)
)
SELECT symbol, count(*) AS cases, count(*) FILTER (label) AS stock_uses, count(*) FILTER (found) AS detected,
       count(*) FILTER (label AND found) AS correct, count(*) FILTER (label AND is_excluded) AS hidden,
       correct / nullif(detected, 0) AS "precision", correct / nullif(stock_uses, 0) AS recall
FROM judged
GROUP BY ROLLUP (symbol)
