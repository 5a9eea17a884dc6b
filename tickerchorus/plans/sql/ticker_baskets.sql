-- uses: ticker_co_mentions
WITH RECURSIVE linked AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS other
    FROM ticker_co_mentions WHERE together >= 3 AND jaccard >= 0.05
), reachable (ticker, other) AS (
    SELECT DISTINCT ticker, ticker FROM ticker_mentions
    UNION
    SELECT reachable.ticker, linked.other FROM reachable JOIN linked ON linked.ticker = reachable.other
)
SELECT ticker, min(other) AS basket, count(*) AS basket_size,
       (SELECT count(*) FROM linked WHERE linked.ticker = reachable.ticker) AS links
FROM reachable
GROUP BY ticker
