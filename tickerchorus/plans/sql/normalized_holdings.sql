WITH summed AS (
    SELECT model, subreddit, year, month, upper(ticker) AS ticker, sum(weight) AS weight
    FROM allocations
    WHERE subreddit IS NOT NULL AND ticker IS NOT NULL AND year BETWEEN 1 AND 9000 AND month BETWEEN 1 AND 12
      AND isfinite(weight)
    GROUP BY ALL
), totals AS (
    SELECT *, sum(weight) OVER held AS whole, sum(weight) FILTER (priced) OVER held AS tradable
    FROM (SELECT *, ticker IN (SELECT ticker FROM prices) AS priced FROM summed)
    WINDOW held AS (PARTITION BY model, subreddit, year, month)
)
SELECT * EXCLUDE (whole, tradable),
       CASE WHEN round(whole, 8) <> 0 THEN weight / whole END AS target_weight,
       CASE WHEN priced AND round(whole, 8) <> 0 AND round(tradable, 8) <> 0 THEN weight / tradable END AS traded_weight
FROM totals
