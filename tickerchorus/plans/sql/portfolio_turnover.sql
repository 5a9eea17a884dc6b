-- uses: normalized_holdings
WITH held AS (
    SELECT *, dense_rank() OVER (PARTITION BY model, subreddit ORDER BY year, month) AS step
    FROM normalized_holdings WHERE target_weight IS NOT NULL
), changes AS (
    FROM (SELECT model, subreddit, step, ticker, target_weight AS new_weight FROM held)
    FULL JOIN (SELECT model, subreddit, step + 1 AS step, ticker, target_weight AS old_weight FROM held)
    USING (model, subreddit, step, ticker)
)
SELECT model, subreddit, year, month, (count(*) - count(old_weight))::INT AS entered,
       (count(*) - count(new_weight))::INT AS exited, count(old_weight + new_weight)::INT AS kept,
       round(sum(abs(coalesce(new_weight, 0) - coalesce(old_weight, 0))) / 2, 10) AS turnover
FROM changes JOIN (SELECT DISTINCT model, subreddit, step, year, month FROM held WHERE step > 1) USING (model, subreddit, step)
GROUP BY ALL
