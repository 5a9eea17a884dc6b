-- uses: scored_mentions closes
WITH trades AS (
    SELECT *, lead(close, 5) OVER (PARTITION BY ticker ORDER BY date) AS exit_price FROM closes
)
SELECT model, subreddit, CASE sign(sentiment) WHEN 1 THEN 'positive' WHEN 0 THEN 'neutral' ELSE 'negative' END AS mood,
       count(*) AS mentions, count(*) FILTER (exit_price > close) AS rises, avg(exit_price / close - 1) AS mean_return
FROM (SELECT *, created_at::DATE AS written FROM scored_mentions WHERE created_at IS NOT NULL) m
ASOF JOIN trades ON trades.ticker = m.ticker AND m.written < trades.date
WHERE date - written <= 7 AND exit_price IS NOT NULL
GROUP BY ALL
