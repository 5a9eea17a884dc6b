-- uses: monthly_sentiment next_month_growth
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model, subreddit, year, month ORDER BY sentiment_sum) AS by_signal,
           row_number() OVER (PARTITION BY model, subreddit, year, month ORDER BY growth) AS by_growth
    FROM monthly_sentiment JOIN next_month_growth USING (ticker, year, month)
), ranked AS (
    SELECT *, avg(by_signal) OVER (PARTITION BY model, subreddit, year, month, sentiment_sum) AS x,
           avg(by_growth) OVER (PARTITION BY model, subreddit, year, month, growth) AS y
    FROM numbered
)
SELECT model, subreddit, year, month, count(*) AS tickers,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN round(corr(x, y), 10) END AS rank_correlation
FROM ranked
GROUP BY ALL
HAVING count(*) >= 3
