-- uses: monthly_sentiment ticker_totals
-- A model and its setting together act as the model of a backtest.
WITH candidates AS (
    SELECT *, unnest([5, 15, 30]) AS top_k
    FROM (
        SELECT *, unnest([5, 10, 25]) AS min_mentions
        FROM monthly_sentiment JOIN ticker_totals USING (model, subreddit, ticker)
    )
    WHERE total_mentions_sub >= min_mentions AND total_sentiment_sub > 0
), picks AS (
    SELECT *, row_number() OVER (PARTITION BY model, subreddit, year, month ORDER BY score DESC, ticker) AS rank
    FROM (
        SELECT * REPLACE ({'name': model, 'min_mentions': min_mentions, 'top_k': top_k} AS model),
               round(mentions * sentiment, 8) AS score, 1 AS alpha
        FROM candidates
    )
    QUALIFY rank <= top_k
), allocations AS (@weigh_picks)
SELECT model['name'] AS model, subreddit, min_mentions, top_k, count(*) AS picks, count(DISTINCT ticker) AS tickers,
       max(total_return) AS total_return
FROM allocations LEFT JOIN (@portfolio_returns) USING (model, subreddit)
GROUP BY ALL
