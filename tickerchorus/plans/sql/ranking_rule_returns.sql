-- uses: valence_signals
-- The rule acts as the model of a backtest.
WITH picks AS (
    SELECT *, row_number() OVER (PARTITION BY model, subreddit, year, month ORDER BY score DESC, ticker) AS rank
    FROM (
        SELECT *, unnest(['product', 'mentions', 'sentiment']) AS model,
               round(unnest([round(mentions * sentiment, 8), mentions, sentiment]), 12) AS score, 1 AS alpha
        FROM valence_signals
    )
    QUALIFY rank <= 15
), allocations AS (@weigh_picks)
SELECT subreddit, model AS rule, count(*) AS picks, max(weight) AS max_weight, max(total_return) AS total_return
FROM allocations LEFT JOIN (@portfolio_returns) USING (model, subreddit)
GROUP BY ALL
