-- uses: top_signals
-- A model and its setting together act as the model of a backtest.
WITH picks AS (
    SELECT * REPLACE ({'name': model, 'alpha': alpha} AS model), monthly_mention_sentiment_score AS score
    FROM (SELECT *, unnest([0, 0.5, 1, 2, 5, 10, 100])::DOUBLE AS alpha FROM top_signals)
), allocations AS (@weigh_picks)
SELECT model['name'] AS model, subreddit, alpha,
       (count(DISTINCT (year, month)) FILTER (weight IS NOT NULL))::INT AS months,
       max(weight) AS max_weight, max(total_return) AS total_return
FROM allocations LEFT JOIN (@portfolio_returns) USING (model, subreddit)
GROUP BY ALL
