-- uses: top_signals point_in_time_picks
-- A model and its kind of eligibility together act as the model of a backtest.
WITH picks AS (
    SELECT * REPLACE ({'name': model, 'timely': timely} AS model), monthly_mention_sentiment_score AS score, 1 AS alpha
    FROM (SELECT *, false AS timely FROM top_signals UNION ALL BY NAME SELECT *, true AS timely FROM point_in_time_picks)
), allocations AS (@weigh_picks)
SELECT model['name'] AS model, subreddit,
       count(*) FILTER (NOT timely) AS hindsight_picks, count(*) FILTER (timely) AS timely_picks,
       count(*) - count(DISTINCT (year, month, ticker)) AS shared_picks,
       max(total_return) FILTER (NOT timely) AS hindsight_return, max(total_return) FILTER (timely) AS timely_return
FROM allocations LEFT JOIN (@portfolio_returns) USING (model, subreddit)
GROUP BY ALL
