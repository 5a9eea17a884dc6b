-- uses: portfolio_curves
WITH model_dates AS (
    SELECT DISTINCT model, date FROM portfolio_curves
), levels AS (
    SELECT model, 'portfolio' AS kind, subreddit AS series, date, value AS level
    FROM (SELECT DISTINCT model, subreddit FROM portfolio_curves)
    JOIN model_dates USING (model)
    LEFT JOIN portfolio_curves USING (model, subreddit, date)
    UNION ALL
    SELECT model, 'benchmark', ticker, date, close
    FROM (SELECT *, unnest(['SPY', 'QQQ', 'SMH', 'XLK']) AS ticker FROM model_dates)
    LEFT JOIN closes USING (ticker, date)
)
SELECT *, level / nullif(first_value(level) OVER (PARTITION BY model, kind, series ORDER BY date), 0) AS rebased
FROM levels
