-- uses: gap_filled_curves
WITH steps AS (
    SELECT model, subreddit, ticker AS benchmark,
           CASE WHEN lag(value) OVER held > 0 THEN value / lag(value) OVER held - 1 END AS own,
           close / lag(close) OVER held - 1 AS market
    FROM (SELECT *, unnest(['SPY', 'QQQ', 'SMH', 'XLK']) AS ticker FROM gap_filled_curves)
    LEFT JOIN closes USING (ticker, date)
    WINDOW held AS (PARTITION BY model, subreddit, ticker, date_trunc('month', date) ORDER BY date)
)
SELECT model, subreddit, benchmark, count(own + market) AS days, nullif(regr_slope(own, market), 'NaN') AS beta,
       nullif(regr_intercept(own, market), 'NaN') * 252 AS alpha
FROM steps
GROUP BY ALL
