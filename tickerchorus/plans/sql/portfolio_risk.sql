-- uses: gap_filled_curves
SELECT model, subreddit, count(change) AS days, round(stddev_samp(change) * sqrt(252), 10) AS volatility,
       round(min(change), 10) AS worst_day, round(max(drawdown), 10) AS max_drawdown
FROM (
    SELECT model, subreddit, CASE WHEN lag(value) OVER curve > 0 THEN value / lag(value) OVER curve - 1 END AS change,
           1 - value / max(value) OVER curve AS drawdown
    FROM gap_filled_curves
    WINDOW curve AS (PARTITION BY model, subreddit ORDER BY date)
)
GROUP BY ALL
