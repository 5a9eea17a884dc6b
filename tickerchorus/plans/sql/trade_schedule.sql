-- uses: trading_calendars
WITH lagged AS (
    SELECT *, coalesce(lead(make_date(year, month, 1)) OVER (PARTITION BY model, subreddit ORDER BY year, month),
                       (make_date(year, month, 1) + INTERVAL 1 MONTH)::DATE) AS trade_month
    FROM (SELECT DISTINCT model, subreddit, year, month FROM normalized_holdings)
)
SELECT model, subreddit, year, month, trade_month, min(date) AS first_day, max(date) AS last_day,
       count(date)::INT AS trading_days
FROM lagged LEFT JOIN trading_calendars USING (model, subreddit, trade_month)
GROUP BY ALL
