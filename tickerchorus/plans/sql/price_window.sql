-- uses: trading_calendars
WITH needed AS (
    SELECT DISTINCT model, subreddit, ticker, min(make_date(year, month, 1)) OVER portfolio AS window_start,
           last_day(max(make_date(year, month, 1)) OVER portfolio + INTERVAL 1 MONTH) AS window_end
    FROM normalized_holdings
    WINDOW portfolio AS (PARTITION BY model, subreddit)
)
SELECT n.*, count(c.date) AS priced_days, count(t.date) - count(c.date) AS missing_days,
       min(c.date) AS first_priced, max(c.date) AS last_priced
FROM needed n
LEFT JOIN trading_calendars t ON t.model = n.model AND t.subreddit = n.subreddit AND t.date BETWEEN window_start AND window_end
LEFT JOIN closes c ON c.ticker = n.ticker AND c.date = t.date
GROUP BY ALL
