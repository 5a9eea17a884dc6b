-- uses: portfolio_positions
SELECT model, subreddit, date, coalesce(sum(shares * close), 0) AS value
FROM trade_schedule
JOIN trading_calendars USING (model, subreddit, trade_month)
LEFT JOIN portfolio_positions USING (model, subreddit, trade_month)
LEFT JOIN closes USING (ticker, date)
GROUP BY ALL
