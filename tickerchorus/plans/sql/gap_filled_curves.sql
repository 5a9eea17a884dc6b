-- uses: traded_holdings
WITH bought AS (
    SELECT *, sum(weight) OVER (PARTITION BY model, subreddit, trade_month) AS buyable
    FROM traded_holdings
    WHERE traded_weight IS NOT NULL AND entry_price IS NOT NULL
    QUALIFY round(buyable, 8) <> 0
), valued AS (
    SELECT model, subreddit, held.date, sum(weight / buyable / entry_price * close) AS growth
    FROM (FROM bought JOIN trading_calendars USING (model, subreddit, trade_month)) held
    ASOF JOIN closes ON closes.ticker = held.ticker AND closes.date <= held.date
    GROUP BY ALL
), daily AS (
    SELECT model, subreddit, date, last_day, coalesce(growth, 1) AS growth
    FROM trade_schedule
    JOIN trading_calendars USING (model, subreddit, trade_month)
    LEFT JOIN valued USING (model, subreddit, date)
)
SELECT model, subreddit, date,
       10000 * growth * coalesce(product(if(date = last_day, growth, 1)) OVER earlier, 1) AS value
FROM daily
WINDOW earlier AS (PARTITION BY model, subreddit ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
