-- uses: trading_calendars
WITH lagged AS (
    SELECT *, (make_date(year, month, 1) + to_months(lag_months))::DATE AS trade_month
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM normalized_holdings)
), spans AS (
    SELECT model, subreddit, trade_month, min(date) AS first_day, max(date) AS last_day FROM trading_calendars GROUP BY ALL
), traded AS (
    SELECT model, subreddit, lag_months, trade_month,
           sum(traded_weight) FILTER (bought.close IS NOT NULL) AS invested,
           coalesce(sum(traded_weight * sold.close / bought.close), 0) AS growth
    FROM lagged
    JOIN spans USING (model, subreddit, trade_month)
    LEFT JOIN closes bought ON bought.ticker = lagged.ticker AND bought.date = first_day
    LEFT JOIN closes sold ON sold.ticker = lagged.ticker AND sold.date = last_day
    GROUP BY ALL
)
SELECT model, subreddit, lag_months, count(trade_month)::INT AS months, 10000 * product(growth) AS final_value,
       product(growth) / nullif(first(invested ORDER BY trade_month), 0) - 1 AS total_return
FROM (SELECT DISTINCT model, subreddit, lag_months FROM lagged) LEFT JOIN traded USING (model, subreddit, lag_months)
GROUP BY ALL
