-- uses: monthly_capital
WITH months AS (
    FROM monthly_capital JOIN trade_schedule USING (model, subreddit, trade_month)
), windows AS (
    SELECT model, subreddit, opening.trade_month AS start_month, min(inside.first_day) AS start_date,
           max(inside.last_day) AS end_date, product(inside.growth) - 1 AS window_return
    FROM months opening JOIN months inside USING (model, subreddit)
    WHERE date_diff('month', opening.trade_month, inside.trade_month) BETWEEN 0 AND 5
    GROUP BY ALL
    HAVING count(*) = 6
)
SELECT windows.*, sold.close / bought.close - 1 AS market_return
FROM windows
LEFT JOIN closes bought ON bought.ticker = 'SPY' AND bought.date = start_date
LEFT JOIN closes sold ON sold.ticker = 'SPY' AND sold.date = end_date
