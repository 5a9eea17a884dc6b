-- uses: monthly_capital
SELECT model, subreddit, trade_month, ticker, first_day AS entry_date, opening_capital * traded_weight AS amount,
       entry_price, amount / entry_price AS shares
FROM traded_holdings JOIN monthly_capital USING (model, subreddit, trade_month)
WHERE traded_weight IS NOT NULL
