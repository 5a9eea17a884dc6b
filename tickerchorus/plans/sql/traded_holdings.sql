-- uses: trade_schedule
SELECT h.*, trade_month, first_day, last_day, bought.close AS entry_price, sold.close AS exit_price
FROM normalized_holdings h
JOIN trade_schedule USING (model, subreddit, year, month)
LEFT JOIN closes bought ON bought.ticker = h.ticker AND bought.date = first_day
LEFT JOIN closes sold ON sold.ticker = h.ticker AND sold.date = last_day
WHERE trading_days > 0
