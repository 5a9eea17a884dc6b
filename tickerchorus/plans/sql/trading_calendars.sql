-- uses: normalized_holdings closes
SELECT DISTINCT model, subreddit, date, date_trunc('month', date)::DATE AS trade_month
FROM (SELECT DISTINCT model, subreddit, ticker FROM normalized_holdings) JOIN closes USING (ticker)
