-- uses: portfolio_positions
SELECT model, subreddit, ticker, count(*)::INT AS months,
       coalesce(sum(shares * (exit_price - p.entry_price)), 0) AS market_gain,
       coalesce(sum(amount) FILTER (p.entry_price IS NULL OR exit_price IS NULL), 0) AS gap_loss
FROM portfolio_positions p JOIN traded_holdings USING (model, subreddit, trade_month, ticker)
GROUP BY ALL
