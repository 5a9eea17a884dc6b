-- uses: portfolio_curves
SELECT model, date, s.value AS stocks, w.value AS wallstreetbets
FROM (FROM portfolio_curves WHERE subreddit = 'stocks') s
FULL JOIN (FROM portfolio_curves WHERE subreddit = 'wallstreetbets') w USING (model, date)
