-- uses: portfolio_curves
SELECT model, subreddit, min(date) AS start_date, max(date) AS end_date,
       arg_max(value, date) / nullif(arg_min(value, date), 0) - 1 AS total_return
FROM portfolio_curves
GROUP BY ALL
