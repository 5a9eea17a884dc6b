-- uses: closes price_window portfolio_curves
WITH spans AS (SELECT model, min(date) AS first_date, max(date) AS last_date FROM portfolio_curves GROUP BY model)
FROM (
    SELECT *, (SELECT count(*) FROM price_window w
               WHERE w.ticker = c.ticker AND c.date BETWEEN window_start AND window_end) AS portfolios,
           ticker IN ('SPY', 'QQQ', 'SMH', 'XLK') AND EXISTS (FROM spans WHERE c.date BETWEEN first_date AND last_date) AS benchmark
    FROM closes c
)
WHERE portfolios > 0 OR benchmark
