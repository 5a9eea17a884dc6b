-- uses: traded_holdings
WITH RECURSIVE months AS (
    SELECT model, subreddit, trade_month, coalesce(sum(traded_weight * exit_price / entry_price), 0) AS growth,
           row_number() OVER (PARTITION BY model, subreddit ORDER BY trade_month) AS step
    FROM traded_holdings
    GROUP BY model, subreddit, trade_month
), carried AS (
    SELECT *, 10000::DOUBLE AS opening_capital FROM months WHERE step = 1
    UNION ALL
    SELECT months.*, carried.opening_capital * carried.growth
    FROM carried JOIN months ON months.model = carried.model AND months.subreddit = carried.subreddit
                            AND months.step = carried.step + 1
)
SELECT model, subreddit, trade_month, opening_capital, growth, opening_capital * growth AS closing_capital FROM carried
