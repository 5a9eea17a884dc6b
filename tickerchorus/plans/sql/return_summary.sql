-- uses: portfolio_returns
SELECT model, subreddit, benchmark, start_date, end_date, total_return,
       sold.close / bought.close - 1 AS benchmark_return, total_return - benchmark_return AS excess_return
FROM (SELECT *, unnest(['SPY', 'QQQ', 'SMH', 'XLK']) AS benchmark FROM portfolio_returns)
LEFT JOIN closes bought ON bought.ticker = benchmark AND bought.date = start_date
LEFT JOIN closes sold ON sold.ticker = benchmark AND sold.date = end_date
