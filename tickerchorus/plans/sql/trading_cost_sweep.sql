-- uses: traded_holdings
WITH RECURSIVE legs AS (
    SELECT model, subreddit, ticker, dense_rank() OVER (PARTITION BY model, subreddit ORDER BY trade_month) AS step,
           if(entry_price IS NULL, 0, coalesce(traded_weight, 0)) AS bought,
           coalesce(traded_weight * exit_price / entry_price, 0) AS worth
    FROM traded_holdings
), months AS (
    SELECT model, subreddit, step, sum(worth) AS growth,
           lag(sum(worth), 1, 1) OVER (PARTITION BY model, subreddit ORDER BY step) AS growth_before
    FROM legs GROUP BY model, subreddit, step
), moves AS (
    SELECT model, subreddit, step, growth, growth_before,
           sum(abs(growth_before * coalesce(bought, 0) - coalesce(held, 0))) AS turnover
    FROM legs
    FULL JOIN (SELECT model, subreddit, ticker, step + 1 AS step, worth AS held FROM legs) USING (model, subreddit, ticker, step)
    JOIN months USING (model, subreddit, step)
    GROUP BY ALL
), runs AS (
    SELECT model, subreddit, unnest([0, 5, 10, 25, 50, 100]) AS fee_bps, 0::BIGINT AS step,
           10000::DOUBLE AS invested, 0::DOUBLE AS traded, 1::DOUBLE AS growth
    FROM months WHERE step = 1
    UNION ALL
    SELECT r.model, r.subreddit, fee_bps, m.step, invested * growth_before - abs(invested) * turnover * fee_bps / 10000,
           traded + abs(invested) * turnover, m.growth
    FROM runs r JOIN moves m ON m.model = r.model AND m.subreddit = r.subreddit AND m.step = r.step + 1
)
SELECT model, subreddit, fee_bps, traded, traded * fee_bps / 10000 AS fees, invested * growth AS final_value,
       round(final_value / 10000 - 1, 10) AS total_return
FROM runs
QUALIFY step = max(step) OVER (PARTITION BY model, subreddit)
