-- uses: normalized_holdings
WITH handed_in AS (
    SELECT model, count(*) AS total,
           count(*) FILTER (subreddit IS NOT NULL AND ticker IS NOT NULL AND year BETWEEN 1 AND 9000
                            AND month BETWEEN 1 AND 12 AND isfinite(weight)) AS usable
    FROM allocations GROUP BY model
), months AS (
    SELECT model, subreddit, year, month, count(*) AS held, count(*) FILTER (round(weight, 8) < 0) AS shorted,
           count(*) FILTER (NOT priced) AS unknown_tickers, round(abs(sum(weight) - 1), 8) > 0.001 AS unbalanced
    FROM normalized_holdings GROUP BY ALL
)
SELECT model, total, total - usable AS unusable, (usable - coalesce(sum(held), 0))::BIGINT AS repeats,
       coalesce(sum(shorted), 0)::BIGINT AS negative, coalesce(sum(unknown_tickers), 0)::BIGINT AS unpriced,
       count(held) AS months, count(*) FILTER (unbalanced) AS unbalanced_months
FROM handed_in LEFT JOIN months USING (model)
GROUP BY model, total, usable
