-- uses: ticker_mentions
WITH daily AS (
    SELECT ticker, created_at::DATE AS date, count(*) AS mentions
    FROM ticker_mentions WHERE created_at IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT now.ticker, now.date, now.mentions, coalesce(sum(past.mentions), 0) / 28 AS baseline
    FROM daily now LEFT JOIN daily past ON now.ticker = past.ticker AND now.date - past.date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, mentions >= 10 AND mentions > 3 * baseline AS spike FROM compared
