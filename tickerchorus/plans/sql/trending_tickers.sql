-- uses: valence_mentions
WITH monthly AS (
    SELECT year, month, ticker, count(*) AS mentions, count(DISTINCT subreddit) AS communities,
           round(sum(compound), 8) / count(*) AS sentiment
    FROM valence_mentions GROUP BY ALL
), gains AS (
    SELECT now.*, coalesce(past.mentions, 0) AS previous_mentions, now.mentions - previous_mentions AS gain
    FROM monthly now
    LEFT JOIN monthly past ON now.ticker = past.ticker AND now.year * 12 + now.month = past.year * 12 + past.month + 1
)
SELECT year, month, ticker, (row_number() OVER (PARTITION BY year, month ORDER BY gain DESC, ticker))::INT AS rank,
       mentions, previous_mentions, gain, communities, sentiment
FROM gains
WHERE gain > 0
QUALIFY rank <= 15
