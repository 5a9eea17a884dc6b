-- uses: valence_mentions
SELECT ticker, window_start, count(*) AS mentions, count(*) FILTER (compound > 0) AS positive,
       count(*) FILTER (compound < 0) AS negative, round(sum(compound), 8) / count(*) AS sentiment
FROM (
    SELECT DISTINCT comment_id, ticker, compound,
           time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM valence_mentions WHERE created_at IS NOT NULL
)
GROUP BY ALL
