-- uses: ticker_mentions
WITH paused AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY subreddit, ticker ORDER BY created_at) AS pause
    FROM (SELECT DISTINCT comment_id, subreddit, ticker, created_at FROM ticker_mentions WHERE created_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1 HOUR) OVER (PARTITION BY subreddit, ticker ORDER BY created_at) AS burst
    FROM paused
)
SELECT subreddit, ticker, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS mentions
FROM numbered
GROUP BY subreddit, ticker, burst
HAVING count(*) >= 2
