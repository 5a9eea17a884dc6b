-- uses: named_comments
WITH judged AS (
    SELECT *, CASE WHEN (subreddit IS NOT NULL AND year BETWEEN 1 AND 9000 AND month BETWEEN 1 AND 12) IS NOT TRUE THEN 'key'
                   WHEN body IS NULL THEN 'null'
                   WHEN body IN ('[deleted]', '[removed]') THEN 'tombstone'
                   WHEN length(body) <= 10 THEN 'short'
                   WHEN comment_id IN (SELECT comment_id FROM named_comments) THEN 'ticker'
                   ELSE 'plain' END AS fate
    FROM comments
)
SELECT subreddit, year, month, count(*) AS total,
       count(*) FILTER (fate = 'key') AS bad_key, count(*) FILTER (fate = 'null') AS null_body,
       count(*) FILTER (fate = 'tombstone') AS tombstone, count(*) FILTER (fate = 'short') AS too_short,
       count(*) FILTER (fate = 'plain') AS no_ticker, count(*) FILTER (fate = 'ticker') AS with_ticker,
       count(*) - count(DISTINCT comment_id) AS repeats
FROM judged
GROUP BY ALL
