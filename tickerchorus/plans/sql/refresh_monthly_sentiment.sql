-- uses: merge_refetched_comments
WITH stored AS (SELECT DISTINCT * FROM comments)
SELECT refreshed.* EXCLUDE (model), coalesce(original.mentions, 0) AS previous_mentions
FROM (WITH comments AS (FROM merge_refetched_comments) FROM (@monthly_sentiment)) refreshed
LEFT JOIN (WITH comments AS (FROM stored) FROM (@monthly_sentiment)) original USING (model, subreddit, year, month, ticker)
WHERE model = 'dictionary'
