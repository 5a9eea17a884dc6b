-- uses: named_comments model_scores
SELECT model, subreddit, count(*) AS comments, count(*) FILTER (hits = 0) AS unmatched,
       count(*) FILTER (hits > 0 AND sentiment = 0) AS balanced,
       count(*) FILTER (sentiment > 0) AS positive, count(*) FILTER (sentiment < 0) AS negative,
       count(DISTINCT author) FILTER (author <> '[deleted]') AS authors,
       count(DISTINCT author) FILTER (author <> '[deleted]' AND hits > 0) AS authors_heard
FROM named_comments JOIN model_scores USING (comment_id)
GROUP BY ALL
