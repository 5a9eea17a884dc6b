-- uses: clean_comments stance_labels model_scores
SELECT model, subreddit, stance, count(*) FILTER (label = stance) AS labelled,
       count(*) FILTER (sign(sentiment) = stance) AS called,
       count(*) FILTER (label = stance AND sign(sentiment) = stance) AS correct,
       correct / nullif(called, 0) AS "precision", correct / nullif(labelled, 0) AS recall
FROM (SELECT DISTINCT comment_id, subreddit, unnest([-1, 0, 1]) AS stance FROM clean_comments)
JOIN stance_labels USING (comment_id)
JOIN model_scores USING (comment_id)
WHERE label IS NOT NULL
GROUP BY model, subreddit, stance
