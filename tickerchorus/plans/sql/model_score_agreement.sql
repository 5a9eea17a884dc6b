-- uses: named_comments model_scores model_pairs
SELECT model_a, model_b, subreddit, count(*) AS comments,
       count(*) FILTER (sign(a.sentiment) = sign(b.sentiment)) AS same_sign,
       count(*) FILTER (a.sentiment * b.sentiment < 0) AS opposite_sign,
       round(avg(abs(a.sentiment - b.sentiment)), 10) AS mean_gap,
       CASE WHEN count(DISTINCT a.sentiment) > 1 AND count(DISTINCT b.sentiment) > 1
            THEN round(corr(a.sentiment, b.sentiment), 10) END AS correlation
FROM named_comments
JOIN model_scores a USING (comment_id)
JOIN model_scores b USING (comment_id)
JOIN model_pairs ON a.model = model_a AND b.model = model_b
GROUP BY ALL
