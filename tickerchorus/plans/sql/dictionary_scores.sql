-- uses: stemmed_tokens tone_words
WITH hits AS (
    SELECT comment_id, count(*) FILTER (is_positive) AS up, count(*) FILTER (is_negative) AS down
    FROM stemmed_tokens JOIN tone_words ON stem = word
    GROUP BY comment_id
)
SELECT comment_id, coalesce(up, 0) AS positive, coalesce(down, 0) AS negative,
       coalesce((up - down) / (up + down), 0) AS normalized_sentiment_score
FROM clean_comments LEFT JOIN hits USING (comment_id)
