-- uses: word_tokens
WITH senses AS (
    SELECT word, avg(polarity) FILTER (isfinite(polarity)) AS polarity,
           avg(intensity) FILTER (isfinite(intensity)) AS intensity, bool_or(negator) AS negator
    FROM polarity_lexicon
    GROUP BY word
), valued AS (
    SELECT comment_id,
           polarity * coalesce(lag(intensity) OVER reading, 1)
           * if(lag(negator) OVER reading OR (lag(intensity) OVER reading IS NOT NULL AND lag(negator, 2) OVER reading),
                -0.5, 1) AS worth
    FROM word_tokens LEFT JOIN senses ON word = lower(token)
    WINDOW reading AS (PARTITION BY comment_id ORDER BY place)
)
SELECT comment_id, coalesce(hits, 0) AS hits, round(greatest(-1, least(1, coalesce(mean, 0))), 12) AS polarity_score
FROM clean_comments
LEFT JOIN (SELECT comment_id, count(worth) AS hits, avg(worth) AS mean FROM valued GROUP BY comment_id) USING (comment_id)
