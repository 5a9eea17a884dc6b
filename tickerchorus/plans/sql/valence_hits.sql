-- uses: word_tokens
-- The hits of each distinct comment.
WITH context AS (
    SELECT comment_id, place, valence,
           token = upper(token) AND bool_or(token <> upper(token)) OVER whole AS shouted,
           coalesce(sum(CASE WHEN isfinite(boost) THEN boost END) OVER recent, 0) AS boosts,
           bool_or(negator) OVER recent AS negated,
           min(CASE WHEN contrast THEN place END) OVER whole AS turn
    FROM word_tokens LEFT JOIN valence_lexicon ON word = lower(token)
    WINDOW whole AS (PARTITION BY comment_id),
           recent AS (PARTITION BY comment_id ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT comment_id,
       (valence + sign(valence) * (if(shouted, 0.733, 0) + boosts))
       * if(negated, -0.74, 1)
       * CASE WHEN place < turn THEN 0.5 WHEN place > turn THEN 1.5 ELSE 1 END AS worth
FROM context
WHERE isfinite(valence) AND valence <> 0
