-- uses: valence_scores
WITH sides AS (
    SELECT comment_id, sum(1 + worth) FILTER (worth > 0) AS praise, sum(1 - worth) FILTER (worth < 0) AS blame,
           count(*) FILTER (worth <> 0) AS loaded
    FROM valence_hits GROUP BY comment_id
), parts AS (
    SELECT comment_id, compound, coalesce(praise, 0) AS up, coalesce(words, 0) - coalesce(loaded, 0) AS flat,
           coalesce(blame, 0) AS down, greatest(up + flat + down, 1) AS whole
    FROM valence_scores
    LEFT JOIN sides USING (comment_id)
    LEFT JOIN (SELECT comment_id, count(*) AS words FROM word_tokens GROUP BY comment_id) USING (comment_id)
)
SELECT comment_id, up / whole AS pos, flat / whole AS neu, down / whole AS neg, compound FROM parts
