-- uses: valence_hits
WITH summed AS (
    SELECT comment_id, count(*) AS hits, round(sum(worth), 8) AS total FROM valence_hits GROUP BY comment_id
), stressed AS (
    SELECT comment_id, hits, total + sign(total) * 0.292 * least(4, len(regexp_extract_all(body, '!'))) AS total
    FROM clean_comments LEFT JOIN summed USING (comment_id)
)
SELECT comment_id, coalesce(hits, 0) AS hits, coalesce(round(total / sqrt(total * total + 15), 4), 0) AS compound
FROM stressed
