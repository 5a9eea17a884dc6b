-- uses: clean_comments
-- The tokens of each distinct comment.
SELECT comment_id, token,
       CASE WHEN token IN ('ING', 'ES', 'ED') THEN token
            WHEN token LIKE '%ING' THEN token[:-4]
            WHEN token LIKE '%ES' OR token LIKE '%ED' THEN token[:-3]
            WHEN token LIKE '%S' THEN token[:-2]
            ELSE token END AS stem
FROM (
    SELECT comment_id, upper(unnest(regexp_extract_all(body, '[A-Za-z]{2,}'))) AS token
    FROM (SELECT DISTINCT comment_id, body FROM clean_comments)
)
