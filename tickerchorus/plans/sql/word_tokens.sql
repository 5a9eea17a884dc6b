-- uses: clean_comments
-- The words of each distinct comment, numbered.
SELECT comment_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
FROM (SELECT DISTINCT comment_id, regexp_extract_all(body, '[A-Za-z'']+') AS tokens FROM clean_comments)
