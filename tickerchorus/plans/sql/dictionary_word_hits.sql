-- uses: stemmed_tokens tone_words
WITH tokens AS (FROM clean_comments JOIN stemmed_tokens USING (comment_id))
SELECT *, (SELECT count(*) FROM tokens WHERE stem = word) AS stem_hits,
       (SELECT count(*) FROM tokens WHERE token = word) AS exact_hits,
       (SELECT count(*) FROM tokens WHERE token = word AND stem <> token) AS lost_hits
FROM tone_words
