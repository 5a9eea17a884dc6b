-- uses: named_comments stemmed_tokens tone_words
WITH unknown_words AS (
    SELECT DISTINCT comment_id, lower(token) AS word
    FROM stemmed_tokens
    WHERE lower(token) NOT IN (SELECT word FROM valence_lexicon UNION SELECT word FROM polarity_lexicon)
      AND stem NOT IN (SELECT word FROM tone_words) AND token NOT IN (SELECT ticker FROM symbol_universe)
), counted AS (
    SELECT subreddit, word, count(*) AS comments FROM named_comments JOIN unknown_words USING (comment_id) GROUP BY ALL
), lifted AS (
    SELECT counted.*,
           round((comments / size) / (sum(comments) OVER (PARTITION BY word) / (SELECT count(*) FROM named_comments)), 8) AS lift
    FROM counted JOIN (SELECT subreddit, count(*) AS size FROM named_comments GROUP BY subreddit) USING (subreddit)
)
SELECT subreddit, word, (row_number() OVER (PARTITION BY subreddit ORDER BY lift DESC, comments DESC, word))::INT AS rank,
       comments, lift
FROM lifted
WHERE comments >= 10
QUALIFY rank <= 50
