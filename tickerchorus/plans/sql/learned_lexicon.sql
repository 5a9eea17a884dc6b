-- uses: stance_examples word_tokens
WITH counted AS (
    SELECT word, count(*) FILTER (label = 1) AS bullish, count(*) FILTER (label = -1) AS bearish
    FROM (SELECT DISTINCT comment_id, lower(token) AS word FROM word_tokens) JOIN stance_examples USING (comment_id)
    GROUP BY word
)
SELECT *, round(ln((bullish + 1) / (SELECT count(*) + 2 FROM stance_examples WHERE label = 1))
                - ln((bearish + 1) / (SELECT count(*) + 2 FROM stance_examples WHERE label = -1)), 10) AS weight,
       word NOT IN (SELECT word FROM valence_lexicon) AS is_new
FROM counted
WHERE bullish + bearish >= 10
