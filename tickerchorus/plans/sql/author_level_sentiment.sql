-- uses: valence_mentions
SELECT subreddit, year, month, ticker, sum(said)::BIGINT AS mentions, count(*) AS authors,
       max(said) / sum(said) AS top_author_share, round(sum(voice::VARCHAR::DECIMAL(38, 18)), 8)::DOUBLE / count(*) AS sentiment
FROM (
    SELECT subreddit, year, month, ticker, author, count(*) AS said,
           sum(compound::DECIMAL(5, 4))::DOUBLE / count(*) AS voice
    FROM valence_mentions WHERE author <> '[deleted]' GROUP BY ALL
)
GROUP BY ALL
