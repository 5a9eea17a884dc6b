-- uses: scored_mentions
SELECT model, subreddit, year, month, ticker, count(*) AS mentions,
       sum(sentiment::VARCHAR::DECIMAL(38, 18)) AS score_sum
FROM scored_mentions
GROUP BY ALL
